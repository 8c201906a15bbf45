"""The refresh log, the copy without personal data, and loading of JSON documents."""

import hashlib
import hmac
import json

from pyspark.sql import functions as F

from tabular import rows
from tillstar import jobs
from tillstar.plans.privacy import PERSONAL, pseudonymised_star
from tillstar.plans.refresh import full_refresh
from tillstar.plans.runlog import RunLog, read_run_log
from tillstar.schema import POS, RAW_COLUMNS, STAR_TABLES
from tillstar.sources.json_baskets import BASKET_COLUMNS, LINE_COLUMNS, load_json_baskets, read_json_baskets
from tillstar.sources.warehouse import read_star


def test_log_agrees_with_the_run(spark, small_dir, scratch):
    result = full_refresh(jobs.extract(spark, small_dir), f"{scratch}/staging", f"{scratch}/star", log_path=f"{scratch}/log")
    log = read_run_log(spark, f"{scratch}/log").collect()
    assert [(r.step_no, r.status, r.table_name, r.progress) for r in log] == [
        (1, "Extract", None, 20), (2, "Transform", None, 70), (3, "Load", "customers", 76), (4, "Load", "stores", 82),
        (5, "Load", "products", 88), (6, "Load", "transactions", 94), (7, "Load", "sales", 100), (8, "Completed", None, 100),
    ]
    assert [r.records for r in log] == [result.counts["rows"], result.counts["sales"], *(result.counts[t] for t in STAR_TABLES), None]
    seconds = [r.seconds for r in log]
    assert seconds == sorted(seconds) and seconds[0] >= 0


def test_log_is_readable_during_the_run(spark, scratch):
    log = RunLog(spark, f"{scratch}/log")
    log.staged(5)
    assert [r.status for r in read_run_log(spark, f"{scratch}/log").collect()] == ["Extract"]


def test_pseudonyms_keep_groups_and_hide_people(spark, odd_dir, scratch):
    tables = jobs.published(spark, odd_dir).tables
    copy = pseudonymised_star(spark, tables, "a secret made up for this test", f"{scratch}/a")
    other = pseudonymised_star(spark, tables, "another one" * 9, f"{scratch}/b")
    for name, frame in tables.items():
        key, hidden = frame.columns[0], PERSONAL.get(name, [])
        same = [c for c in frame.columns if c not in hidden]
        assert copy[name].columns == frame.columns
        assert rows(copy[name].toPandas(), same) == rows(frame.toPandas(), same)
        for c in hidden:
            pairs = frame.select(key, F.col(c).alias("was")).join(copy[name].select(key, F.col(c).alias("now")), key).join(other[name].select(key, F.col(c).alias("other")), key).collect()
            kept = lambda v: v is None or not v.strip() or v == "unknown"
            assert all(r.now == r.was == r.other if kept(r.was) else len({r.now, r.was, r.other}) == 3 for r in pairs)
            assert len({r.was for r in pairs}) == len({r.now for r in pairs}) == len({(r.was, r.now) for r in pairs})
            for r in pairs[:20]:
                if not kept(r.was):
                    assert r.now == hmac.new(b"a secret made up for this test", f"{c}:{r.was}".encode(), hashlib.sha256).hexdigest()


def test_secret_stays_out_of_plans(spark, scratch):
    from tillstar.functions.pseudonyms import Pseudonyms

    secret = "made-up-secret"
    df = spark.createDataFrame([("x",)], "v string").select(Pseudonyms(spark, secret).of(F.col("v"), "v").alias("p"))
    df.collect()
    plan = df._jdf.queryExecution().toString().lower()
    assert secret not in plan and bytes(b ^ 0x36 for b in secret.encode()).hex() not in plan


def test_json_documents_load_like_their_lines(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/pos_extract.parquet").select(POS, "file_id", *RAW_COLUMNS)
    baskets = {}
    for r in lines.collect():
        own = {c: r[c] for c in BASKET_COLUMNS if r[c] is not None}
        nested = {POS: r[POS], **{c: r[c] for c in LINE_COLUMNS if r[c] is not None}}
        baskets.setdefault((r.file_id, *own.items()), {**own, "lines": []})["lines"].append(nested)
    texts = [json.dumps(b, ensure_ascii=i % 2 == 0) for i, b in enumerate(baskets.values())]
    broken = [texts[0][:-1], '{"sku', "[1, 2"]
    spark.createDataFrame([*texts, *broken, "  "], "string").write.text(f"{scratch}/in")
    report = load_json_baskets(spark, f"{scratch}/in", f"{scratch}/out").first()
    want = full_refresh(lines, f"{scratch}/staging", f"{scratch}/star")
    assert tuple(report) == (len(texts), 3, *(want.counts[c] for c in ("rows", *STAR_TABLES)))
    loaded = read_star(spark, f"{scratch}/out/star", register=False)
    for name in STAR_TABLES:
        assert rows(loaded[name].toPandas(), loaded[name].columns) == rows(want.tables[name].toPandas(), loaded[name].columns)
    assert sorted(r.text for r in spark.read.parquet(f"{scratch}/out/rejected").collect()) == sorted(broken)


def test_documents_are_not_copied_before_staging(spark, scratch):
    # Made up for this test: a basket, one with text in place of its lines, and one cut short.
    texts = ['{"sku": "none", "lines": [{"src_pos": 1, "sku": "A"}, {"src_pos": 2}]}', '{"lines": "none"}', '{"lines": [{"src_pos": 3}']
    spark.createDataFrame(texts, "string").write.text(f"{scratch}/in")
    complete, broken = read_json_baskets(spark, f"{scratch}/in")
    assert all(name.endswith((".txt", ".gz")) for name in complete.inputFiles() + broken.inputFiles())
    assert sorted(r.text for r in broken.collect()) == sorted(texts[1:])
    assert tuple(load_json_baskets(spark, f"{scratch}/in", f"{scratch}/out").first())[:3] == (1, 2, 2)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "value string").write.text(f"{scratch}/in")
    complete, broken = read_json_baskets(spark, f"{scratch}/in")
    assert complete.count() == broken.count() == 0
    assert tuple(load_json_baskets(spark, f"{scratch}/in", f"{scratch}/out").first()) == (0,) * 8

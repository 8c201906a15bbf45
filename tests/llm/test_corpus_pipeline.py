import random

import corpus_pipeline
from tillstar.llm.packing import default_tokenizer


def test_each_stage_acts_and_clean_documents_stay(spark, scratch):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(3, 9))) for _ in range(n))
    item, passage, clean = text(20), text(60), [text(80) for _ in range(30)]
    rows = [(i, t, "en" if i % 2 else "fr") for i, t in enumerate(clean)]
    rows += [(100, None, None), (101, "12 34", "en"), (102, clean[3], "en"), (103, text(30) + " " + passage, "en"), (104, passage + " " + text(30), None), (105, text(40) + " " + item + " " + text(5), "fr")]
    docs = spark.createDataFrame([(i, t, lang, "s", t and len(t), i) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long, length long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left, ids = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.columns == docs.columns
        ids.append({r.doc_id for r in left.select("doc_id").collect()})
    everything = {i for i, *_ in rows}
    assert ids == [everything - {100, 101}, everything - {100, 101, 102}, everything - {100, 101, 102}, everything - {100, 101, 102, 105}]
    kept = {r.doc_id: r for r in left.collect()}
    assert all(kept[i].text == t for i, t in enumerate(clean)) and passage in kept[103].text and passage[50:-50] not in kept[104].text
    assert kept[104].n_chars == len(kept[104].text)
    tokens = {r.doc_id: r.doc_tokens for r in corpus_pipeline.run(spark, scratch).collect()}
    plain = Tokenizer.from_file(default_tokenizer())
    assert tokens == {i: len(plain.encode(r.text, add_special_tokens=False).ids) + 1 for i, r in kept.items()}


def test_clean_documents_stay_without_any_language_label(spark, scratch):
    rng = random.Random(5)
    text = lambda: " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(3, 9))) for _ in range(60))
    rows = [*((i, text(), None) for i in range(10)), (10, None, None), (11, "12 34", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, text())], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == set(range(10))


def test_odd_and_empty_tables(spark, odd_dir, scratch):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0

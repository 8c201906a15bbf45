"""Write modes, JDBC round trip and the staging check."""

import pytest
from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.sources.extract import MissingColumnsError, require_columns, stage_lines, write_staging
from tillstar.sources.warehouse import write_table


def test_write_modes(spark, scratch):
    df = spark.range(3)
    assert write_table(df, f"{scratch}/t") == 3
    assert write_table(df, f"{scratch}/t", "append") == 3
    assert spark.read.parquet(f"{scratch}/t").count() == 6
    assert write_table(df, f"{scratch}/t", "replace") == 3
    assert spark.read.parquet(f"{scratch}/t").count() == 3
    with pytest.raises(Exception):
        write_table(df, f"{scratch}/t", "fail")


def test_tables_and_staging_are_written_compactly(spark, scratch):
    import glob

    import pyarrow.parquet as pq

    write_table(spark.range(3), f"{scratch}/t")
    write_staging(spark.range(3).toDF("src_pos"), f"{scratch}/s")
    files = glob.glob(f"{scratch}/*/*.parquet")
    assert {pq.read_metadata(f).row_group(0).column(0).compression for f in files if pq.read_metadata(f).num_rows} == {"ZSTD"}


def test_missing_columns_fail_up_front(spark):
    df = spark.createDataFrame([(1, "x")], "src_pos long, sku string")
    with pytest.raises(MissingColumnsError):
        require_columns(df)


def test_staging_keeps_every_line(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/pos_extract.parquet")
    back, rows = write_staging(stage_lines(raw), f"{scratch}/staging")
    assert back.count() == raw.count() == rows
    assert back.where(F.col("qty") == "N/A").count() == 0


def test_catalog_tables_replace_and_append(spark, small_dir):
    from tillstar.sources.warehouse import publish_catalog_tables

    tables = jobs.published(spark, small_dir).tables
    spark.sql("CREATE DATABASE IF NOT EXISTS star_test")
    publish_catalog_tables(tables, "star_test")
    assert spark.table("star_test.sales").count() == tables["sales"].count()
    publish_catalog_tables({"stores": tables["stores"]}, "star_test", "append")
    assert spark.table("star_test.stores").count() == 2 * tables["stores"].count()
    publish_catalog_tables(tables, "star_test")
    assert spark.table("star_test.stores").count() == tables["stores"].count()


def test_bucketed_tables_join_without_shuffle(spark, small_dir):
    from tillstar.plans.analytics import daily_store_revenue
    from tillstar.sources.warehouse import publish_catalog_tables

    tables = jobs.published(spark, small_dir).tables
    spark.sql("CREATE DATABASE IF NOT EXISTS star_bucketed")
    publish_catalog_tables(tables, "star_bucketed", buckets=4)
    sales, transactions = spark.table("star_bucketed.sales"), spark.table("star_bucketed.transactions")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = sales.join(transactions, "transaction_id")
        text = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in text
    assert "Exchange" not in text
    report = daily_store_revenue(sales, spark.table("star_bucketed.stores"), transactions)
    expected = daily_store_revenue(tables["sales"], tables["stores"], tables["transactions"])
    assert report.exceptAll(expected).count() == 0 and expected.exceptAll(report).count() == 0

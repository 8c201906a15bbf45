"""Reading the text tables, and the folds that split them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import scratch_path


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids and whole texts of the table ``documents``."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")


def crc_fold(folds: int) -> Column:
    """Fold of a document by the checksum of its id as text; a missing id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so that later steps don't compute it again."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_about(df: DataFrame, rows: int, key: str) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer; which ones depends on their ``key`` alone."""
    share = min(1.0, rows / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))

"""Raw extract sources (Parquet table or delivered CSV) and the staging copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.nulls import null_tokens_to_null
from tillstar.schema import POS, RAW_COLUMNS
from tillstar.session import CODEC, materialize


class MissingColumnsError(ValueError):
    """The extract lacks required columns."""


def require_columns(df: DataFrame, required: list[str] | None = None) -> None:
    """Fail up front, by name, when any required column is absent."""
    missing = [c for c in (required or RAW_COLUMNS) if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"extract lacks required columns: {', '.join(missing)}")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that yields fewer splits than the session has cores.

    Cleaning is CPU work per value; an extract stored as one large row group would
    otherwise be cleaned by a single task. Large extracts already arrive in many
    splits and pass through untouched, so no extra shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_extract_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet extract of lines: ``src_pos`` plus the 29 text columns (others kept)."""
    df = spark.read.parquet(path)
    require_columns(df, [POS] + RAW_COLUMNS)
    return spread(df)


def read_extract_csv(
    spark: SparkSession,
    path: str,
    multi_line: bool = False,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read delivered CSV files by header name, every column as text, file order kept.

    Quotes are doubled inside quoted fields. ``src_pos`` orders lines across files:
    files are ranked by path and each line's offset within its split comes from
    the scan itself, so the position survives splitting a file across tasks.
    ``multi_line`` allows quoted newlines but then a file is read by one task.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", mode)
        .option("inferSchema", False)
        .csv(path)
    )
    require_columns(raw)
    tagged = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # One row per (file, split): a table that grows with the number of input splits.
    splits = tagged.select("_file", "_block").distinct()
    ranks = materialize(
        splits.select("_file", "_block", F.dense_rank().over(_split_order()).cast("long").alias("_split_rank"))
    )
    # Broadcast the split ranks only while their measured size fits the threshold.
    limit = _broadcast_limit(spark)
    n_splits = ranks.count()
    right = F.broadcast(ranks) if 0 <= n_splits * 256 <= limit else ranks
    with_pos = tagged.join(right, ["_file", "_block"])
    pos = (F.shiftleft(F.col("_split_rank"), 33) + F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))).alias(POS)
    return with_pos.select(pos, *[c for c in raw.columns])


def _split_order():
    from pyspark.sql import Window

    # One row per input split, so this single-partition window is bounded by the
    # split count, not by the lines.
    return Window.orderBy("_file", "_block")


def _broadcast_limit(spark: SparkSession) -> int:
    from tillstar.operators.dimension import broadcast_limit

    return broadcast_limit(spark)


def stage_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The staging view of an extract: position plus 29 text columns, null tokens as null.

    ``keep`` names further columns (such as the delivery id) to carry unchanged.
    """
    require_columns(raw, [POS] + RAW_COLUMNS)
    return raw.select(
        F.col(POS).cast("long").alias(POS),
        *[F.col(c) for c in keep],
        *[null_tokens_to_null(F.col(c)).alias(c) for c in RAW_COLUMNS],
    )


def write_staging(staged: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Replace the staging copy at ``path`` and check its row count against the rows read.

    Returns the staging table read back and its row count.
    """
    from pyspark.sql import Observation

    seen = Observation("staging_rows")
    staged.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", CODEC).parquet(path)
    written = seen.get["rows"]
    back = staged.sparkSession.read.parquet(path)
    stored = back.count()
    if stored != written:
        raise RuntimeError(f"staging copy holds {stored} rows but {written} were read")
    return back, int(stored)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """Read the whole staging copy back."""
    return spark.read.parquet(path)


def text_columns(df: DataFrame) -> list[str]:
    """Names of the string columns of a frame, in order."""
    from pyspark.sql import types as T

    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def column_types(df: DataFrame) -> list[tuple[str, str]]:
    """(name, type) of every column, for a printed profile of an extract."""
    return df.dtypes

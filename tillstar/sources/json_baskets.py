"""Sales delivered as JSON documents: one basket each, with its lines nested in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.plans.refresh import REPORT_COLUMNS, full_refresh
from tillstar.schema import POS, RAW_COLUMNS

#: Columns of a basket: its transaction, customer and store. The others belong to each line.
BASKET_COLUMNS = RAW_COLUMNS[: RAW_COLUMNS.index("sku")]
LINE_COLUMNS = RAW_COLUMNS[RAW_COLUMNS.index("sku") :]

_TEXTS = lambda names: [T.StructField(c, T.StringType()) for c in names]
_BROKEN = "_broken"
DOCUMENT = T.StructType(
    [*_TEXTS(BASKET_COLUMNS), T.StructField("lines", T.ArrayType(T.StructType([T.StructField(POS, T.LongType()), *_TEXTS(LINE_COLUMNS)]))), *_TEXTS([_BROKEN])]
)


def parse_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the files at ``path``, one per text line: ``basket`` if complete, else ``text``.

    Blank text lines are passed over.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN}
    texts = spark.read.text(path).where(F.col("value").rlike(r"\S"))
    parsed = texts.select("value", F.from_json("value", DOCUMENT, options).alias("basket"))
    broken = F.col("basket").isNull() | F.col(f"basket.{_BROKEN}").isNotNull()
    return parsed.select(F.when(broken, F.col("value")).alias("text"), F.when(~broken, F.col("basket").dropFields(_BROKEN)).alias("basket"))


def read_json_baskets(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(complete, broken) documents of the files at ``path``, one document per text line.

    Complete ones have the basket's columns and ``lines``; broken ones have their ``text``.
    """
    documents = parse_documents(spark, path)
    return documents.where("text IS NULL").select("basket.*"), documents.where("text IS NOT NULL").select("text")


def basket_lines(baskets: DataFrame) -> DataFrame:
    """One extract line (``src_pos`` and the 29 text columns) per nested line."""
    return baskets.select(*BASKET_COLUMNS, F.inline("lines")).select(POS, *RAW_COLUMNS)


def load_json_baskets(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Publish the star of all complete documents at ``path``, and return the run report.

    The star goes to ``<target>/star``. Broken documents are kept with their text in
    ``<target>/rejected``, and none of their lines are loaded.
    """
    # Parsed once for the broken ones and once for the lines: a copy of the parsed documents would be as large as the extract.
    seen = Observation("documents")
    documents = parse_documents(spark, path).observe(seen, F.count_if(F.col("text").isNull()).alias("complete"))
    broken = documents.where("text IS NOT NULL").select("text")
    broken.write.parquet(f"{target}/rejected")
    baskets, _ = read_json_baskets(spark, path)
    result = full_refresh(basket_lines(baskets), f"{target}/staging", f"{target}/star")
    rejected = spark.read.schema(broken.schema).parquet(f"{target}/rejected").count()
    counts = [seen.get["complete"], rejected, *(result.counts[c] for c in REPORT_COLUMNS)]
    return spark.createDataFrame([tuple(map(int, counts))], ", ".join(f"{c} long" for c in ("documents", "rejected", *REPORT_COLUMNS)))

"""Prepare the table ``documents`` for training a language model.

Documents without a letter go and the others' missing languages are filled in, one of
each group of near duplicates stays, passages that occur earlier in the corpus are cut
out, documents with benchmark items go, and the rest is packed into token sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. It is written as
Parquet and read back before the next stage, so a lost executor repeats one stage's tasks
at most. All stages but the last return the columns of ``documents``. Rows with null
texts, empty tables and extra columns pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import decontamination, language, packing, repeated_passages, simhash
from tillstar.llm.documents import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Fill in missing languages; drop documents whose language can't be told, null texts and those without a letter."""
    return language.with_language(docs, language.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group within two bits of SimHash."""
    return simhash.one_of_each_group(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out strings of 100 bytes or more that occur earlier; drop documents of which nothing is left.

    ``n_chars`` becomes the length of the text that is left.
    """
    found = repeated_passages.remove_repeats(docs, length=100, whole_characters=True)
    rows = found.where("n_removed = 0 OR trim(cast(kept AS string)) != ''")
    columns = {c: F.col(f"document.`{c}`") for c in docs.columns if c != "text"}
    columns["text"] = F.col("kept").cast("string")
    if "n_chars" in columns:
        columns["n_chars"] = F.length(columns["text"]).cast(docs.schema["n_chars"].dataType)
    return rows.select(*(columns[c].alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the table ``benchmark``, with up to a fifth of its words edited."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), similarity=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of at most 1024 ids, each a power of two long and from one document."""
    return packing.pack(docs, packing.default_tokenizer(), longest=1024)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

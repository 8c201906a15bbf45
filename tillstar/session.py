"""Session-level helpers: the shared checkpoint folder and materialisation."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, registered with the context.

    Materialised intermediates and job outputs without a caller-given location go
    below it, so every executor can read them back after a task or executor is lost.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None:
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder shared by all executors; "
                    "dense keys and published results are materialised there"
                )
            # A single-machine session has no shared storage to name: use a fresh folder of its own.
            import tempfile

            configured = tempfile.mkdtemp(prefix="tillstar-checkpoints-")
            spark.conf.set("spark.checkpoint.dir", configured)
        sc.setCheckpointDir(configured)
    return configured or sc.getCheckpointDir()


#: Codec of all Parquet copies and published tables: lines of text take about two thirds of the default codec's space.
CODEC = "zstd"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where a result must not be recomputed differently, for example after a
    range repartition whose sampled bounds could change between evaluations.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def side_by_side(work: Callable[[T], R], items: Iterable[T], threads: int = 4) -> Iterator[R]:
    """Results of ``work`` for each item, in order, each as soon as it is there; up to ``threads`` run at a time.

    For steps that don't need each other and start Spark jobs of their own: while one is
    planned, or down to its last tasks, the executors work on another.
    """
    with ThreadPoolExecutor(max(1, threads)) as pool:
        yield from pool.map(work, items)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for a job's own output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tillstar-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and read it back.

    Like :func:`materialize`, but later steps read only the columns that they need.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

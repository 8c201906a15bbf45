"""Log of a running refresh, written step by step so that it can be read while the run goes on."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from tillstar.schema import STAR_TABLES

SCHEMA = "step_no long, status string, table_name string, progress long, records long, seconds double"
#: Progress in percent once the extract is staged, the lines are cleaned, and each table is published.
STAGED, CLEANED, PUBLISHED = 20, 70, dict(zip(STAR_TABLES, (76, 82, 88, 94, 100)))


class RunLog:
    """Appends one row per finished step to the JSON table at ``path``; without a path nothing is logged."""

    def __init__(self, spark: SparkSession, path: str | None):
        self.spark, self.path = spark, path
        self.started, self.steps = time.monotonic(), 0

    def _add(self, status: str, table: str | None, progress: int, records: int | None) -> None:
        if self.path is None:
            return
        self.steps += 1
        row = (self.steps, status, table, progress, records, round(time.monotonic() - self.started, 2))
        self.spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").json(self.path)

    def staged(self, lines: int) -> None:
        self._add("Extract", None, STAGED, lines)

    def cleaned(self, lines: int) -> None:
        self._add("Transform", None, CLEANED, lines)

    def published(self, table: str, rows: int) -> None:
        self._add("Load", table, PUBLISHED[table], rows)

    def completed(self) -> None:
        self._add("Completed", None, 100, None)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """The steps finished so far, in order."""
    return spark.read.schema(SCHEMA).json(path).orderBy("step_no")

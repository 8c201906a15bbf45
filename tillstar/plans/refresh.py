"""Full refresh: raw extract to a published star, with a run report."""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.clean import clean_all_lines
from tillstar.plans.runlog import RunLog
from tillstar.plans.star import Star, build_star
from tillstar.schema import STAR_TABLES
from tillstar.sources.extract import stage_lines, write_staging
from tillstar.sources.warehouse import publish_tables, read_star

REPORT_COLUMNS = ["rows", "customers", "stores", "products", "transactions", "sales"]


@dataclass
class RefreshResult:
    """What a refresh published and how long it took."""

    star: Star
    warehouse: str
    tables: dict[str, DataFrame]
    counts: dict[str, int]
    elapsed_seconds: float

    def report(self, spark: SparkSession) -> DataFrame:
        row = tuple(int(self.counts[c]) for c in REPORT_COLUMNS)
        return spark.createDataFrame([row], ", ".join(f"{c} long" for c in REPORT_COLUMNS))


def full_refresh(raw: DataFrame, staging_path: str, warehouse: str, log_path: str | None = None) -> RefreshResult:
    """Stage, clean, model and publish; each table replaces its previous contents.

    The staging copy is written and checked first. The cleaned lines are
    materialised once and feed all five builders. Tables are written dimensions
    first and sales last, then registered as views under their names. The run
    report (row counts and elapsed seconds) is also written next to the tables.
    With ``log_path``, each finished step is logged there at once (see :mod:`tillstar.plans.runlog`).
    """
    spark = raw.sparkSession
    started = time.monotonic()
    log = RunLog(spark, log_path)
    staged, rows = write_staging(stage_lines(raw), staging_path)
    log.staged(rows)
    star = build_star(clean_all_lines(staged))
    log.cleaned(star.line_count)
    written = publish_tables(star.tables(), warehouse, on_written=log.published)
    tables = read_star(spark, warehouse, register=True)
    elapsed = round(time.monotonic() - started, 2)
    counts = {"rows": rows, **{t: written[t] for t in STAR_TABLES}}
    report = {**counts, "elapsed_seconds": elapsed}
    spark.createDataFrame([json.dumps(report)], "string").write.mode("overwrite").text(
        f"{warehouse.rstrip('/')}/_run_report"
    )
    log.completed()
    return RefreshResult(star, warehouse, tables, counts, elapsed)

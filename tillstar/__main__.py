"""Command line: run a full refresh or any job and write or show its result.

    python -m tillstar refresh EXTRACT STAGING WAREHOUSE [--csv]
    python -m tillstar job NAME TABLES_DIR [--out PATH] [--show N]
    python -m tillstar list

``spark.checkpoint.dir`` must name a folder shared by all executors (pass it
with ``--conf spark.checkpoint.dir=...`` through spark-submit, or ``--checkpoint``).
"""

from __future__ import annotations

import argparse
import sys

from tillstar import jobs


def job_names() -> list[str]:
    return sorted(n[4:] for n in dir(jobs) if n.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillstar")
    parser.add_argument("--checkpoint", help="shared checkpoint folder, when the session has none")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="stage, clean, model and publish an extract")
    r.add_argument("extract")
    r.add_argument("staging")
    r.add_argument("warehouse")
    r.add_argument("--csv", action="store_true", help="the extract is a folder of delivered CSV files")
    j = sub.add_parser("job", help="run one job over a folder of input tables")
    j.add_argument("name", choices=job_names())
    j.add_argument("tables_dir")
    j.add_argument("--out", help="write the result here as Parquet")
    j.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tillstar-{args.command}")
    if args.checkpoint:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint)
    spark = builder.getOrCreate()
    if args.command == "refresh":
        from tillstar.plans.refresh import full_refresh
        from tillstar.sources.extract import read_extract_csv, read_extract_table

        raw = read_extract_csv(spark, args.extract) if args.csv else read_extract_table(spark, args.extract)
        result = full_refresh(raw, args.staging, args.warehouse)
        result.report(spark).show()
        print(f"elapsed {result.elapsed_seconds} s")
        return 0
    df = getattr(jobs, f"run_{args.name}")(spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

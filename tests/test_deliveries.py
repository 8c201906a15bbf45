"""Corrections, restated months and date orders on small deliveries. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.functions.dates import parse_mixed_date
from tillstar.functions.text import strip_edges
from tillstar.plans.clean import clean_extract
from tillstar.plans.deliveries import (
    apply_corrected_deliveries,
    corrected_warehouse,
    current_deliveries,
    delivery_date_order,
    month_close_restatement,
)
from tillstar.plans.star import build_star
from tillstar.schema import RAW_COLUMNS, STAR_TABLES
from tillstar.sources.extract import stage_lines
from tillstar.sources.warehouse import read_star

HEADER = ",".join(RAW_COLUMNS)


def extract(spark, lines):
    """Extract lines from (position, delivery, values of some columns)."""
    rows = [(pos, file_id, *(values.get(c) for c in RAW_COLUMNS)) for pos, file_id, values in lines]
    return spark.createDataFrame(rows, ", ".join(["src_pos long", "file_id long", *(f"{c} string" for c in RAW_COLUMNS)]))


def log(spark, rows):
    """Delivery log from (delivery, name, day of January 2024, accepted)."""
    at = lambda day: dt.datetime(2024, 1, 1) + dt.timedelta(days=day - 1)
    return spark.createDataFrame(
        [(i, name, at(day), HEADER if ok else "sku,qty") for i, name, day, ok in rows], "file_id long, file_name string, arrived_at timestamp_ntz, header_line string"
    )


def line(sku, amount="5", date="3/1/2024", **others):
    return {"sku": sku, "line_amount": amount, "qty": "1", "transaction_date": date, **others}


def test_a_correction_takes_back_the_lines_of_the_delivery_it_replaces(spark, scratch):
    deliveries = log(spark, [(1, "a.csv", 1, True), (2, "a.csv", 2, True), (3, "a.csv", 3, False), (4, "b.csv", 1, True), (5, "c.csv", 1, False), (7, "d.csv", 4, True), (6, "d.csv", 4, True)])
    lines = extract(spark, [
        (1, 1, line("A")), (2, 1, line("B")), (3, 2, line("A")), (4, 2, line("C")), (5, 2, line("C")), (6, 3, line("X")), (7, 4, line("B")), (8, 5, line("Y")),
        (9, 6, line("D")), (10, 7, line("D")),
    ])
    root = f"{scratch}/corrected"
    report = sorted(map(tuple, apply_corrected_deliveries(deliveries, lines, root).collect()))
    assert report == [("a.csv", 2, 1, 3, 1, 1), ("b.csv", 4, 0, 1, 1, 0), ("d.csv", 7, 1, 1, 0, 0)]
    target = corrected_warehouse(deliveries, lines, root)
    got = read_star(spark, f"{target}/star", register=False)
    assert {r.sku for r in got["products"].collect()} == {"A", "B", "C", "D"}
    want = build_star(clean_extract(stage_lines(lines.where("file_id IN (2, 4, 7)")))).tables()
    for name in STAR_TABLES:
        assert sorted(map(str, got[name].collect())) == sorted(map(str, want[name].collect()))
    # Applied again, nothing is written; after a further correction, there is a new star.
    assert corrected_warehouse(deliveries, lines, root) == target
    later = deliveries.unionByName(log(spark, [(8, "b.csv", 9, True)]))
    assert corrected_warehouse(later, lines, root) != target
    assert {r.current_file_id for r in current_deliveries(later).collect()} == {2, 7, 8}


def test_published_star_equals_a_refresh_of_current_deliveries(spark, small_dir, scratch):
    deliveries, lines = jobs.table(spark, small_dir, "extract_files"), jobs.extract(spark, small_dir)
    target = corrected_warehouse(deliveries, lines, scratch)
    ids = [r.current_file_id for r in current_deliveries(deliveries).collect()]
    want = build_star(clean_extract(stage_lines(lines.where(F.col("file_id").isin(ids)))))
    got = read_star(spark, f"{target}/star", register=False)
    assert got["sales"].exceptAll(want.sales).isEmpty() and got["sales"].count() == want.line_count


def test_late_files_restate_only_later_months(spark):
    deliveries = log(spark, [(1, "a", 31, True), (2, "b", 40, True), (3, "c", 80, True)])
    rows = [
        (1, 1, line("A", "1.10")), (2, 1, line("B", None)), (3, 1, line("A", "1.10")), (4, 2, line("A", "1.10")), (5, 2, line("C", "-0.10")),
        (6, 2, line("D", "7", "5/2/2024")), (7, 3, line("E", "2")), (8, 9, line("F", "9")), (9, 1, line("G", "3", "never")), (10, 3, line("H", None, "1/4/2024")),
    ]
    month = lambda m: dt.date(2024, m, 1)
    want = [(month(1), month(1), 2, 2, 1.1), (month(1), month(2), 1, 3, 1.0), (month(1), month(3), 1, 4, 3.0), (month(2), month(2), 1, 1, 7.0), (month(4), month(3), 1, 1, 0.0)]
    report = lambda log_, lines: sorted(map(tuple, month_close_restatement(log_, stage_lines(extract(spark, lines), keep=("file_id",))).collect()))
    assert report(deliveries, rows) == want
    again = deliveries.unionByName(log(spark, [(4, "b", 90, True)]))
    assert report(again, rows + [(20 + pos, 4, values) for pos, file_id, values in rows if file_id == 2]) == want


def test_each_delivery_settles_its_own_date_order(spark):
    dates = {
        1: ["03/25/2024", "03/04/2024", " 3-4-2024 9:30", "31/12/2024", "12/31/24", "2024-05-06"],
        2: ["03/04/2024", "5/6/24"],
        3: ["13/01/2024", "01/13/2024", "02/03/2024"],
        4: ["31/02/2024", "45/45/2024", None, "N/A", "7 Mar 2024", "02.13.2024", "02.03.2024"],
    }
    rows = [(10 * i + k, i, {"transaction_date": d}) for i, ds in dates.items() for k, d in enumerate(ds)]
    lines, evidence = delivery_date_order(stage_lines(extract(spark, rows), keep=("file_id",)))
    read = {r.src_pos: (r.date_order, r.transaction_date) for r in lines.collect()}
    day = lambda *d: dt.datetime(2024, *d)
    want = {
        1: [day(3, 25), day(3, 4), day(3, 4, 9, 30), day(12, 31), day(12, 31), day(5, 6)], 2: [day(4, 3), day(6, 5)],
        3: [day(1, 13), day(1, 13), day(3, 2)], 4: [None, None, None, None, day(3, 7), day(2, 13), day(2, 3)],
    }
    order = {1: "month_first", 2: "day_first", 3: "day_first", 4: "month_first"}
    assert read == {10 * i + k: (order[i], d) for i, ds in want.items() for k, d in enumerate(ds)}
    assert {r.file_id: (r.day_first_lines, r.month_first_lines, r.conflict) for r in evidence.collect()} == {
        1: (1, 2, True), 2: (0, 0, False), 3: (1, 1, True), 4: (0, 1, False)
    }


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_day_first_deliveries_read_as_cleaning_reads_them(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    plain = jobs.staged(spark, tables_dir).select("src_pos", parse_mixed_date(strip_edges(F.col("transaction_date"))).alias("plain"))
    read = jobs.run_delivery_date_order(spark, tables_dir)
    assert read.count() == plain.count()
    assert read.where("date_order = 'day_first'").join(plain, "src_pos").where("NOT (plain <=> transaction_date)").isEmpty()

"""Work that is saved: steps that don't need each other overlap, and rules are put together once."""

from threading import Barrier

from tillstar import jobs
from tillstar.plans import clean, star
from tillstar.sources import warehouse


def meeting(function, n):
    """``function``, each call of which waits until ``n`` have begun."""
    barrier = Barrier(n, timeout=60)

    def met(*args, **kwargs):
        barrier.wait()
        return function(*args, **kwargs)

    return met


def test_dimensions_are_built_and_published_side_by_side(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(star, "build_dimension", meeting(star.build_dimension, 4))
    tables = star.build_star(clean.clean_all_lines(jobs.staged(spark, small_dir))).tables()
    monkeypatch.setattr(warehouse, "write_table", meeting(warehouse.write_table, 4))
    told = []
    dimensions = {name: frame for name, frame in tables.items() if name != "sales"}
    written = warehouse.publish_tables(dimensions, scratch, on_written=lambda name, n: told.append(name))
    assert told == list(written) == ["customers", "stores", "products", "transactions"]
    assert all(spark.read.parquet(f"{scratch}/{name}").count() == n for name, n in written.items())


def test_cleaning_rules_are_put_together_once(spark, small_dir, monkeypatch):
    staged = jobs.staged(spark, small_dir)
    first = clean.clean_all_lines(staged)
    monkeypatch.setattr(clean, "clean_values", None)
    assert clean.clean_all_lines(staged).schema == first.schema

"""A copy of the star without people's names and contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.pseudonyms import Pseudonyms
from tillstar.sources.warehouse import publish_tables, read_star

#: Columns that name or reach a person, by table.
PERSONAL = {
    "customers": ["customer_first_name", "customer_last_name", "customer_email", "customer_phone"],
    "stores": ["store_manager"],
    "transactions": ["cashier_name"],
}
#: Cleaning fills this in for a missing name.
NO_NAME = "unknown"


def pseudonymised_star(spark: SparkSession, tables: dict[str, DataFrame], secret: str, warehouse: str) -> dict[str, DataFrame]:
    """Publish a copy of the star at ``warehouse`` with pseudonyms for people's names and contacts.

    Equal values of a column get equal pseudonyms and different values different ones,
    so joins, counts and groupings give the same numbers. Nulls, blanks and the name
    'unknown' stay. The same secret gives the same pseudonyms in every run; without it
    they can't be found by trying values. Returns the copy's tables.
    """
    names = Pseudonyms(spark, secret)

    def hidden(column: str):
        value = F.col(column)
        return F.when(value.rlike(r"\S") & (value != NO_NAME), names.of(value, column)).otherwise(value)

    copies = {t: frame.withColumns({c: hidden(c) for c in PERSONAL.get(t, [])}) for t, frame in tables.items()}
    publish_tables(copies, warehouse)
    return read_star(spark, warehouse, register=False)

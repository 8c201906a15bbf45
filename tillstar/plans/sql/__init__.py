"""DuckDB SQL stating what each report returns, for tests.

Each ``<name>.sql`` file is a query over the star, which ``star_from_extract.sql``
builds from the raw ``pos_extract`` view as common table expressions. A query
file that starts with a comma adds its own CTEs after those.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the reports that have DuckDB SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "star_from_extract.sql"
    )


def star_sql(query: str) -> str:
    """DuckDB text of a query over the star: the star's CTEs followed by ``query``."""
    return f"{_text('star_from_extract').rstrip()}\n{query.strip()}"


def duckdb_sql(name: str) -> str:
    """Full DuckDB text of a report."""
    return star_sql(_text(name))

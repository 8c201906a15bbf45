"""Order-free comparison of query results as normalised row lists."""

import datetime
import decimal

import numpy as np
import pandas as pd


def norm(v):
    if v is None or v is pd.NaT or (not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v)):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime.combine(v, datetime.time())
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    return v


def rows(df: pd.DataFrame, cols):
    out = [tuple(norm(x) for x in rec) for rec in df[cols].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def duck(tables_dir: str, sql: str, names=("pos_extract", "extract_files", "sql_requests")) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    for t in names:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.sql(sql).df()

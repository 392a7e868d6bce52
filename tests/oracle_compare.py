"""Comparison of a Spark query result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


TOLERANCE = 1e-6


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _cell(v.item())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return str(list(v))
    return v


def _order_key(row: tuple) -> tuple:
    return tuple("~" if v is None else (f"{v:.3f}" if isinstance(v, float) else str(v)) for v in row)


def normalized(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows, key=_order_key)


def _same(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return a == b


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    got = spark_df.toPandas()
    want = con.execute(sql).to_arrow_table().to_pandas(date_as_object=True)
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    g, w = normalized(got), normalized(want)
    if len(g) != len(w):
        return False, f"{len(g)} vs {len(w)} rows; first rows {g[:2]} vs {w[:2]}"
    bad = [(x, y) for x, y in zip(g, w) if len(x) != len(y) or not all(_same(a, b) for a, b in zip(x, y))]
    if bad:
        return False, f"{len(bad)} of {len(g)} rows differ, such as {bad[:2]}"
    return True, f"{len(g)} rows"

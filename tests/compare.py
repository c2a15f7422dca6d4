"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = ("sensor_feed", "text_lines", "card_transactions", "metric_tags", "sensor_temperatures")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in PROJECT_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        series = out[col]
        if pd.api.types.is_datetime64_any_dtype(series):
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = series.astype("datetime64[us]").astype("int64").where(series.notna(), None)
        else:
            out[col] = series.map(_plain)
    return out


def _plain(value):
    """Dates as epoch microseconds at midnight UTC, arrays as lists, pandas NA as None."""
    if isinstance(value, np.ndarray):
        return value.tolist()
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, datetime.datetime):
        return int(pd.Timestamp(value).tz_localize(None).value // 1000) if value.tzinfo is None else int(
            pd.Timestamp(value).tz_convert("UTC").tz_localize(None).value // 1000
        )
    if isinstance(value, datetime.date):
        return int(pd.Timestamp(value).value // 1000)
    return value


def _key(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return (0, "")
    if isinstance(value, float):
        return (1, f"{round(value, 6):.6f}")
    return (1, str(value))


def frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6):
    """Row multisets equal, column by column, floats within tolerance. Returns (ok, message)."""
    if list(actual.columns) != list(expected.columns):
        return False, f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    if len(actual) != len(expected):
        return False, f"row counts differ: {len(actual)} vs {len(expected)}"
    a = _normalize(actual)
    e = _normalize(expected)
    a_rows = sorted((tuple(r) for r in a.itertuples(index=False)), key=lambda r: tuple(_key(v) for v in r))
    e_rows = sorted((tuple(r) for r in e.itertuples(index=False)), key=lambda r: tuple(_key(v) for v in r))
    for ra, re_ in zip(a_rows, e_rows):
        for va, ve in zip(ra, re_):
            a_null = va is None or (isinstance(va, float) and math.isnan(va))
            e_null = ve is None or (isinstance(ve, float) and math.isnan(ve))
            if a_null or e_null:
                if a_null != e_null:
                    return False, f"null mismatch: {ra} vs {re_}"
                continue
            if isinstance(va, float) or isinstance(ve, float):
                if not math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"value mismatch: {ra} vs {re_}"
            elif va != ve:
                return False, f"value mismatch: {ra} vs {re_}"
    return True, "ok"

"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLES = (
    "gtfs_agency", "gtfs_routes", "gtfs_stops", "gtfs_calendar", "gtfs_calendar_dates", "gtfs_trips",
    "gtfs_stop_times", "departure_log", "board_responses", "station_lines", "station_lists", "predictors",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted(((str(k), _norm(x, digits)) for k, x in v.items()), key=lambda p: p[0]))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 6):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 6):
    rel = con.execute(sql)
    out = []
    for r in rel.fetchall():
        out.append(tuple(_norm(x, digits) for x in r))
    return out


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def compare(df, con, sql: str, digits: int = 6) -> tuple[bool, str]:
    """True when both sides hold the same bag of rows (columns in the same order)."""
    a = sorted(spark_rows(df, digits), key=_key)
    b = sorted(duck_rows(con, sql, digits), key=_key)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; only spark {only_a}; only duckdb {only_b}"

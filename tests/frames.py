"""Helpers to compare Spark results with reference SQL results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def canon(value):
    """A comparable text form: dates ISO, numbers rounded to 6 places, null as None."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return f"{round(value, 6):.6f}"
    if isinstance(value, decimal.Decimal):
        return f"{round(float(value), 6):.6f}"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.hour == value.minute == value.second == value.microsecond == 0:
            return value.strftime("%Y-%m-%d") + "T0"
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat() + "T0"
    if type(value).__module__ == "numpy":
        return canon(value.item())
    if value is pd.NaT:
        return None
    return str(value)


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(canon(r[c]) for c in columns) for r in records),
                  key=lambda t: tuple("" if v is None else "\u0001" + v for v in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql: str, columns: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    data = cur.fetchall()
    recs = [dict(zip(cols, r)) for r in data]
    use = columns or cols
    return cols, rows_of(recs, use)


def diff_rows(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"only spark ({sum((ca - cb).values())}): {only_a}\nonly sql ({sum((cb - ca).values())}): {only_b}"

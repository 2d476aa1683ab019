"""Run the library's reference SQL on DuckDB and compare it with a Spark result.

Each job that has an exact SQL statement of its result ships it as a constant in the
``reference_sql`` module beside its code. DuckDB runs it over the same Parquet tables,
registered as views under their table names; this gives an independent second
computation for tests.
"""

from __future__ import annotations

import math
from importlib import resources

RAW_TABLES = (
    "click_log buy_log video_responses video_comments sentiment_terms bookings price_bars "
    "sql_examples schema_columns risk_requests shop_products shop_sale_lines customer orders "
    "documents benchmark embeddings labels lineitem part supplier nation region events pages "
    "conversations"
).split()


def load_sql(package: str, name: str) -> str:
    """The text of ``<name>.sql`` shipped inside ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def duckdb_connection(root: str):
    import os

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = f"{root.rstrip('/')}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if hasattr(v, "as_py"):
        v = v.as_py()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    if hasattr(v, "isoformat"):
        try:
            import pandas as pd

            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (TypeError, ValueError):
            return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), places)
    return v


def normalised_rows(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def compare(spark_df, con, sql: str, places: int = 6) -> list[str]:
    """Differences between a Spark result and the SQL result; empty when they agree."""
    problems = []
    names, drows = duckdb_rows(con, sql)
    if list(spark_df.columns) != names:
        problems.append(f"columns differ: spark={spark_df.columns} sql={names}")
        return problems
    srows = normalised_rows(spark_rows(spark_df), places)
    drows = normalised_rows(drows, places)
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark={len(srows)} sql={len(drows)}")
    bad = [(a, b) for a, b in zip(srows, drows) if a != b]
    for a, b in bad[:5]:
        problems.append(f"spark={a}\n   sql={b}")
    if bad:
        problems.append(f"{len(bad)} differing rows")
    return problems

"""Run DuckDB SQL over a folder of Parquet tables registered as views."""

from __future__ import annotations

import os

import duckdb

TABLES = ("trips", "taxi_zones", "rate_codes", "payment_types")


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows

"""Run expected-result SQL in DuckDB over the input tables, registered as views."""

from __future__ import annotations

import os

import duckdb

TABLES = (
    "raw_orders", "raw_customers", "weather_payloads", "passengers",
    "landed_files", "load_ledger", "file_routes",
    "raw_order_items", "raw_products", "raw_category_names", "raw_sellers",
    "raw_order_payments", "raw_order_reviews",
)


def rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()

"""Typed tables from landed files, and the records that don't fit."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_dir
from sparkelt.jobs import landing as jobs
from sparkelt.plans.typed_load import typed_load
from sparkelt.session import configure


def test_types_follow_names_and_bad_records_stay_apart(spark, tmp_path):
    # Made-up files: columns in another order, one column missing, and a bad
    # record of each kind between good ones.
    one = (
        b'order_id,price,shipping_date,order_item_id,zip\n'
        b'a,1.5,2018-02-28 10:00:00,+01,01310\n'
        b'b,1.5,2018-02-30 10:00:00,1,0\n'
        b'c,one,2018-02-28,1.0,0\n'
        b'd,1e3,2018-02-28T10:00:00,,\n'
        b'e,1\n'
        b'f,1,,1,0,more\n'
        b'g,,,99999999999999999999,0\n'
    )
    two = b'\xef\xbb\xbf"PRICE","order_id"\r\n"-.5","h, ""i"""\r\n'
    at = dt.datetime(2018, 11, 1)
    files = [("x/items.csv", "items.csv", one), ("y/items.csv", "items.csv", two), ("z/items.csv", "items.csv", b"price\n"), ("z/o.txt", "o.txt", b"-")]
    landed = configure(spark).createDataFrame(
        [(i, path, name, at, len(c), c) for i, (path, name, c) in enumerate(files)],
        "file_id bigint, path string, file_name string, modification_time timestamp, length bigint, content binary",
    )
    routes = spark.createDataFrame([("items", "ITEMS")], "file_stem string, table_name string")
    loaded = typed_load(landed, routes, str(tmp_path))
    assert sorted(map(tuple, loaded.report.collect())) == [("x/items.csv", "ITEMS", 2, 5), ("y/items.csv", "ITEMS", 1, 0), ("z/items.csv", "ITEMS", 0, 0)]
    rows = spark.table("TYPED_ITEMS")
    assert dict(rows.dtypes) == {"ORDER_ID": "string", "PRICE": "double", "SHIPPING_DATE": "timestamp_ntz", "ORDER_ITEM_ID": "bigint", "ZIP": "string"}
    ten = dt.datetime(2018, 2, 28, 10)
    got = rows.select("ORDER_ID", "PRICE", "SHIPPING_DATE", "ORDER_ITEM_ID", "ZIP").orderBy("ORDER_ID").collect()
    assert list(map(tuple, got)) == [("a", 1.5, ten, 1, "01310"), ("d", 1000.0, ten, None, None), ('h, "i"', -0.5, None, None, None)]
    reasons = {r.FIELDS[0]: r.REASON for r in spark.read.parquet(loaded.rejects).collect()}
    assert reasons == {
        "b": "not of its type: SHIPPING_DATE",
        "c": "not of its type: PRICE, SHIPPING_DATE, ORDER_ITEM_ID",
        "e": "2 fields instead of 5",
        "f": "6 fields instead of 5",
        "g": "not of its type: ORDER_ITEM_ID",
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_ingested_record_is_loaded_or_rejected(spark, folder):
    d = data_dir(folder)
    typed = {r.PATH: (r.TABLE_NAME, r.LOADED + r.REJECTED) for r in jobs.marketplace_typed_load(spark, d).collect()}
    plain = {r.PATH: (r.TABLE_NAME, r.ROWS) for r in jobs.marketplace_ingest(spark, d).collect() if r.TABLE_NAME}
    assert typed == plain

"""Records, texts and numbers that are odd but allowed, or must be refused."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkelt.functions.temporal import parse_timestamp_ntz
from sparkelt.functions.text import folded_key
from sparkelt.plans import landing_reports, orders
from sparkelt.session import configure
from sparkelt.sinks.csv import write_csv
from sparkelt.sources.csv import read_csv_typed
from sparkelt.streaming.orders import stream_hourly_windows

LANDED = "file_id long, path string, file_name string, modification_time timestamp, length long, content binary"


def _landed(spark, files: dict[str, bytes]):
    when = dt.datetime(2024, 1, 1)
    rows = [(i, path, path.rsplit("/", 1)[-1], when, len(c), c) for i, (path, c) in enumerate(files.items())]
    return spark.createDataFrame(rows, LANDED)


def test_drop_with_only_an_empty_archive_is_guarded(spark):
    empty_zip = b"PK\x05\x06" + bytes(18)
    got = landing_reports.input_guard(_landed(spark, {"landing/d9/all.zip": empty_zip}), ["shop"])
    assert [tuple(r) for r in got.collect()] == [("landing/d9", "shop", "missing")]


@pytest.mark.parametrize("text", ["2018", "2018-01-01", "2018-01-01 10:00:00+05:00"])
def test_other_time_texts_fail(spark, text):
    configure(spark)
    with pytest.raises(Exception):
        spark.createDataFrame([(text,)], "t string").select(parse_timestamp_ntz("t")).collect()


def test_both_time_forms_parse(spark):
    df = spark.createDataFrame([("2018-01-01 10:00:00",), ("2018-01-01T10:00:00",), (None,)], "t string")
    when = dt.datetime(2018, 1, 1, 10)
    assert [r[0] for r in df.select(parse_timestamp_ntz("t")).collect()] == [when, when, None]


def test_keys_ignore_any_white_space_and_accent(spark):
    df = spark.createDataFrame([("São Paulo ",), ("sao paulo",), ("Åre",), ("are",)], "c string")
    assert [r[0] for r in df.select(folded_key("c")).collect()] == ["sao paulo", "sao paulo", "are", "are"]


def test_csv_tells_empty_text_from_null(spark, tmp_path):
    rows = [("",), (None,), ("\\N",), ("\\\\N",), (" a ",), ('"',)]
    write_csv(spark.createDataFrame(rows, "s string").coalesce(1), str(tmp_path / "c"))
    got = read_csv_typed(spark, str(tmp_path / "c"), {"s": "string"})
    assert [tuple(r) for r in got.collect()] == rows


def _orders(spark, rows):
    like = ", ".join(f"{c} {'timestamp' if c == 'ingested_at' else 'string'}" for c in orders.RAW_ORDER_COLUMNS)
    full = [tuple(r.get(c) for c in orders.RAW_ORDER_COLUMNS) for r in rows]
    return spark.createDataFrame(full, like)


def test_no_orders_give_no_late_arrivals(spark):
    assert orders.late_order_arrivals(_orders(spark, [])).count() == 0


def test_later_run_adds_to_an_open_window(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    row = lambda i, minute: {
        "order_id": f"o{i}", "customer_id": "c", "order_purchase_timestamp": f"2018-01-01 10:{minute}:00",
        "ingested_at": dt.datetime(2018, 1, 1, 11, i),
    }
    counts = []
    for i, minute in ((1, "05"), (2, "50")):
        batch = _orders(spark, [row(i, minute)])
        batch.write.mode("append").parquet(source)
        stream = spark.readStream.schema(batch.schema).parquet(source)
        counts.append([r.orders for r in stream_hourly_windows(stream, root, str(tmp_path / "checkpoint")).collect()])
    assert counts == [[1], [2]]

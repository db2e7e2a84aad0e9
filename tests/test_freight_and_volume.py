"""Freight by distance and the volume forecast against plain versions."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

import duck
from conftest import bag, data_dir
from sparkelt.jobs import sales as jobs
from sparkelt.plans import freight, order_volume
from sparkelt.plans.marketplace_sql import FACT_ORDER_ITEMS_SQL
from sparkelt.plans.marts_sql import INT_ORDERS_JOIN_CUSTOMERS_SQL
from sparkelt.plans.orders_sql import LATEST_ORDER_STATE_SQL
from sparkelt.session import configure
from sparkelt.sources import landing

ITEMS_SQL = f"""
SELECT i.customer_state, i.customer_city, s.seller_state, s.seller_city, i.freight_value,
       epoch(CAST(o.order_delivered_customer_date AS TIMESTAMP) - CAST(o.order_purchase_timestamp AS TIMESTAMP)) / 86400
FROM ({FACT_ORDER_ITEMS_SQL}) i
JOIN ({LATEST_ORDER_STATE_SQL}) o ON o.order_id = i.order_id AND o.order_status = 'delivered'
  AND o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
LEFT JOIN raw_sellers s ON s.seller_id = i.seller_id
"""


def _key(state, city):
    if state is None or city is None:
        return None
    plain = "".join(c for c in unicodedata.normalize("NFD", city) if not unicodedata.combining(c))
    return state.upper(), " ".join(plain.lower().split())


def _text(content: bytes) -> str:
    content = content.removeprefix(b"\xef\xbb\xbf")
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode("latin-1")


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_freight_by_distance_matches_a_plain_loop(spark, folder):
    d = data_dir(folder)
    files = landing.candidates(configure(spark).read.parquet(f"{d}/landed_files.parquet")).where(f"FILE_NAME = '{freight.PLACES_FILE}'")
    places = {tuple(r.items()) for f in files.collect() for r in csv.DictReader(io.StringIO(_text(bytes(f.CONTENT)), newline=""))}
    points = defaultdict(list)
    for place in map(dict, places):
        lat, lng, city, state = (place[f"geolocation_{c}"] or None for c in ("lat", "lng", "city", "state"))
        if lat and lng:
            points[_key(state, city)].append((float(lat), float(lng)))
    points.pop(None, None)
    centre = {city: np.radians(np.mean(at, axis=0)) for city, at in points.items()}
    groups = defaultdict(list)
    for state, city, seller_state, seller_city, cost, days in duck.rows(ITEMS_SQL, d):
        a, b = centre.get(_key(state, city)), centre.get(_key(seller_state, seller_city))
        km = None
        if a is not None and b is not None:
            cosine = math.sin(a[0]) * math.sin(b[0]) + math.cos(a[0]) * math.cos(b[0]) * math.cos(a[1] - b[1])
            km = int(6371 * math.acos(min(1.0, cosine)) // 100 * 100)
        groups[km].append((cost, days))
    want = []
    for km, rows in groups.items():
        costs = [c for c, _ in rows if c is not None]
        want.append((km, len(rows), sum(costs) / len(costs) if costs else None, sum(x for _, x in rows) / len(rows)))
    assert len(want) > 1
    assert bag(jobs.freight_by_distance(spark, d).collect()) == bag(want)


def test_distance_of_known_points(spark):
    # A quarter of the way round, opposite points, and one point twice.
    points = [(0.0, 0.0, 0.0, 90.0), (0.0, 0.0, 0.0, 180.0), (-23.5, -46.6, -23.5, -46.6)]
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(freight.great_circle_km(df.a, df.b, df.c, df.d)).collect()]
    assert got == pytest.approx([6371 * math.pi / 2, 6371 * math.pi, 0.0])


def _weekly(folder):
    """Last day, and distinct orders by state and week, where week 0 is the first
    of the last four."""
    last, = duck.rows(f"SELECT max(order_purchase_date) FROM ({INT_ORDERS_JOIN_CUSTOMERS_SQL})", data_dir(folder))[0]
    sql = f"""SELECT customer_state, CAST(floor((date_diff('day', DATE '{last}', order_purchase_date) + 27) / 7.0) AS INT), count(DISTINCT order_id)
              FROM ({INT_ORDERS_JOIN_CUSTOMERS_SQL}) WHERE order_purchase_date IS NOT NULL GROUP BY 1, 2"""
    return last, {(s, w): n for s, w, n in duck.rows(sql, data_dir(folder))}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_forecast_matches_a_fitted_line(spark, folder):
    last, counts = _weekly(folder)
    states = {s for s, _ in counts}
    want = []
    for start in (0, 4):
        past = {k: n for k, n in counts.items() if start - 52 <= k[1] < start}
        length = min(26, max((start - w for _, w in past), default=0))
        ages = np.arange(-length, 0)
        totals = [sum(n for (_, w), n in past.items() if w == start + a) for a in ages]
        line = np.polyfit(ages, totals, min(1, length - 1)) if length else [0.0]
        for s in states:
            share = sum(n for (t, _), n in past.items() if t == s) / max(1, sum(past.values()))
            for step in range(4):
                week = start + step
                orders = counts.get((s, week), 0) if start == 0 else None
                want.append((s, last + dt.timedelta(days=7 * week - 27), orders, max(0.0, float(np.polyval(line, step))) * share))
    assert bag(jobs.order_volume_forecast(spark, data_dir(folder)).collect()) == bag(want)


def test_forecast_beats_the_month_before(spark):
    last, counts = _weekly("sf0.1")
    rows = jobs.order_volume_forecast(spark, data_dir("sf0.1")).where("orders IS NOT NULL").collect()
    assert sum(r.orders for r in rows) >= 2000
    before = lambda r: counts.get((r.customer_state, (r.week_start - last).days // 7), 0)
    assert {(r.week_start - last).days for r in rows} == {-27, -20, -13, -6}
    naive = sum(abs(r.orders - before(r)) for r in rows)
    assert sum(abs(r.orders - r.forecast) for r in rows) <= 0.9 * naive


def test_later_orders_leave_earlier_forecasts_alone(spark):
    # Made-up counts: steady weeks, then a last month that differs between the two.
    def forecast(late):
        weeks = [("a", w, 10) for w in range(-30, 0)] + [(None, w, 5) for w in range(-9, 0, 2)] + [("a", 3, late), ("new", 2, late)]
        rows = [(*r, dt.date(2018, 9, 30)) for r in weeks]
        out = order_volume.forecast_orders(spark.createDataFrame(rows, "customer_state string, week int, orders bigint, last_day date"))
        return {(r.customer_state, r.week_start): r.forecast for r in out.collect() if r.week_start <= dt.date(2018, 9, 30)}

    few, many = forecast(1), forecast(1000)
    assert few == many and len(few) == 12
    assert all(v == 0 for (s, _), v in few.items() if s == "new")

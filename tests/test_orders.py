"""Order reports against DuckDB SQL, brute-force checks of the running
maximum, and the laws of the sample and the approximate reports."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import duck
from conftest import bag, data_dir
from sparkelt.operators.running import max_before
from sparkelt.plans import marts_sql, orders


def _frames(spark, folder):
    d = data_dir(folder)
    return d, spark.read.parquet(f"{d}/raw_orders.parquet"), spark.read.parquet(f"{d}/raw_customers.parquet")


def test_max_before_matches_brute_force(spark):
    # Made-up rows with ties in the order column and null values.
    rows = [(i // 3, None if i % 5 == 0 else (i * 37) % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "t long, v long")
    got = max_before(df, "t", "v", "m", buckets=7).collect()
    best = defaultdict(lambda: None)
    for t, v in rows:
        prior = [x for tt, x in rows if tt < t and x is not None]
        best[t] = max(prior) if prior else None
    assert bag(got) == bag([(t, v, best[t]) for t, v in rows])


def test_order_sample_laws(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_orders.parquet")
    s1 = orders.order_sample(raw).collect()
    s2 = orders.order_sample(raw).collect()
    assert bag(s1) == bag(s2)
    full = bag(raw.collect())
    sample = bag(s1)
    assert all(full[r] >= n for r, n in sample.items())
    canon = raw.select(F.lower(F.trim("order_status")).alias("s"))
    n_by = {r.s: r["count"] for r in canon.groupBy("s").count().collect()}
    k_by = defaultdict(int)
    for r in s1:
        k_by[r.order_status.strip().lower() if r.order_status is not None else None] += 1
    for s, n in n_by.items():
        assert abs(k_by[s] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_approx_geography_within_tolerance(spark, sf001):
    d, o, c = _frames(spark, "sf0.01")
    from sparkelt.plans import marts

    pairs = orders.kept_pairs(o, c)
    approx = {tuple(r)[:4]: tuple(r)[4:] for r in marts.fact_orders_geography_approx(pairs).collect()}
    exact = {tuple(r)[:4]: tuple(r)[4:] for r in duck.rows(marts_sql.FACT_ORDERS_GEOGRAPHY_SQL, d)}
    assert set(approx) == set(exact)
    for key, (eo, ec) in exact.items():
        ao, ac = approx[key]
        for a, e in ((ao, eo), (ac, ec)):
            if e <= 10:
                assert a == e
            assert abs(a - e) <= max(math.ceil(0.2 * e), 0)


def test_distinct_persons_by_month_within_tolerance(spark, sf001):
    d, o, c = _frames(spark, "sf0.01")
    got = {r.purchase_month: r.persons for r in orders.distinct_customers_by_month_approx(orders.kept_pairs(o, c)).collect()}
    sql = f"""SELECT CAST(date_trunc('month', order_purchase_date) AS DATE), count(DISTINCT customer_unique_id)
              FROM ({marts_sql.INT_ORDERS_JOIN_CUSTOMERS_SQL}) GROUP BY 1"""
    want = dict(duck.rows(sql, d))
    assert set(got) == set(want)
    close = sum(abs(got[m] - e) <= math.ceil(0.03 * e) for m, e in want.items())
    assert close >= 0.95 * len(want)


def test_lead_time_quantiles_rank_tolerance(spark, sf001):
    d, o, c = _frames(spark, "sf0.01")
    pairs = orders.delivered_pairs(o, c)
    lead = defaultdict(list)
    for r in pairs.select("customer_state", "lead_days").collect():
        lead[r.customer_state].append(r.lead_days)
    for r in orders.delivery_lead_time_quantiles(pairs).collect():
        values = sorted(lead[r.customer_state])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_current_customer_record_is_one_per_account(spark, odd):
    c = spark.read.parquet(f"{odd}/raw_customers.parquet")
    cur = orders.customer_current_record(c)
    assert cur.count() == c.select("customer_id").distinct().count()
    # The chosen record is one of the account's own rows.
    assert cur.select(*orders.RAW_CUSTOMER_COLUMNS).join(c, list(orders.RAW_CUSTOMER_COLUMNS), "left_anti").where(
        F.col("customer_unique_id").isNotNull() & F.col("customer_city").isNotNull()
        & F.col("customer_state").isNotNull() & F.col("customer_zip_code_prefix").isNotNull()
    ).count() == 0

"""Marketplace models against DuckDB SQL, and the laws they must keep on small
rows made up here."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

import duck
from conftest import bag, data_dir
from sparkelt.jobs import marketplace as jobs
from sparkelt.operators.profile import profile_columns
from sparkelt.operators.relationships import Relation, check_relations
from sparkelt.plans import delivery_model, marketplace, marketplace_sql
from sparkelt.plans.order_history import OrderHistory, order_versions
from sparkelt.plans.orders import RAW_ORDER_COLUMNS, latest_order_state
from sparkelt.session import configure
from sparkelt.sources.catalog import MissingSourceError, Sources, register_parquet

REPORTS = {
    "order_items_mart_build": marketplace_sql.FACT_ORDER_ITEMS_SQL,
    "order_version_history": marketplace_sql.ORDER_VERSION_HISTORY_SQL,
    "products_bought_together": marketplace_sql.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "order_payment_reconciliation": marketplace_sql.ORDER_PAYMENT_RECONCILIATION_SQL,
    "customer_cohort_retention": marketplace_sql.CUSTOMER_COHORT_RETENTION_SQL,
    "marketplace_relationship_checks": marketplace_sql.RELATIONSHIP_CHECKS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_job_matches_duckdb_sql(spark, folder, name):
    d = data_dir(folder)
    assert bag(getattr(jobs, name)(spark, d).collect()) == bag(duck.rows(REPORTS[name], d))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_matches_duckdb_sql(spark, folder):
    d = data_dir(folder)
    columns = {t: spark.read.parquet(f"{d}/{t}.parquet").columns for t in marketplace.MARKETPLACE_TABLES}
    assert bag(jobs.source_catalog_profile(spark, d).collect()) == bag(duck.rows(marketplace_sql.column_profile_sql(columns), d))


# -- item mart ---------------------------------------------------------------------


def test_repeated_rows_never_multiply_items(spark, sf001):
    names = ("raw_orders", "raw_customers", "raw_order_items", "raw_products", "raw_category_names")
    once = [spark.read.parquet(f"{sf001}/{n}.parquet") for n in names]

    def mart(orders, customers, items, products, categories):
        return marketplace.fact_order_items(
            marketplace.int_current_orders(orders, customers),
            marketplace.stg_order_items(items),
            marketplace.stg_products(products, categories),
        )

    built = mart(*once)
    assert bag(mart(*[t.union(t) for t in once]).collect()) == bag(built.collect())
    # Prices add up to those of the distinct items of the orders that stay.
    items = once[2].distinct().join(built.select("order_id").distinct(), "order_id", "left_semi")
    assert built.agg(F.sum("price")).first()[0] == pytest.approx(items.agg(F.sum("price")).first()[0])


# -- order history -------------------------------------------------------------------


def _made_up_landings(seed: int) -> list[tuple]:
    """Rows of a few orders with repeats, equal landing times and returns to an
    earlier state, made up for the test."""
    draw = random.Random(seed)
    rows = []
    for order in range(12):
        for _ in range(draw.randint(1, 9)):
            landed = datetime(2018, 1, 28) + timedelta(days=draw.randint(0, 8))
            status = draw.choice(["created", "shipped", None])
            rows.append((f"o{order}", "c", status, None, draw.choice([None, "x"]), None, None, None, landed))
    return rows + rows[::5]


def _history_by_hand(rows: list[tuple]) -> list[tuple]:
    key = lambda state: tuple((v is not None, v or "") for v in state)
    kept: dict = {}
    for row in rows:
        at = kept.setdefault(row[0], {})
        if row[-1] not in at or key(row[1:-1]) > key(at[row[-1]]):
            at[row[-1]] = row[1:-1]
    out = []
    for order, at in kept.items():
        opened = [(t, s) for t, s in sorted(at.items())]
        opened = [v for i, v in enumerate(opened) if i == 0 or v[1] != opened[i - 1][1]]
        ends = [t for t, _ in opened[1:]] + [None]
        out += [(order, *state, t, end) for (t, state), end in zip(opened, ends)]
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_history_extended_in_any_order_equals_one_pass(spark, tmp_path, seed):
    configure(spark)
    schema = ", ".join(f"{c} {'timestamp' if c == 'ingested_at' else 'string'}" for c in RAW_ORDER_COLUMNS)
    rows = _made_up_landings(seed)
    wanted = bag(_history_by_hand(rows))
    everything = spark.createDataFrame(rows, schema)
    assert bag(order_versions(everything).collect()) == wanted

    # Batches in random order, so rows also land between stored ones.
    random.Random(seed).shuffle(rows)
    history = OrderHistory(spark, str(tmp_path / "history"))
    for i in range(0, len(rows), 25):
        history.extend(spark.createDataFrame(rows[i : i + 25], schema))
    assert bag(history.read().collect()) == wanted
    assert bag(history.extend(everything).collect()) == wanted  # a second run changes nothing
    assert bag(history.extend(everything.limit(0)).collect()) == wanted


def test_open_versions_are_the_current_orders(spark, odd):
    orders = spark.read.parquet(f"{odd}/raw_orders.parquet")
    history = jobs.order_version_history(spark, odd)
    current = history.where("valid_to IS NULL").drop("valid_from", "valid_to")
    assert bag(current.collect()) == bag(latest_order_state(orders).drop("ingested_at").collect())


# -- catalog -----------------------------------------------------------------------------


def test_sources_fail_by_name_and_ignore_undeclared_tables(spark, tmp_path):
    for name in ("kept", "undeclared"):
        spark.createDataFrame([("a", None), ("A", ""), ("a", None)], "k string, v string").write.parquet(f"{tmp_path}/{name}")
    register_parquet(spark, "test_sources", {n: f"{tmp_path}/{n}" for n in ("kept", "undeclared")}, str(tmp_path))
    profile = profile_columns(Sources("test_sources", ("kept",)).read(spark))
    assert bag(profile.collect()) == bag([("kept", "k", 3, 0, 2), ("kept", "v", 3, 2, 1)])
    with pytest.raises(MissingSourceError, match="test_sources.never_landed"):
        Sources("test_sources", ("kept", "never_landed")).read(spark)
    with pytest.raises(MissingSourceError, match="undeclared"):
        Sources("test_sources", ("kept",)).table(spark, "undeclared")


def test_empty_tables_are_profiled_and_checked(spark):
    rows = spark.createDataFrame([("a",), (None,), ("b",), ("b",)], "k string")
    none = rows.limit(0)
    assert bag(profile_columns({"t": none}).collect()) == bag([("t", "k", 0, 0, 0)])
    relations = [Relation("t", "k", "none"), Relation("none", "k", "t"), Relation("t", "k", "t")]
    got = check_relations({"t": rows, "none": none}, relations).collect()
    assert sorted(map(tuple, got)) == [("none.k", 0, 0, 0), ("t.k", 3, 0, 0), ("t.k", 3, 3, 2)]


# -- baskets ---------------------------------------------------------------------------------


def test_pairs_of_a_large_order_are_spread_and_complete(spark):
    held = [("big", f"p{i:03}") for i in range(60)] + [("small", "p001"), ("small", "p002"), ("one", "p001")]
    items = spark.createDataFrame(held + held[:5], "order_id string, product_id string")
    got = {(r[0], r[1]): (r[2], r[3]) for r in marketplace.products_bought_together(items, block=10).collect()}
    orders = {}
    for order, product in held:
        orders.setdefault(product, set()).add(order)
    wanted = {}
    for a, b in itertools.combinations(sorted(orders), 2):
        both = len(orders[a] & orders[b])
        wanted[a, b] = (both, both * 3 / (len(orders[a]) * len(orders[b])))
    assert got == wanted


# -- payments ----------------------------------------------------------------------------------


def test_orders_on_one_side_are_reported(spark):
    items = spark.createDataFrame(
        [("unpaid", 1, 10.10, None), ("even", 1, 0.1, 0.2), ("even", 2, 0.1, 0.2)],
        "order_id string, order_item_id long, price double, freight_value double",
    )
    payments = spark.createDataFrame(
        [("unordered", 1, 5.0), ("even", 1, 0.6), ("even", 1, 0.6)], "order_id string, payment_sequential long, payment_value double"
    )
    got = marketplace.order_payment_reconciliation(items, payments).collect()
    assert sorted((r[0], *map(str, r[1:])) for r in got) == [
        ("unordered", "0.00", "5.00", "5.00"), ("unpaid", "10.10", "0.00", "-10.10"),
    ]


# -- late deliveries ------------------------------------------------------------------------------


def test_late_forecast_on_later_orders(spark):
    configure(spark)
    orders = spark.read.parquet(f"{data_dir('sf0.1')}/raw_orders.parquet")
    known = delivery_model.features(orders)
    scores = delivery_model.late_delivery_forecast(orders)
    assert scores.count() == known.count()
    held = known.where("held_out AND label IS NOT NULL").join(scores, "order_id").select("label", "p_late").cache()
    assert held.count() >= 500
    assert BinaryClassificationEvaluator(rawPredictionCol="p_late").evaluate(held) >= 0.80
    late, predicted = held.agg(F.avg("label"), F.avg("p_late")).first()
    assert abs(late - predicted) <= 0.05


def test_outcome_of_a_held_out_order_leaves_its_score_alone(spark, sf001):
    configure(spark)
    orders = spark.read.parquet(f"{sf001}/raw_orders.parquet")
    later = F.col("order_purchase_timestamp") >= "2018-07-02"
    changed = orders.withColumns(
        {
            "order_status": F.when(later, "canceled").otherwise(F.col("order_status")),
            "order_approved_at": F.when(~later, F.col("order_approved_at")),
            "order_delivered_customer_date": F.when(later, "2019-12-31 00:00:00").otherwise(F.col("order_delivered_customer_date")),
        }
    )
    before = dict(map(tuple, delivery_model.late_delivery_forecast(orders).collect()))
    after = dict(map(tuple, delivery_model.late_delivery_forecast(changed).collect()))
    assert after == pytest.approx(before, abs=1e-9)
    nothing = delivery_model.late_delivery_forecast(orders.withColumn("order_status", F.lit("created"))).limit(3)
    assert {r.p_late for r in nothing.collect()} == {0.5}

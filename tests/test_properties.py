"""Properties: CSV round trips lose nothing, results do not depend on how
the input is partitioned, and the relational plans stay in the JVM."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import bag
from sparkelt.plans import marts
from sparkelt.plans import weather as w
from sparkelt.sinks.csv import write_csv
from sparkelt.sources.csv import read_csv_typed

SCHEMA = "PassengerId bigint, Name string, Sex string, Age float, Survived int"
TYPES = {"PassengerId": "bigint", "Name": "string", "Sex": "string", "Age": "float", "Survived": "int"}

# Invented names: any printable text, including quotes, commas, line breaks
# and surrounding spaces.
names = st.text(
    alphabet=st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters="\x00") | st.sampled_from([",", '"', "\n", " "]),
    min_size=1,
    max_size=40,
)
ages = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=0, max_value=100, width=32))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(names, ages, st.sampled_from([None, 0, 1, 2])), min_size=1, max_size=30))
def test_csv_round_trip_property(spark, tmp_path_factory, rows):
    data = [(i, n, "male" if i % 2 else None, a, s) for i, (n, a, s) in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA)
    out = str(tmp_path_factory.mktemp("csv"))
    write_csv(df, out + "/t")
    back = read_csv_typed(spark, out + "/t", TYPES)
    assert bag(back.collect()) == bag(df.collect())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    o = spark.read.parquet(f"{sf001}/raw_orders.parquet")
    c = spark.read.parquet(f"{sf001}/raw_customers.parquet")
    base = bag(marts.build_marts(o, c)["fact_orders_geography"].collect())
    for n in (1, 13):
        shuffled = marts.build_marts(o.repartition(n), c.repartition(n))["fact_orders_geography"]
        assert bag(shuffled.collect()) == base


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_relational_plans_use_no_python_workers(spark, sf001):
    o = spark.read.parquet(f"{sf001}/raw_orders.parquet")
    c = spark.read.parquet(f"{sf001}/raw_customers.parquet")
    payloads = spark.read.parquet(f"{sf001}/weather_payloads.parquet")
    for df in (marts.build_marts(o, c)["fact_orders_geography"], w.flatten_snapshot(w.checked(payloads))):
        df.collect()  # the adaptive plan shows its code-generated stages once run
        plan = _physical(df)
        assert "Python" not in plan and "MapInPandas" not in plan and "ArrowEval" not in plan
        assert "WholeStageCodegen" in plan or "*(" in plan

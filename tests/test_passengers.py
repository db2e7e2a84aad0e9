"""Passenger cleaning, CSV round trip, guards and the survival model."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

import duck
from conftest import bag, data_dir
from sparkelt.jobs import passengers as jobs
from sparkelt.plans import passengers as p
from sparkelt.plans import passengers_sql, survival_model
from sparkelt.sources.guards import EmptyInputError

SCHEMA = "PassengerId bigint, Name string, Sex string, Age float, Survived int"

# Invented passengers, made up for the tests.
SAMPLE = [
    (11, "Arno, Dr. Tomas Leif", "male", 51.0, 1),
    (12, 'Berg, Mrs. Ida (Maren "Mia" Holt)', "female", None, 0),
    (13, "Casta, Master. Runo", "male", 4.5, 1),
    (14, "Dovan, Miss. Elis", "female", 19.5, 1),
    (15, "Evers, Mr. Karl Otto", "male", None, 0),
    (16, "Falk, Miss. Una", "female", 33.0, 0),
]


def test_sample_cleaning(spark):
    df = spark.createDataFrame(SAMPLE, SCHEMA)
    rows = p.clean_passengers(df).collect()
    # The four known ages add up to 108.
    assert [r.Age for r in rows] == [51.0, 27.0, 4.5, 19.5, 27.0, 33.0]
    assert [r.Survived for r in rows] == ["Yes", "No", "Yes", "Yes", "No", "No"]
    assert p.clean_passengers(df).schema["Age"].dataType.simpleString() == "float"


def test_odd_values(spark):
    rows = [
        (1, "A", "Male", float("nan"), 2),
        (2, "B", "unknown", 10.0, None),
        (3, "C", None, None, 1),
        (4, "D", "female", 0.5, 0),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    out = {r.PassengerId: r for r in p.clean_passengers(df, keep_id=True).collect()}
    assert out[1].Sex is None and out[1].Survived is None
    assert out[1].Age == pytest.approx(5.25) and out[3].Age == pytest.approx(5.25)
    assert out[4].Age == 0.5 and out[4].Survived == "No"
    g = p.global_mean(df).first()
    assert g.known_ages == 2 and g.mean_age == pytest.approx(5.25)


def test_all_ages_unknown_stay_null(spark):
    df = spark.createDataFrame([(1, "A", "male", None, 0), (2, "B", "male", float("nan"), 1)], SCHEMA)
    assert [r.Age for r in p.impute_mean(df).collect()] == [None, None]
    assert p.global_mean(df).first().mean_age is None


SQL = {
    "categorical_domain": (p.categorical_domain, passengers_sql.CATEGORICAL_DOMAIN_SQL),
    "relabel_categories": (p.relabel_categories, passengers_sql.RELABEL_CATEGORIES_SQL),
    "impute_mean": (p.impute_mean, passengers_sql.IMPUTE_MEAN_SQL),
    "global_mean": (p.global_mean, passengers_sql.GLOBAL_MEAN_SQL),
    "survival_by_group": (p.survival_by_group, passengers_sql.PASSENGER_SURVIVAL_BY_GROUP_SQL),
    "clean_passengers": (p.clean_passengers, passengers_sql.PASSENGER_CLEANING_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb_sql(spark, folder, name):
    d = data_dir(folder)
    build, sql = SQL[name]
    got = build(spark.read.parquet(f"{d}/passengers.parquet")).collect()
    assert bag(got) == bag(duck.rows(sql, d))


def test_csv_round_trip_keeps_everything(spark, tmp_path):
    # Invented names with commas, quotes, accents, spaces and great length.
    rows = [
        (1, ' Lead, Mr. "Sam" ', "male", float("nan"), 1),
        (2, "Ödön, Dr. José (Zé)", None, None, None),
        (3, "x" * 20000, "female", 0.42, 0),
        (4, "Line\nBreak, Ms. A", "female", 31.0, 2),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    out = str(tmp_path / "csv")
    from sparkelt.sinks.csv import write_csv
    from sparkelt.sources.csv import read_csv_typed

    write_csv(df, out)
    back = read_csv_typed(spark, out, p.PASSENGER_TYPES)
    assert bag(back.collect()) == bag(df.collect())


def test_round_trip_on_tables(spark):
    for folder in ("sf0.01", "odd"):
        d = data_dir(folder)
        back = jobs.passengers_csv_round_trip(spark, d)
        assert bag(back.collect()) == bag(spark.read.parquet(f"{d}/passengers.parquet").collect())


def test_guards(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.passenger_cleaning(spark, str(tmp_path / "nowhere"))
    empty = spark.createDataFrame([], SCHEMA)
    with pytest.raises(EmptyInputError):
        jobs.clean_passenger_file(spark, empty, str(tmp_path / "out"))


def test_cleaning_job_laws(spark, odd):
    src = spark.read.parquet(f"{odd}/passengers.parquet")
    out = jobs.passenger_cleaning(spark, odd)
    assert out.columns == ["Name", "Sex", "Age", "Survived"]
    assert out.count() == src.count()
    mean_in = src.where(~F.isnan("Age")).agg(F.avg("Age")).first()[0]
    mean_out = out.agg(F.avg("Age")).first()[0]
    assert mean_out == pytest.approx(mean_in, rel=1e-5)


def test_classifier_quality(spark):
    d = data_dir("sf0.1")
    pas = spark.read.parquet(f"{d}/passengers.parquet")
    scores = survival_model.survival_classifier(pas)
    assert scores.count() == pas.count()
    held = pas.where((F.col("PassengerId") % 5 == 0) & F.col("Survived").isin(0, 1)).join(scores, "PassengerId")
    rows = held.select("Survived", "p_survived").collect()
    assert len(rows) >= 500
    pos = [r.p_survived for r in rows if r.Survived == 1]
    neg = [r.p_survived for r in rows if r.Survived == 0]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    assert wins / (len(pos) * len(neg)) >= 0.70
    rate = sum(r.Survived for r in rows) / len(rows)
    assert abs(sum(r.p_survived for r in rows) / len(rows) - rate) <= 0.05
    assert all(0.0 <= r.p_survived <= 1.0 for r in rows)
    # Equal cleaned features give equal scores.
    feats = survival_model.features(pas).join(scores, "PassengerId")
    spread = feats.groupBy("is_male", "is_female", "age").agg(
        (F.max("p_survived") - F.min("p_survived")).alias("d")
    )
    assert spread.agg(F.max("d")).first()[0] < 1e-12
    assert math.isfinite(rate)

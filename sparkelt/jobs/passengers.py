"""Jobs over the passenger list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkelt.plans import passengers as p
from sparkelt.plans import survival_model
from sparkelt.session import configure, new_workspace
from sparkelt.sinks.csv import write_csv
from sparkelt.sources.csv import read_csv_typed
from sparkelt.sources.guards import open_input, require_rows


def _passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    path = f"{data_dir.rstrip('/')}/passengers.parquet"
    return open_input(lambda: spark.read.parquet(path), path)


def categorical_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.categorical_domain(_passengers(spark, data_dir))


def relabel_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.relabel_categories(_passengers(spark, data_dir))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.impute_mean(_passengers(spark, data_dir))


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.global_mean(_passengers(spark, data_dir))


def passenger_survival_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.survival_by_group(_passengers(spark, data_dir))


def passenger_survival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival_model.survival_classifier(_passengers(spark, data_dir))


def clean_passenger_file(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Guard, clean and write the passenger list; return the CSV read back."""
    kept = source.select(*[source[c].cast(t).alias(c) for c, t in p.KEPT_COLUMNS.items()])
    require_rows(kept, "passenger list")
    write_csv(p.clean_passengers(kept), out_dir)
    cleaned_types = {"Name": "string", "Sex": "string", "Age": "float", "Survived": "string"}
    return read_csv_typed(spark, out_dir, cleaned_types)


def passenger_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the passenger list into a headed CSV folder (replaced each run)."""
    out = new_workspace(spark, "passengers") + "/passengers_clean"
    return clean_passenger_file(spark, _passengers(spark, data_dir), out)


def passengers_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the passenger list as CSV and read it back with declared types."""
    source = _passengers(spark, data_dir)
    out = new_workspace(spark, "passengers") + "/passengers_csv"
    write_csv(source.select(*p.PASSENGER_TYPES), out)
    return read_csv_typed(spark, out, p.PASSENGER_TYPES)

"""Jobs over weather API responses."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.functions.cleaning import uppercase_columns
from sparkelt.functions.temporal import format_iso8601, parse_timestamp_with_offset
from sparkelt.plans import weather as w
from sparkelt.session import configure, new_workspace
from sparkelt.sinks.csv import write_csv
from sparkelt.sinks.history import append_new
from sparkelt.sinks.tables import publish_table
from sparkelt.sources.csv import read_csv_typed
from sparkelt.sources.guards import require_rows
from sparkelt.sources.tables import read_table

log = logging.getLogger(__name__)

WEATHER_TABLE = "TBL_WEATHER"
REJECTS_TABLE = "TBL_WEATHER_REJECTS"


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "weather_payloads")


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated payloads, stored once under a fresh workspace."""
    return w.stage_checked(_payloads(spark, data_dir), new_workspace(spark, "weather") + "/checked")


def json_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return w.json_validate(w.checked(_payloads(spark, data_dir)))


def weather_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return w.rejects_by_reason(_checked(spark, data_dir))


def weather_flatten_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return w.flatten_full(_checked(spark, data_dir))


def load_snapshot(payloads: DataFrame, root: str) -> DataFrame:
    """Validate, split valid from rejected responses and replace the table.

    Validation runs once: its outcome is staged, then the valid rows
    replace ``TBL_WEATHER`` and the rejects go to their own table. Fails
    when no valid row remains.
    """
    spark = payloads.sparkSession
    staged = w.stage_checked(payloads, f"{root}/checked-{uuid.uuid4().hex}")
    valid = w.flatten_snapshot(staged)
    require_rows(valid, "valid weather responses")
    publish_table(w.rejects(staged), REJECTS_TABLE, root)
    published = publish_table(uppercase_columns(valid), WEATHER_TABLE, root)
    log.info("wrote %d rows to %s", published.rows, WEATHER_TABLE)
    return spark.table(WEATHER_TABLE)


def weather_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the weather table with the valid responses' five columns."""
    return load_snapshot(_payloads(spark, data_dir), new_workspace(spark, "weather"))


SNAPSHOT_TYPES = {
    "REQUEST_ID": "bigint",
    "CITY": "string",
    "TEMPERATURE": "float",
    "HUMIDITY": "float",
    "WEATHER_DESCRIPTION": "string",
    "TIMESTAMP": "string",
}


def csv_round_trip(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write snapshot rows as CSV with ISO-8601 time text and read them back.

    Every value comes back equal, but an empty description, which says nothing,
    comes back null."""
    spark = rows.sparkSession
    write_csv(rows.withColumn("TIMESTAMP", format_iso8601("TIMESTAMP")), out_dir)
    back = read_csv_typed(spark, out_dir, SNAPSHOT_TYPES)
    return back.withColumns(
        {
            "TIMESTAMP": parse_timestamp_with_offset("TIMESTAMP"),
            "WEATHER_DESCRIPTION": F.nullif("WEATHER_DESCRIPTION", F.lit("")),
        }
    )


def weather_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_workspace(spark, "weather") + "/weather_csv"
    return csv_round_trip(w.flatten_snapshot(_checked(spark, data_dir)), out)


def append_history(checked: DataFrame, history_at: str) -> int:
    """Append observations not yet in the history; returns rows added."""
    distinct = w.distinct_observations(w.observations(checked)).select(*w.HISTORY_COLUMNS)
    return append_new(distinct, history_at, ["CITY_ID", "TIMESTAMP"])


def weather_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of observations after appending into an empty history."""
    history_at = new_workspace(spark, "weather") + "/history"
    append_history(_checked(spark, data_dir), history_at)
    return spark.read.parquet(history_at)


def weather_latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the per-city snapshot table with each city's newest observation."""
    latest = w.latest_per_city(w.observations(_checked(spark, data_dir)))
    published = publish_table(latest, "WEATHER_LATEST", new_workspace(spark, "weather"))
    return spark.table(published.name)


def weather_daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    distinct = w.distinct_observations(w.observations(_checked(spark, data_dir)))
    return w.daily_city_summary(distinct)


def weather_city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per requested city and day, days without any included."""
    return w.city_coverage(_checked(spark, data_dir))

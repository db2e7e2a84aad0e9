"""Weather API responses: validation, flattening, snapshots and history.

A response body is valid when it is one JSON object holding every documented
field with an acceptable type (see :mod:`sparkelt.functions.json_schema`).
Valid bodies flatten to five columns: CITY, TEMPERATURE, HUMIDITY (both
float), WEATHER_DESCRIPTION (item descriptions joined by the two characters
backslash and n; null for an empty list) and TIMESTAMP (``dt`` as a UTC
instant). Rejected bodies are kept apart with their failing paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkelt.functions.json_schema import INTEGER, NUMBER, TEXT, leaf_paths, with_validation
from sparkelt.operators.latest import pick_per_key
from sparkelt.session import spread
from sparkelt.sinks.tables import write_version

# The documented response: 23 scalar leaves and the list of conditions.
WEATHER_RESPONSE = {
    "dt": INTEGER,
    "id": INTEGER,
    "cod": INTEGER,
    "base": TEXT,
    "name": TEXT,
    "timezone": INTEGER,
    "visibility": INTEGER,
    "sys": {"sunset": INTEGER, "country": TEXT, "sunrise": INTEGER},
    "main": {
        "temp": NUMBER,
        "humidity": INTEGER,
        "pressure": INTEGER,
        "temp_max": NUMBER,
        "temp_min": NUMBER,
        "sea_level": INTEGER,
        "feels_like": NUMBER,
        "grnd_level": INTEGER,
    },
    "wind": {"deg": INTEGER, "speed": NUMBER},
    "coord": {"lat": NUMBER, "lon": NUMBER},
    "clouds": {"all": INTEGER},
    "weather": [{"id": INTEGER, "icon": TEXT, "main": TEXT, "description": TEXT}],
}

# Joins the item descriptions: a backslash followed by the letter n.
DESCRIPTION_SEPARATOR = "\\n"

SNAPSHOT_COLUMNS = ("REQUEST_ID", "CITY", "TEMPERATURE", "HUMIDITY", "WEATHER_DESCRIPTION", "TIMESTAMP")


def checked(payloads: DataFrame, body: str = "body") -> DataFrame:
    """Payloads with a ``check`` struct: valid, errors and coerced value.

    The check is a large expression; jobs that derive several results from
    it store its output once (see :func:`stage_checked`) so that each later
    plan reads plain columns.
    """
    return with_validation(spread(payloads), body, WEATHER_RESPONSE, "check")


def json_validate(c: DataFrame) -> DataFrame:
    """request_id, valid and the sorted failing paths of every checked response."""
    return c.select("request_id", F.col("check.valid").alias("valid"), F.col("check.errors").alias("errors"))


def rejects(c: DataFrame) -> DataFrame:
    """Rejected responses: request_id, status, failing paths and the body."""
    return c.where(~F.col("check.valid")).select(
        "request_id", "http_status", F.col("check.errors").alias("errors"), "body"
    )


def rejects_by_reason(c: DataFrame) -> DataFrame:
    """Per failing path: rejected requests and their sorted HTTP statuses."""
    c = c.select("request_id", "http_status", F.explode("check.errors").alias("error_path"))
    return c.groupBy("error_path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.array_sort(F.collect_set("http_status")).alias("statuses"),
    )


def stage_checked(payloads: DataFrame, location: str) -> DataFrame:
    """Validate once, store the outcome as Parquet and return the stored rows."""
    write_version(checked(payloads), location)
    return payloads.sparkSession.read.parquet(location)


def _description(value: str = "check.value") -> F.Column:
    joined = F.array_join(F.col(f"{value}.weather.description"), DESCRIPTION_SEPARATOR)
    return F.when(F.size(f"{value}.weather") > 0, joined)


def flatten_snapshot(checked_payloads: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The five weather columns (plus REQUEST_ID) of each valid response."""
    v = "check.value"
    return checked_payloads.where(F.col("check.valid")).select(
        F.col("request_id").alias("REQUEST_ID"),
        F.col(f"{v}.name").alias("CITY"),
        F.col(f"{v}.main.temp").cast("float").alias("TEMPERATURE"),
        F.col(f"{v}.main.humidity").cast("float").alias("HUMIDITY"),
        _description(v).alias("WEATHER_DESCRIPTION"),
        F.timestamp_seconds(F.col(f"{v}.dt")).alias("TIMESTAMP"),
        *extra,
    )


def flatten_full(c: DataFrame) -> DataFrame:
    """Every scalar field of each valid checked response as its own column."""
    v = "check.value"
    leaves = [
        F.col(f"{v}.{path}").alias(path.upper().replace(".", "_"))
        for path, _ in leaf_paths(WEATHER_RESPONSE)
    ]
    return c.where(F.col("check.valid")).select(
        F.col("request_id").alias("REQUEST_ID"),
        *leaves,
        F.size(f"{v}.weather").cast("int").alias("WEATHER_COUNT"),
        _description(v).alias("WEATHER_DESCRIPTION"),
        F.timestamp_seconds(F.col(f"{v}.dt")).alias("OBSERVED_AT"),
    )


def observations(c: DataFrame) -> DataFrame:
    """Valid checked responses keyed by city id and observation time, with
    request metadata and the unnarrowed temperature kept for later picks."""
    return flatten_snapshot(
        c,
        extra=(
            F.col("check.value.id").alias("CITY_ID"),
            F.col("requested_at"),
            F.col("check.value.main.temp").alias("TEMP_VALUE"),
            F.col("check.value.dt").alias("DT"),
        ),
    )


HISTORY_COLUMNS = ("CITY_ID", "TIMESTAMP", "CITY", "TEMPERATURE", "HUMIDITY", "WEATHER_DESCRIPTION")


def distinct_observations(obs: DataFrame) -> DataFrame:
    """One row per (CITY_ID, TIMESTAMP): the latest request's values."""
    picked = pick_per_key(
        obs.select(*HISTORY_COLUMNS, "requested_at", "REQUEST_ID", "TEMP_VALUE", "DT"),
        ["CITY_ID", "TIMESTAMP"],
        ["requested_at", "REQUEST_ID"],
    )
    return picked


def latest_per_city(obs: DataFrame) -> DataFrame:
    """Each city's newest observation (ties: latest request, then greatest id)."""
    picked = pick_per_key(
        obs.select(*HISTORY_COLUMNS, "requested_at", "REQUEST_ID"),
        ["CITY_ID"],
        ["TIMESTAMP", "requested_at", "REQUEST_ID"],
    )
    return picked.select(*HISTORY_COLUMNS)


def daily_city_summary(distinct_obs: DataFrame) -> DataFrame:
    """Observations and temperature range and mean per city and UTC day."""
    day = F.date_from_unix_date(F.floor(F.col("DT") / 86_400).cast("int"))
    return distinct_obs.groupBy("CITY_ID", day.alias("OBS_DATE")).agg(
        F.count(F.lit(1)).alias("OBSERVATIONS"),
        F.min("TEMP_VALUE").alias("TEMP_MIN"),
        F.max("TEMP_VALUE").alias("TEMP_MAX"),
        F.avg("TEMP_VALUE").alias("TEMP_AVG"),
    )


def city_coverage(c: DataFrame) -> DataFrame:
    """Valid and rejected responses of every requested city on every day.

    The calendar runs from the first to the last day (UTC) with any request, so
    days on which a city was never asked for are rows too, marked ``missing``.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86_400).cast("int"))
    requests = c.groupBy("city_query", day.alias("request_date")).agg(
        F.count_if("check.valid").alias("valid"), F.count_if(~F.col("check.valid")).alias("rejected")
    )
    first = requests.agg(F.min("request_date")).scalar()
    last = requests.agg(F.max("request_date")).scalar()
    calendar = requests.select("city_query").distinct().select(
        "city_query", F.explode(F.sequence(first, last)).alias("request_date")
    )
    asked = F.col("valid").isNotNull()
    return calendar.join(requests, ["city_query", "request_date"], "left").select(
        "city_query",
        "request_date",
        F.coalesce("valid", F.lit(0)).alias("valid"),
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
        (~asked).alias("missing"),
    )

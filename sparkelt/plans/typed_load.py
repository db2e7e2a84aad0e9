"""Landed marketplace files loaded into tables with proper column types.

A column's type follows from its name. Every record is checked against the
header and the types of its own file; records that don't fit are set apart with
the reason and never keep others from loading.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkelt.operators.skew import skew_join
from sparkelt.plans import ingest
from sparkelt.plans.landing_reports import BIGINT_TEXT, DOUBLE_TEXT
from sparkelt.sinks.tables import publish_table, write_version

TEXT, TIME, WHOLE, NUMBER = "string", "timestamp_ntz", "bigint", "double"

# Column names by type; a name that begins with an underscore here is an ending.
NAMES = {
    TIME: ("_TIMESTAMP", "_AT", "_DATE"),
    WHOLE: ("ORDER_ITEM_ID", "PAYMENT_SEQUENTIAL", "PAYMENT_INSTALLMENTS", "REVIEW_SCORE", "_G", "_QTY"),
    NUMBER: ("PRICE", "_VALUE", "_LAT", "_LNG"),
}
_TIME_TEXT = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d$"

REJECTS_TABLE = "REJECTED_RECORDS"


def type_of(name: str) -> str:
    """Spark type of a column, from its upper-case name."""
    for kind, names in NAMES.items():
        if any(name.endswith(n) if n.startswith("_") else name == n for n in names):
            return kind
    return TEXT


def _type_column(name: Column) -> Column:
    """:func:`type_of` as an expression."""
    out = F.lit(TEXT)
    for kind, names in reversed(NAMES.items()):
        pattern = "|".join(f".*{n}" if n.startswith("_") else n for n in names)
        out = F.when(name.rlike(f"^(?s:{pattern})$"), kind).otherwise(out)
    return out


def _fits(kind: Column, value: Column) -> Column:
    """Whether text is a value of its column's type; null is one of any type."""
    return (
        F.when(value.isNull() | (kind == TEXT), True)
        .when(kind == TIME, value.rlike(_TIME_TEXT) & value.try_cast(TIME).isNotNull())
        .when(kind == WHOLE, value.rlike(BIGINT_TEXT) & value.try_cast(WHOLE).isNotNull())
        .otherwise(value.rlike(DOUBLE_TEXT))
    )


def check_records(records: DataFrame) -> DataFrame:
    """Data records with the NAMES of their file's columns and the REASON why they
    don't fit, null for those that do."""
    named = F.transform("FIELDS", lambda n, i: F.coalesce(F.upper(n), F.concat(F.lit("_C"), i)))
    headers = records.where("RECORD_NO = 0").select("PATH", named.alias("NAMES"))
    headers = headers.withColumn("KINDS", F.transform("NAMES", _type_column))
    data = skew_join(records.where("RECORD_NO > 0"), headers, ["PATH"])
    wrong = F.filter(
        F.arrays_zip("NAMES", "KINDS", "FIELDS"), lambda f: ~_fits(f["KINDS"], f["FIELDS"])
    )
    listed = F.concat(F.lit("not of its type: "), F.array_join(F.transform(wrong, lambda f: f["NAMES"]), ", "))
    length = F.concat(F.size("FIELDS"), F.lit(" fields instead of "), F.size("NAMES"))
    reason = F.when(F.size("FIELDS") != F.size("NAMES"), length).when(F.size(wrong) > 0, listed)
    return data.select("PATH", "TABLE_NAME", "RECORD_NO", "NAMES", "FIELDS", reason.alias("REASON"))


def _table_columns(records: DataFrame) -> dict[str, list[str]]:
    """Column names per table, from the headers of all its files; one row per
    column reaches the driver."""
    heads = records.select("TABLE_NAME", "NAMES").distinct().select("TABLE_NAME", F.posexplode("NAMES").alias("at", "name"))
    out: dict[str, list[str]] = {}
    first = heads.groupBy("TABLE_NAME", "name").agg(F.min("at").alias("at"))
    for r in first.orderBy("TABLE_NAME", "at", "name").collect():
        out.setdefault(r.TABLE_NAME, []).append(r.name)
    return out


@dataclass(frozen=True)
class TypedLoad:
    report: DataFrame
    tables: dict[str, str]  # routed table -> location of its typed rows
    rejects: str


def typed_load(landed: DataFrame, routes: DataFrame, root: str) -> TypedLoad:
    """Load every routed file; tables are named ``TYPED_`` and the routed name.

    Columns bind by header name, so files of one table may order them
    differently; a column that a file lacks is null. The report has one row per
    routed file: PATH, TABLE_NAME, LOADED and REJECTED records. Each table is
    replaced only once its new version is complete.
    """
    spark = landed.sparkSession
    run = uuid.uuid4().hex
    routed = ingest.routed_candidates(landed, routes).where(F.col("TABLE_NAME").isNotNull())
    records = ingest.stage_records(routed, f"{root}/records-{run}")
    checked = check_records(records)
    write_version(checked, f"{root}/checked-{run}", partition_by=["TABLE_NAME"])
    checked = spark.read.schema(checked.schema).parquet(f"{root}/checked-{run}")

    locations = {}
    good = checked.where("REASON IS NULL")
    for table, columns in _table_columns(good).items():
        value = lambda c: F.get("FIELDS", F.array_position("NAMES", F.lit(c)).cast("int") - 1)
        rows = good.where(F.col("TABLE_NAME") == table).select(*[value(c).cast(type_of(c)).alias(c) for c in columns])
        published = publish_table(rows, f"TYPED_{table}", f"{root}/tables", max_records_per_file=ingest.MAX_ROWS_PER_FILE)
        locations[table] = published.location
    bad = checked.where("REASON IS NOT NULL").select("PATH", "TABLE_NAME", "RECORD_NO", "FIELDS", "REASON")
    rejects = publish_table(bad, REJECTS_TABLE, f"{root}/tables").location

    counts = checked.groupBy("PATH").agg(F.count_if(F.col("REASON").isNull()).alias("LOADED"), F.count("REASON").alias("REJECTED"))
    files = records.where("RECORD_NO = -1").select("PATH", "TABLE_NAME")
    return TypedLoad(files.join(counts, "PATH", "left").na.fill(0), locations, rejects)

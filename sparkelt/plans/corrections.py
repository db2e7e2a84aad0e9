"""Routed tables in which the records of one file can be replaced.

A table's records lie in batches, one folder per load, and a log names for each
file the batch that holds its records now. Replacing a file writes its records to a
new batch and then adds one row to the log, so a reader sees all of the old records
or all of the new ones, also if the job stops in between. The records of other files
are neither read nor written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.operators.skew import skew_join
from sparkelt.plans import ingest
from sparkelt.sinks.history import read_or_empty
from sparkelt.sinks.tables import write_version
from sparkelt.sources import landing

RECORD = "array<struct<name: string, value: string>>"
_LOG = "PATH string, TABLE_NAME string, BATCH string, STEP bigint"


def _named_records(records: DataFrame) -> DataFrame:
    """PATH, TABLE_NAME and RECORD of each data record: its non-null fields with
    their upper-cased column names, in the order of the names. Records are then
    equal if they hold the same values, however their files order the columns."""
    names = F.transform("FIELDS", lambda n, i: F.coalesce(F.upper(n), F.concat(F.lit("_C"), i)))
    headers = records.where("RECORD_NO = 0").select("PATH", names.alias("NAMES"))
    data = skew_join(records.where("RECORD_NO > 0"), headers, ["PATH"])
    fields = F.transform(F.slice("FIELDS", F.lit(1), F.size("NAMES")), lambda v, i: F.struct(F.get("NAMES", i).alias("name"), v.alias("value")))
    known = F.array_sort(F.filter(fields, lambda f: f["value"].isNotNull()))
    return data.select("PATH", "TABLE_NAME", known.cast(RECORD).alias("RECORD"))


class FileTables:
    """The routed tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/log", self.spark.createDataFrame([], _LOG))

    def files(self) -> DataFrame:
        """PATH, TABLE_NAME and the BATCH of every file. A file that is gone from
        its archive stays listed, with a batch that holds none of its records."""
        last = F.max(F.struct("STEP", "TABLE_NAME", "BATCH")).alias("last")
        return self._log().groupBy("PATH").agg(last).select("PATH", "last.TABLE_NAME", "last.BATCH")

    def records(self, files: DataFrame | None = None) -> DataFrame:
        """PATH, TABLE_NAME and RECORD of what the tables hold, or of what they
        hold of some of :meth:`files`."""
        like = self.spark.createDataFrame([], f"PATH string, RECORD {RECORD}, BATCH string, TABLE_NAME string")
        stored = read_or_empty(self.spark, f"{self.root}/records", like)
        current = (self.files() if files is None else files).select("PATH", "BATCH")
        return stored.join(current, ["PATH", "BATCH"], "left_semi").select("PATH", "TABLE_NAME", "RECORD")

    def table(self, name: str) -> DataFrame:
        """One routed table: a text column for every column name in its files."""
        rows = self.records().where(F.col("TABLE_NAME") == name)
        # One row per column reaches the driver.
        names = rows.select(F.explode("RECORD.name").alias("name")).distinct().orderBy("name").collect()
        fields = F.map_from_entries("RECORD")
        return rows.select(*[F.try_element_at(fields, F.lit(r.name)).alias(r.name) for r in names])

    def replace(self, files: DataFrame, records: DataFrame) -> None:
        """Make ``records`` (PATH, TABLE_NAME, RECORD) all that the tables hold of
        ``files`` (PATH, TABLE_NAME)."""
        batch = uuid.uuid4().hex
        write_version(records.select("PATH", "RECORD", "TABLE_NAME"), f"{self.root}/records/BATCH={batch}", partition_by=["TABLE_NAME"])
        step = (self._log().agg(F.max("STEP")).first()[0] or 0) + 1
        rows = files.select("PATH", "TABLE_NAME", F.lit(batch).alias("BATCH"), F.lit(step).cast("bigint").alias("STEP"))
        rows.write.mode("append").parquet(f"{self.root}/log")


def _staged(files: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """The routed ones of ``files`` and their records, stored, so that archives are
    unpacked once."""
    at = f"{root}/staged/{uuid.uuid4().hex}"
    records = ingest.stage_records(files.where(F.col("TABLE_NAME").isNotNull()), f"{at}/fields")
    named = _named_records(records)
    write_version(named, f"{at}/named")
    return records.where("RECORD_NO = -1").select("PATH", "TABLE_NAME"), records.sparkSession.read.schema(named.schema).parquet(f"{at}/named")


def load_first_landings(landed: DataFrame, routes: DataFrame, tables: FileTables) -> None:
    """Fill the tables with the records that each routed file first landed with."""
    tables.replace(*_staged(landing.route(landing.candidates(landed, first=True), routes), tables.root))


def _landed_paths(path: str) -> Column:
    """The paths that may have brought a file: its own and every folder above it,
    as an archive's members lie below the archive."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))


def reload_corrections(landed: DataFrame, routes: DataFrame, tables: FileTables) -> DataFrame:
    """Bring the tables to the latest landing of every file that landed again.

    Returns one row per routed file that landed more than once, itself or in its
    archive: PATH, TABLE_NAME, its records in the table before and after
    (ROWS_BEFORE, ROWS_AFTER), and how many of them went and came (REMOVED, ADDED),
    where equal records pair off one to one. Files whose records stay the same are
    left alone, so a second run writes nothing.
    """
    again = landed.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("path")
    files, new = _staged(ingest.routed_candidates(landed.join(again, "path", "left_semi"), routes), tables.root)
    known = tables.files()
    below = known.select("PATH", F.explode(_landed_paths("PATH")).alias("from")).join(again.withColumnRenamed("path", "from"), "from", "left_semi")
    known = known.join(below, "PATH", "left_semi")

    sides = tables.records(known).withColumn("side", F.lit(-1)).unionByName(new.withColumn("side", F.lit(1)))
    had, has = F.count_if(F.col("side") < 0), F.count_if(F.col("side") > 0)
    equal = sides.groupBy("PATH", "RECORD").agg(had.alias("had"), has.alias("has"))
    counts = equal.groupBy("PATH").agg(
        F.sum("had").alias("ROWS_BEFORE"),
        F.sum("has").alias("ROWS_AFTER"),
        F.sum(F.greatest(F.col("had") - F.col("has"), F.lit(0))).alias("REMOVED"),
        F.sum(F.greatest(F.col("has") - F.col("had"), F.lit(0))).alias("ADDED"),
    )
    every = files.union(known.select("PATH", "TABLE_NAME")).distinct()
    report = every.join(counts, "PATH", "left").na.fill(0)
    report_at = f"{tables.root}/reports/{uuid.uuid4().hex}"
    write_version(report, report_at)
    report = landed.sparkSession.read.schema(report.schema).parquet(report_at)

    changed = report.where("REMOVED + ADDED > 0")
    if not changed.isEmpty():
        tables.replace(changed, new.join(changed.select("PATH"), "PATH", "left_semi"))
    return report

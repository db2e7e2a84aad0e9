"""Streaming ingest of landed files.

Landings stream in modification-time order. A path is taken at its first
landing; later landings of a processed path are ignored. Each micro-batch
routes its new files, appends their records to the routed tables (each file
into its own partition, overwritten if the batch is replayed) and then
records the processed paths, so a restart reloads no path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkelt.plans import ingest
from sparkelt.sinks.history import append_new, read_or_empty
from sparkelt.sources import landing

PROCESSED_SCHEMA = "PATH string, TABLE_NAME string, STATUS string, ROWS bigint"


def stream_landing(landed_stream: DataFrame, routes: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Drain the landing stream into routed tables; return processed paths."""
    spark = landed_stream.sparkSession
    processed_at, landed_at = f"{root}/processed", f"{root}/landed_paths"
    routes = routes.select("file_stem", "table_name")

    def process(batch: DataFrame, batch_id: int) -> None:
        done = read_or_empty(spark, processed_at, spark.createDataFrame([], PROCESSED_SCHEMA))
        # Paths of earlier batches are left out before archives are unpacked, so
        # an archive that lands again brings no new members.
        landed_before = read_or_empty(spark, landed_at, spark.createDataFrame([], "path string, batch long"))
        landed_before = landed_before.where(F.col("batch") < batch_id).select("path")
        firsts = landing.candidates(batch.join(landed_before, "path", "left_anti"), first=True)
        routed = landing.route(firsts, routes).where(F.col("TABLE_NAME").isNotNull())
        fresh = routed.join(done.select("PATH"), "PATH", "left_anti")
        records = ingest.stage_records(fresh, f"{root}/_records/{batch_id}-{uuid.uuid4().hex}")
        statuses = ingest.file_statuses(records)
        for table, columns in sorted(ingest.table_headers(records).items()):
            rows = ingest.table_rows(records, table, columns, keep_source=True)
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .option("maxRecordsPerFile", ingest.MAX_ROWS_PER_FILE)
                .partitionBy(ingest.SOURCE_FILE)
                .parquet(f"{root}/tables/{table}")
            )
        append_new(statuses, processed_at, ["PATH"])
        paths = batch.select("path", F.lit(batch_id).cast("long").alias("batch")).distinct()
        append_new(paths, landed_at, ["path"])

    q = (
        landed_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return read_or_empty(spark, processed_at, spark.createDataFrame([], PROCESSED_SCHEMA))

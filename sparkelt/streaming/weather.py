"""Streaming weather responses: validate and flatten each micro-batch,
append valid rows to the weather table and rejects to a side table.

Both appends skip request ids already stored, so a micro-batch replayed
after a restart adds nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from sparkelt.plans import weather as w
from sparkelt.sinks.history import append_new, read_or_empty

REJECTS_SCHEMA = "request_id bigint, http_status int, errors array<string>, body string"


def stream_weather(payload_stream: DataFrame, table_at: str, rejects_at: str, checkpoint: str) -> DataFrame:
    """Drain the stream into the weather and reject tables; return the weather rows."""
    spark = payload_stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        staged = w.stage_checked(batch, f"{checkpoint}_staged/{batch_id}-{uuid.uuid4().hex}")
        append_new(w.flatten_snapshot(staged), table_at, ["REQUEST_ID"])
        append_new(w.rejects(staged), rejects_at, ["request_id"])

    q = (
        payload_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    like = spark.createDataFrame(
        [], "REQUEST_ID bigint, CITY string, TEMPERATURE float, HUMIDITY float, WEATHER_DESCRIPTION string, TIMESTAMP timestamp"
    )
    return read_or_empty(spark, table_at, like)

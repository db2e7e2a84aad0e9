"""Fetch JSON over HTTP for a table of requests, in parallel Python tasks.

Each request row becomes one GET with its query parameters; the result row
keeps the request's key columns and adds the HTTP status, the body text and
an error message (null on success). The transport is injectable: the
default uses the standard library; tests and replays pass their own. The
API key is bound into the transport closure and never appears in a column
or an error message. Spark re-runs a failed task, which repeats its
requests; store the responses once
before deriving several results from them.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# A transport takes (url, params, timeout) and returns (status, body text).
Transport = Callable[[str, Mapping[str, str], float], tuple[int, str]]

RESULT_FIELDS = [
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
]


def urllib_transport(url: str, params: Mapping[str, str], timeout: float) -> tuple[int, str]:
    """GET ``url`` with ``params`` using the standard library."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as ex:
        return ex.code, ex.read().decode("utf-8", errors="replace")


def weather_params(api_key_param: str = "appid", units: str = "metric") -> Callable[[Mapping], dict]:
    """Query parameters of a current-weather request for a row with ``city_query``."""

    def build(row: Mapping) -> dict:
        return {"q": row["city_query"], "units": units, api_key_param: "{api_key}"}

    return build


def fetch_json(
    requests: DataFrame,
    url: str,
    build_params: Callable[[Mapping], dict],
    *,
    keep: Sequence[str],
    api_key: str = "",
    transport: Transport = urllib_transport,
    timeout: float = 10.0,
    retries: int = 2,
    partitions: int | None = None,
) -> DataFrame:
    """One GET per request row; returns ``keep`` columns plus status, body,
    error and fetch time.

    ``build_params`` maps a request row to its query parameters; the text
    ``{api_key}`` in a value is replaced by ``api_key`` just before the
    call. Status 429 and 5xx answers are retried ``retries`` times with
    backoff. ``partitions`` spreads requests over that many tasks.
    """
    key = api_key
    out_schema = T.StructType(
        [requests.schema[c] for c in keep] + RESULT_FIELDS
    )

    def scrub(text: str) -> str:
        return text.replace(key, "***") if key else text

    def call(row: Mapping) -> tuple[int | None, str | None, str | None]:
        params = {k: str(v).replace("{api_key}", key) for k, v in build_params(row).items()}
        status, body, error = None, None, None
        for attempt in range(retries + 1):
            try:
                status, body = transport(url, params, timeout)
                error = None
            except Exception as ex:  # the error is recorded per request
                status, body, error = None, None, scrub(f"{type(ex).__name__}: {ex}")
            if status is not None and (status == 429 or status >= 500) and attempt < retries:
                time.sleep(min(2.0**attempt, 30.0))
                continue
            if status is None and attempt < retries:
                time.sleep(min(2.0**attempt, 30.0))
                continue
            break
        return status, body, error

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.to_dict("records")
            results = []
            for row in rows:
                status, body, error = call(row)
                results.append(
                    {**{c: row[c] for c in keep}, "http_status": status, "body": body,
                     "error": error, "fetched_at": pd.Timestamp.now(tz="UTC")}
                )
            yield pd.DataFrame(results, columns=[f.name for f in out_schema.fields])

    spread = requests.repartition(partitions) if partitions else requests
    return spread.mapInPandas(run, out_schema)

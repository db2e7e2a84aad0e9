"""Files of a real landing folder, as the rows that the landing jobs read."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_SCHEMA = "uri string, path string, modification_time timestamp, length bigint"


def _numbered(files: DataFrame) -> DataFrame:
    """Add ``file_id``, a number of its own for every path.

    It is a hash of the path, so it stays the same however often the plan runs.
    A seed under which no two paths share a hash is looked for on the listing
    alone, without reading a file; the first one nearly always does."""
    seed = 0
    while True:
        file_id = F.xxhash64(F.lit(seed), "path")
        if files.select("path").groupBy(file_id.alias("id")).count().where("count > 1").isEmpty():
            return files.withColumn("file_id", file_id)
        seed += 1


def _skipped_by_reader(path: str, length: int) -> bool:
    """Spark's file reader passes over empty files and takes files and folders
    with these names for ones that are still being written."""
    hidden = any(name.startswith((".", "_")) or name.endswith("._COPYING_") for name in path.split("/"))
    return hidden or length == 0


def _read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the bytes of each listed file, one file at a time."""
    for batch in batches:
        for _, file in batch.iterrows():
            content = b""
            if file["length"]:
                source, path = fs.FileSystem.from_uri(file["uri"])
                with source.open_input_stream(path, compression=None) as stream:
                    content = stream.read()
            row = file.drop("uri").to_dict() | {"content": content}
            yield pd.DataFrame([row])


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file below ``folder``, subfolders included, whatever its name,
    type or size.

    ``path`` is relative to ``folder`` and spelled as on disk, blanks and
    accents included. Spark's binary-file source reads the files, and only where
    a later step asks for contents. It passes over empty files and over names
    that begin with a dot or an underscore; those are listed here and added.
    """
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    start = len(files.makeQualified(base).toString().rstrip("/")) + 1

    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select(
        F.substring("path", start + 1, 2_147_483_647).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )
    # As with every file source, the names are listed once by Spark's driver.
    others, listing = [], files.listFiles(base, True)
    while listing.hasNext():
        status = listing.next()
        at, length = status.getPath(), status.getLen()
        path = at.toString()[start:]
        if _skipped_by_reader(path, length):
            changed = pd.Timestamp(status.getModificationTime(), unit="ms", tz="UTC").to_pydatetime()
            others.append((at.toUri().toString(), path, changed, length))
    if others:
        # The reader makes exceptions, such as ``_day=1``: what it found stays.
        listed = spark.createDataFrame(others, FILE_SCHEMA)
        rest = listed.join(found.select("path"), "path", "left_anti").select(*listed.columns).repartition("path")
        found = found.unionByName(rest.mapInPandas(_read_files, found.schema))
    name = F.element_at(F.split("path", "/"), -1).alias("file_name")
    return _numbered(found).select("file_id", "path", name, "modification_time", "length", "content")

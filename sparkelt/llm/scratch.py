"""Intermediate tables of one run, and the session settings text jobs need.

Lineage is cut by writing Parquet under the shared folder that
``spark.checkpoint.dir`` names, so a lost executor costs a re-read and not a
recomputation of everything before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.session import configure, new_workspace

# Arrow batches are cut by bytes as well as by rows, so a run of very long
# texts does not make one huge batch in a Python worker.
ARROW_BATCH_BYTES = 16 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings that the text jobs rely on."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    return spark


def drawn_by(row_hash: Column, share: float) -> Column:
    """True for about this share of the rows, however small it is."""
    whole = 1 << 53  # the most steps that a double tells apart
    return F.pmod(row_hash, F.lit(whole)) < F.lit(share * whole)


class Scratch:
    """A fresh folder for the intermediate tables of one run."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.root = new_workspace(spark, purpose)
        self._saved: dict[int, tuple[DataFrame, str]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"

    def save(self, df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
        """Write ``df`` and return it as a scan of what was written."""
        path = self.path(name)
        df.write.options(**(options or {})).parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._saved[id(saved)] = (saved, path)
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Delete a table that ``save`` of this object wrote."""
        _, path = self._saved.pop(id(saved))
        context = self.spark.sparkContext
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)


def one_row_per_id(rows: DataFrame, id_column: str, scratch: Scratch) -> DataFrame:
    """``rows`` with one row of each repeated id; rows with a null id all stay.

    Only the rows of repeated ids are shuffled. Which ids repeat is found on
    the id column alone and stored, so Spark knows how small that list is."""
    counts = rows.where(F.col(id_column).isNotNull()).groupBy(id_column).count()
    repeated = scratch.save(counts.where("count > 1").select(id_column), "repeated")
    if repeated.isEmpty():
        return rows
    single = rows.join(repeated, id_column, "left_semi").dropDuplicates([id_column]).select(*rows.columns)
    return rows.join(repeated, id_column, "left_anti").select(*rows.columns).union(single)

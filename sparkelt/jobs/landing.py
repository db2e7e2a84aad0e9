"""Jobs over the landing area and the marketplace ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.operators import checks
from sparkelt.plans import corrections, ingest, landing_reports, marts, typed_load
from sparkelt.session import configure, new_workspace
from sparkelt.sinks.tables import publish_table
from sparkelt.sources.tables import read_table

# Routes are a fixed short list; more than this is refused.
MAX_ROUTES = ingest.MAX_ROUTES


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "landed_files")


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_routes")


def _stems(routes: DataFrame) -> list[str]:
    rows = routes.select("file_stem").limit(MAX_ROUTES + 1).collect()
    if len(rows) > MAX_ROUTES:
        raise ValueError("too many file routes")
    return sorted({r.file_stem for r in rows})


def zip_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.zip_extract(_landed(spark, data_dir))


def file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.file_routing(_landed(spark, data_dir), _routes(spark, data_dir))


def csv_transcode(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.csv_transcode(_landed(spark, data_dir))


def file_encoding_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.file_encoding_detection(_landed(spark, data_dir))


def input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.input_guard(_landed(spark, data_dir), _stems(_routes(spark, data_dir)))


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.csv_scan_typed(_landed(spark, data_dir))


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.csv_scan_inferred(_landed(spark, data_dir), _routes(spark, data_dir))


def load_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return landing_reports.load_ledger_audit(read_table(spark, data_dir, "load_ledger"), _landed(spark, data_dir))


def marketplace_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every routed file into its table; report each candidate's status."""
    result = ingest.ingest(_landed(spark, data_dir), _routes(spark, data_dir), new_workspace(spark, "ingest"))
    return result.report


def _seed_ledger(spark: SparkSession, data_dir: str, ledger_at: str) -> None:
    """Start a working ledger from the given ledger table."""
    read_table(spark, data_dir, "load_ledger").select("FILE_NAME", "LOAD_TIMESTAMP").write.parquet(ledger_at)


def marketplace_ingest_load_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only routed files whose path is not yet in the ledger."""
    root = new_workspace(spark, "ingest")
    _seed_ledger(spark, data_dir, f"{root}/ledger")
    return ingest.load_once(_landed(spark, data_dir), _routes(spark, data_dir), f"{root}/ledger", f"{root}/tables")


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load once, stopped between table writes and ledger rows, then resumed.

    The first run writes the new files' table rows and stops before its
    ledger rows; the second, complete run rewrites those files' partitions
    rather than adding them again and records each path once. Output: files
    and rows per table after the runs.
    """
    root = new_workspace(spark, "ingest")
    ledger_at, tables_root = f"{root}/ledger", f"{root}/tables"
    _seed_ledger(spark, data_dir, ledger_at)
    landed, routes = _landed(spark, data_dir), _routes(spark, data_dir)
    ingest.load_new_files(landed, routes, ledger_at, tables_root)
    ingest.load_once(landed, routes, ledger_at, tables_root)
    rows = routes.select("table_name").limit(MAX_ROUTES + 1).collect()
    if len(rows) > MAX_ROUTES:
        raise ValueError("too many file routes")
    tables = [r.table_name for r in rows]
    return ingest.loaded_table_counts(spark, tables_root, sorted(tables))


ORDERS_TABLE = "SHOP_ORDERS"
CUSTOMERS_TABLE = "SHOP_CUSTOMERS"


def ingest_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the files, build both facts from the landed order and customer
    tables, store them, run the six checks and return the geography fact."""
    root = new_workspace(spark, "ingest")
    result = ingest.ingest(_landed(spark, data_dir), _routes(spark, data_dir), root)
    orders = spark.read.parquet(result.tables[ORDERS_TABLE])
    customers = spark.read.parquet(result.tables[CUSTOMERS_TABLE])
    models = marts.build_marts(orders, customers)
    publish_table(models["fact_orders"], "fact_orders", f"{root}/marts")
    geo = publish_table(marts.fact_orders_geography(
        models["int_orders_join_customers"], sort=False), "fact_orders_geography", f"{root}/marts")
    checks.enforce(checks.evaluate(spark.table(geo.name), checks.geography_checks()))
    return spark.table(geo.name).orderBy(*[F.col(k).asc_nulls_last() for k in marts.GEOGRAPHY_KEYS])


def _landed_rows(spark: SparkSession, data_dir: str, table: str, schema: str) -> DataFrame:
    rows = ingest.landed_table(
        _landed(spark, data_dir), _routes(spark, data_dir), table, new_workspace(spark, "landed")
    )
    return rows if rows is not None else spark.createDataFrame([], schema)


def payment_mix_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment types of the landed marketplace payments."""
    payments = _landed_rows(
        spark, data_dir, "SHOP_ORDER_PAYMENTS",
        "ORDER_ID string, PAYMENT_TYPE string, PAYMENT_VALUE string, PAYMENT_INSTALLMENTS string",
    )
    return landing_reports.payment_mix_by_type(payments)


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review scores of the landed marketplace reviews."""
    reviews = _landed_rows(
        spark, data_dir, "SHOP_ORDER_REVIEWS",
        "ORDER_ID string, REVIEW_SCORE string, REVIEW_COMMENT_MESSAGE string",
    )
    return landing_reports.review_score_distribution(reviews)


def marketplace_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every routed file into typed tables; report loaded and rejected
    records of each."""
    root = new_workspace(spark, "typed_load")
    return typed_load.typed_load(_landed(spark, data_dir), _routes(spark, data_dir), root).report


def marketplace_reload_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every routed file as it first landed, then replace the records of
    those that landed again with corrected content; report what changed."""
    tables = corrections.FileTables(spark, new_workspace(spark, "corrections"))
    landed, routes = _landed(spark, data_dir), _routes(spark, data_dir)
    corrections.load_first_landings(landed, routes, tables)
    return corrections.reload_corrections(landed, routes, tables)

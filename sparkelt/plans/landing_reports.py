"""Reports over the landing area: archive members, routing, encodings,
transcoding, per-drop completeness, typed and inferred scans, ledger audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkelt.plans import marts
from sparkelt.sources import landing

ORDERS_FILE = "shop_orders_dataset.csv"
ORDER_FILE_COLUMNS = ("order_id", "customer_id", "order_status", *marts.ORDER_TIMESTAMPS)
WALL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Value shapes for type inference of CSV text.
BIGINT_TEXT = r"^[+-]?\d+$"
DOUBLE_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def zip_extract(landed: DataFrame) -> DataFrame:
    """One row per member file of each latest archive, with its bytes."""
    return landing.archive_members(landed).select("PATH", "ARCHIVE_PATH", "MEMBER_NAME", "LENGTH", "CONTENT")


def file_routing(landed: DataFrame, routes: DataFrame) -> DataFrame:
    """Each candidate file with the table its exact stem routes it to."""
    return landing.route(landing.candidates(landed), routes).select("PATH", "FILE_NAME", "TABLE_NAME")


def _csv_files(landed: DataFrame) -> DataFrame:
    return landing.candidates(landed).where(F.col("FILE_NAME").endswith(".csv"))


def csv_transcode(landed: DataFrame) -> DataFrame:
    """Every candidate CSV read as ISO-8859-1 and re-encoded as UTF-8."""
    out = _csv_files(landed).select("PATH", landing.transcode_latin1_to_utf8("CONTENT").alias("CONTENT"))
    return out.select("PATH", F.octet_length("CONTENT").cast("bigint").alias("LENGTH"), "CONTENT")


def file_encoding_detection(landed: DataFrame) -> DataFrame:
    """Byte-order mark, count of non-ASCII bytes and likely encoding per CSV."""
    return _csv_files(landed).select(
        "PATH",
        landing.has_bom("CONTENT").alias("HAS_BOM"),
        landing.non_ascii_bytes("CONTENT").alias("NON_ASCII_BYTES"),
        landing.encoding_of("CONTENT").alias("ENCODING"),
    )


def input_guard(landed: DataFrame, stems: list[str]) -> DataFrame:
    """Per landing drop and expected file stem: 'ok', 'empty' or 'missing'.

    A file is empty when it has no record after its header (zero bytes or
    a header only). ``stems`` is the short fixed list of routed stems.
    """
    cands = landing.candidates(landed)
    # From the landed paths, so that a drop with nothing but an empty archive counts.
    drops = landed.select(landing.drop_of("path").alias("DROP")).distinct()
    grid = drops.select("DROP", F.explode(F.array(*[F.lit(s) for s in stems])).alias("FILE_STEM"))
    expected = cands.where(F.col("FILE_NAME").isin(*[s + ".csv" for s in stems])).select(
        "DROP", F.expr("substring(FILE_NAME, 1, length(FILE_NAME) - 4)").alias("FILE_STEM"), "PATH", "CONTENT"
    )
    records = landing.csv_records(
        expected.select("PATH", landing.decode_latin1("CONTENT").alias("TEXT")).repartition("PATH")
    )
    data_rows = records.groupBy("PATH").agg(F.count_if(F.col("RECORD_NO") > 0).alias("__rows"))
    per_file = expected.select("DROP", "FILE_STEM", "PATH").join(data_rows, "PATH", "left")
    per_stem = per_file.groupBy("DROP", "FILE_STEM").agg(
        F.max(F.coalesce(F.col("__rows"), F.lit(0))).alias("__most")
    )
    status = (
        F.when(F.col("__most").isNull(), F.lit("missing"))
        .when(F.col("__most") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return grid.join(per_stem, ["DROP", "FILE_STEM"], "left").select("DROP", "FILE_STEM", status.alias("STATUS"))


def csv_scan_typed(landed: DataFrame) -> DataFrame:
    """Typed rows of every landed orders CSV, columns bound by header name.

    The five times become zone-less timestamps of the same wall-clock text;
    a value that is not such a time fails the job.
    """
    files = landing.candidates(landed).where(F.col("FILE_NAME") == ORDERS_FILE)
    texts = files.select("PATH", landing.decode_bom_aware("CONTENT").alias("TEXT")).repartition("PATH")
    records = landing.bound_csv_records(texts, list(ORDER_FILE_COLUMNS))
    cols = [F.col("FIELDS")[i].alias(c) for i, c in enumerate(ORDER_FILE_COLUMNS)]
    bound = records.select("PATH", *cols)
    return bound.select(
        "PATH",
        "order_id",
        "customer_id",
        "order_status",
        *[F.to_timestamp_ntz(F.col(c), F.lit(WALL_TIME_FORMAT)).alias(c) for c in marts.ORDER_TIMESTAMPS],
    )


def csv_scan_inferred(landed: DataFrame, routes: DataFrame) -> DataFrame:
    """Inferred type (BIGINT, DOUBLE or STRING) of every column of every
    routed table, from the non-empty values of its non-empty files."""
    files = landing.route(landing.candidates(landed), routes).where(F.col("TABLE_NAME").isNotNull())
    texts = files.select("PATH", "TABLE_NAME", landing.decode_bom_aware("CONTENT").alias("TEXT"))
    records = landing.csv_records(texts.repartition("PATH"))
    data = records.where(F.col("RECORD_NO") > 0).select(
        "PATH", F.posexplode("FIELDS").alias("POS", "VALUE")
    )
    per_column = data.groupBy("PATH", "POS").agg(
        F.count("VALUE").alias("__values"),
        F.count_if(F.col("VALUE").isNotNull() & ~(
            F.col("VALUE").rlike(BIGINT_TEXT) & F.col("VALUE").try_cast("bigint").isNotNull()
        )).alias("__not_bigint"),
        F.count_if(F.col("VALUE").isNotNull() & ~F.col("VALUE").rlike(DOUBLE_TEXT)).alias("__not_double"),
    )
    headers = records.where(F.col("RECORD_NO") == 0).select(
        "PATH", "TABLE_NAME", F.posexplode("FIELDS").alias("POS", "NAME")
    )
    non_empty = records.where(F.col("RECORD_NO") > 0).select("PATH").distinct()
    named = (
        headers.join(non_empty, "PATH", "left_semi")
        .join(per_column, ["PATH", "POS"], "left")
        .select(
            "TABLE_NAME",
            F.upper(landing.strip_bom_text(F.coalesce(F.col("NAME"), F.lit("")))).alias("COLUMN_NAME"),
            F.coalesce("__values", F.lit(0)).alias("__values"),
            F.coalesce("__not_bigint", F.lit(0)).alias("__not_bigint"),
            F.coalesce("__not_double", F.lit(0)).alias("__not_double"),
        )
    )
    per_table = named.groupBy("TABLE_NAME", "COLUMN_NAME").agg(
        F.sum("__values").alias("v"), F.sum("__not_bigint").alias("nb"), F.sum("__not_double").alias("nd")
    )
    inferred = (
        F.when(F.col("v") == 0, F.lit("STRING"))
        .when(F.col("nb") == 0, F.lit("BIGINT"))
        .when(F.col("nd") == 0, F.lit("DOUBLE"))
        .otherwise(F.lit("STRING"))
    )
    return per_table.select("TABLE_NAME", "COLUMN_NAME", inferred.alias("INFERRED_TYPE"))


def load_ledger_audit(ledger: DataFrame, landed: DataFrame) -> DataFrame:
    """Per ledger file name: entries, first load, presence in the landing and
    whether a landing of the path came after the first load."""
    entries = ledger.groupBy("FILE_NAME").agg(
        F.count(F.lit(1)).alias("ENTRIES"), F.min("LOAD_TIMESTAMP").alias("FIRST_LOADED")
    )
    paths = landed.groupBy(F.col("path").alias("FILE_NAME")).agg(F.max("modification_time").alias("__last"))
    joined = entries.join(paths, "FILE_NAME", "left")
    return joined.select(
        "FILE_NAME",
        "ENTRIES",
        "FIRST_LOADED",
        F.col("__last").isNotNull().alias("IN_LANDING"),
        F.coalesce(F.col("__last") > F.col("FIRST_LOADED"), F.lit(False)).alias("CHANGED_AFTER_LOAD"),
    )


def payment_mix_by_type(payments: DataFrame) -> DataFrame:
    """Per payment type of the landed payments: payments, distinct orders,
    total and mean value, mean instalments. Values that are not numbers
    count as payments but not in the sums and means."""
    value = F.col("PAYMENT_VALUE").try_cast("double")
    installments = F.col("PAYMENT_INSTALLMENTS").try_cast("bigint")
    return payments.groupBy("PAYMENT_TYPE").agg(
        F.count(F.lit(1)).alias("PAYMENTS"),
        F.countDistinct("ORDER_ID").alias("ORDERS"),
        F.sum(value).alias("TOTAL_VALUE"),
        F.avg(value).alias("MEAN_VALUE"),
        F.avg(installments).alias("MEAN_INSTALLMENTS"),
    )


def review_score_distribution(reviews: DataFrame) -> DataFrame:
    """Per review score of the landed reviews: reviews, distinct orders and
    the share with a comment."""
    commented = F.col("REVIEW_COMMENT_MESSAGE").isNotNull()
    return reviews.groupBy(F.col("REVIEW_SCORE").alias("REVIEW_SCORE")).agg(
        F.count(F.lit(1)).alias("REVIEWS"),
        F.countDistinct("ORDER_ID").alias("ORDERS"),
        (F.count_if(commented) / F.count(F.lit(1))).alias("COMMENT_SHARE"),
    )

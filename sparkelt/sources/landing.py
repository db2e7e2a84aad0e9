"""The landing area: files dropped as rows of (path, bytes), archives inside
them, routing to target tables, encodings and CSV records.

Input is a binary-file listing (``spark.read.format('binaryFile')`` gives
the same shape) with ``file_id``, ``path``, ``file_name``,
``modification_time``, ``length`` and ``content``. A path may land several
times; only its latest landing counts. ZIP archives contribute their member
files, each named ``<archive path>/<member name>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkelt.sources import files

UTF8_BOM = bytes.fromhex("EFBBBF")
LATIN1 = "ISO-8859-1"


def latest_landings(landed: DataFrame, *, first: bool = False) -> DataFrame:
    """Each path's latest landing (greatest modification_time, then file_id),
    or with ``first`` its earliest (least modification_time, then file_id).

    Only the small key columns are aggregated (combined map-side, so a path
    landed very often costs one row per task); the bytes are then fetched
    by a semi join on the unique file_id.
    """
    order = F.struct("modification_time", "file_id")
    pick = F.min(order) if first else F.max(order)
    winners = landed.groupBy("path").agg(pick.alias("w")).select(F.col("w.file_id").alias("file_id"))
    return landed.join(winners, "file_id", "left_semi")


def is_archive(name: Column | str = "file_name") -> Column:
    c = F.col(name) if isinstance(name, str) else name
    return c.endswith(".zip")


def archive_members(landed: DataFrame, *, first: bool = False) -> DataFrame:
    """One row per member file of each latest (or first) landed ZIP archive."""
    archives = latest_landings(landed, first=first).where(is_archive()).select("path", "content")
    return archives.mapInPandas(files.unzip_batches, files.MEMBER_SCHEMA)


def candidates(landed: DataFrame, *, first: bool = False) -> DataFrame:
    """Latest (or, with ``first``, earliest) non-archive files plus the
    members of archives.

    Columns: PATH, FILE_NAME (the member name for members), LENGTH, CONTENT,
    DROP (the first two path segments, ``landing/<drop>``).
    """
    picked = latest_landings(landed, first=first)
    plain = picked.where(~is_archive()).select(
        F.col("path").alias("PATH"),
        F.col("file_name").alias("FILE_NAME"),
        F.col("length").alias("LENGTH"),
        F.col("content").alias("CONTENT"),
    )
    members = picked.where(is_archive()).select("path", "content").mapInPandas(
        files.unzip_batches, files.MEMBER_SCHEMA
    ).select(
        "PATH", F.col("MEMBER_NAME").alias("FILE_NAME"), "LENGTH", "CONTENT"
    )
    both = plain.unionByName(members)
    return both.withColumn("DROP", drop_of("PATH"))


def drop_of(path: str) -> Column:
    """The drop that a path belongs to: its first two segments."""
    return F.array_join(F.slice(F.split(path, "/"), 1, 2), "/")


def route(cands: DataFrame, routes: DataFrame) -> DataFrame:
    """Add TABLE_NAME: the route whose file_stem equals the name minus '.csv'.

    Exact and case-sensitive; names not ending in '.csv' get null. The
    routing table is a small fixed list, so it is broadcast.
    """
    stem = F.when(
        F.col("FILE_NAME").endswith(".csv"),
        F.expr("substring(FILE_NAME, 1, length(FILE_NAME) - 4)"),
    )
    keyed = cands.withColumn("__stem", stem)
    r = F.broadcast(routes.select(F.col("file_stem").alias("__stem"), F.col("table_name").alias("TABLE_NAME")))
    return keyed.join(r, "__stem", "left").drop("__stem")


def has_bom(content: Column | str = "CONTENT") -> Column:
    c = F.col(content) if isinstance(content, str) else content
    return F.coalesce(F.substring(c, 1, 3) == F.lit(UTF8_BOM), F.lit(False))


def without_bom(content: Column | str = "CONTENT") -> Column:
    """The bytes after a leading UTF-8 byte-order mark, or all of them."""
    c = F.col(content) if isinstance(content, str) else content
    return F.when(has_bom(c), F.substring(c, 4, 2_147_483_647)).otherwise(c)


def decode_latin1(content: Column | str = "CONTENT") -> Column:
    """Bytes as ISO-8859-1 text: every byte is one character."""
    c = F.col(content) if isinstance(content, str) else content
    return F.decode(c, LATIN1)


def decode_bom_aware(content: Column | str = "CONTENT") -> Column:
    """UTF-8 (mark dropped) when the bytes start with a UTF-8 byte-order
    mark, else ISO-8859-1."""
    c = F.col(content) if isinstance(content, str) else content
    after_mark = F.substring(c, 4, 2_147_483_647)
    return F.when(has_bom(c), F.decode(after_mark, "UTF-8")).otherwise(F.decode(c, LATIN1))


def transcode_latin1_to_utf8(content: Column | str = "CONTENT") -> Column:
    """Bytes read as ISO-8859-1 and written as UTF-8."""
    return F.encode(decode_latin1(content), "UTF-8")


def non_ascii_bytes(content: Column | str = "CONTENT") -> Column:
    """Bytes from 0x80, after any UTF-8 byte-order mark."""
    c = F.col(content) if isinstance(content, str) else content
    body = F.when(has_bom(c), F.substring(c, 4, 2_147_483_647)).otherwise(c)
    latin = F.decode(body, LATIN1)
    return F.length(F.regexp_replace(latin, r"[\x00-\x7F]", "")).cast("bigint")


def encoding_of(content: Column | str = "CONTENT") -> Column:
    """'ascii', 'utf-8' (valid UTF-8 after any mark) or 'iso-8859-1'."""
    c = F.col(content) if isinstance(content, str) else content
    body = F.when(has_bom(c), F.substring(c, 4, 2_147_483_647)).otherwise(c)
    return (
        F.when(non_ascii_bytes(c) == 0, F.lit("ascii"))
        .when(F.is_valid_utf8(body.cast("string")), F.lit("utf-8"))
        .otherwise(F.lit("iso-8859-1"))
    )


def csv_records(texts: DataFrame, *, with_files: bool = False) -> DataFrame:
    """(PATH, TEXT[, TABLE_NAME]) rows to CSV records (PATH, TABLE_NAME,
    RECORD_NO, FIELDS); record 0 is the header. ``with_files`` adds a record
    -1 for every file, also one without text."""
    table = F.col("TABLE_NAME") if "TABLE_NAME" in texts.columns else F.lit(None).cast("string")
    return texts.select("PATH", table.alias("TABLE_NAME"), "TEXT").mapInPandas(
        files.file_and_record_batches if with_files else files.csv_record_batches, files.RECORD_SCHEMA
    )


def bound_csv_records(texts: DataFrame, columns: list[str]) -> DataFrame:
    """Data records aligned to ``columns`` by each file's header names."""
    return texts.select("PATH", "TEXT").mapInPandas(
        files.bound_record_batches(columns), files.RECORD_SCHEMA
    )


def strip_bom_text(c: Column) -> Column:
    """Remove a leading byte-order mark, as U+FEFF or as its Latin-1 reading."""
    return F.regexp_replace(c, "^(\ufeff|\u00ef\u00bb\u00bf)", "")

"""Per-file helpers that run inside Python workers: unpacking ZIP archives
and splitting decoded CSV text into records.

Spark's CSV reader reads paths, not bytes held in a table column, so these
two steps run per file in ``mapInPandas``; everything before and after them
(choosing files, decoding, binding columns, counting, writing) is native
Spark. Output is yielded in bounded batches, so a large file never has to
be held as one batch of records.
"""

from __future__ import annotations

import csv
import io
import posixpath
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd

BATCH_RECORDS = 10_000

# Output schemas of the two helpers.
MEMBER_SCHEMA = "PATH string, ARCHIVE_PATH string, MEMBER_NAME string, LENGTH bigint, CONTENT binary"
RECORD_SCHEMA = "PATH string, TABLE_NAME string, RECORD_NO bigint, FIELDS array<string>"


class UnsafeMemberError(ValueError):
    """An archive member name would leave the folder it is unpacked into."""


def safe_member_name(name: str) -> str:
    """Reject absolute names, drive letters and names climbing out with '..'."""
    if name.startswith(("/", "\\")) or (len(name) > 1 and name[1] == ":"):
        raise UnsafeMemberError(f"absolute member name: {name!r}")
    parts = name.replace("\\", "/").split("/")
    if ".." in parts:
        raise UnsafeMemberError(f"member name leaves the folder: {name!r}")
    normalized = posixpath.normpath(name.replace("\\", "/"))
    if normalized.startswith("../") or normalized == "..":
        raise UnsafeMemberError(f"member name leaves the folder: {name!r}")
    return name


def unzip_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (path, content) of archives to one row per member file.

    Directories are skipped. An unreadable archive or an unsafe member
    name raises, failing the job.
    """
    for batch in batches:
        out: list[tuple] = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                archive = zipfile.ZipFile(io.BytesIO(bytes(content)))
            except zipfile.BadZipFile as ex:
                raise ValueError(f"cannot read archive {path}: {ex}") from ex
            with archive:
                for info in archive.infolist():
                    if info.is_dir():
                        continue
                    name = safe_member_name(info.filename)
                    data = archive.read(info)
                    out.append((f"{path}/{name}", path, name, len(data), data))
                    if len(out) >= 64:
                        yield pd.DataFrame(out, columns=["PATH", "ARCHIVE_PATH", "MEMBER_NAME", "LENGTH", "CONTENT"])
                        out = []
        if out:
            yield pd.DataFrame(out, columns=["PATH", "ARCHIVE_PATH", "MEMBER_NAME", "LENGTH", "CONTENT"])


def _records(text: str) -> Iterator[list]:
    """CSV records of ``text``: commas, double quotes doubled inside quoted
    fields, line breaks inside quotes, LF or CRLF line ends. Blank lines are
    skipped; an empty field becomes None."""
    # Python refuses fields over 131,072 characters unless told otherwise.
    csv.field_size_limit(2**31 - 1)
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"', doublequote=True)
    for rec in reader:
        if not rec:
            continue
        yield [f if f != "" else None for f in rec]


def file_and_record_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Like :func:`csv_record_batches`, with a row numbered -1 in front of each
    file's records, so that files without any leave a trace too."""
    for batch in batches:
        yield pd.DataFrame(
            {"PATH": batch["PATH"], "TABLE_NAME": batch["TABLE_NAME"], "RECORD_NO": -1, "FIELDS": None}
        )
        yield from csv_record_batches(iter([batch]))


def csv_record_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (PATH, TABLE_NAME, TEXT) to one row per CSV record; record 0 is
    the header. TABLE_NAME is passed through (null when absent)."""
    cols = ["PATH", "TABLE_NAME", "RECORD_NO", "FIELDS"]
    for batch in batches:
        tables = batch["TABLE_NAME"] if "TABLE_NAME" in batch else [None] * len(batch)
        for path, table, text in zip(batch["PATH"], tables, batch["TEXT"]):
            out: list[tuple] = []
            for i, rec in enumerate(_records(text or "")):
                out.append((path, table, i, rec))
                if len(out) >= BATCH_RECORDS:
                    yield pd.DataFrame(out, columns=cols)
                    out = []
            if out:
                yield pd.DataFrame(out, columns=cols)


def bound_record_batches(columns: Sequence[str]):
    """Like :func:`csv_record_batches`, but each data record comes out
    aligned to ``columns`` by the file's own header names (exact match, any
    order; a column missing from the header is None). Headers are not
    emitted."""
    wanted = list(columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, text in zip(batch["PATH"], batch["TEXT"]):
                out: list[tuple] = []
                index: list[int | None] = []
                for i, rec in enumerate(_records(text or "")):
                    if i == 0:
                        header = [h or "" for h in rec]
                        index = [header.index(c) if c in header else None for c in wanted]
                        continue
                    out.append((path, None, i, [rec[j] if j is not None and j < len(rec) else None for j in index]))
                    if len(out) >= BATCH_RECORDS:
                        yield pd.DataFrame(out, columns=["PATH", "TABLE_NAME", "RECORD_NO", "FIELDS"])
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=["PATH", "TABLE_NAME", "RECORD_NO", "FIELDS"])

    return run

"""Files that land again with other content, against a plain model and the ingest."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from conftest import bag
from sparkelt.plans import corrections
from sparkelt.session import configure


def _zip(members: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return out.getvalue()


@pytest.fixture
def made(spark):
    # Made-up files: columns in another order, repeated records, an archive that
    # loses one member and gains another, and files that land once.
    landings = [
        ("d/a/items.csv", 1, b"id,price\n1,5\n1,5\n2,\n"),
        ("d/a/items.csv", 2, b"price,ID\n5,1\n,2\n7,3\n"),
        ("d/b/items.csv", 1, b"id,price\n1,5\n"),
        ("d/c/items.csv", 1, b"id,price\n8,8\n"),
        ("d/c/items.csv", 1, b"id,price\n"),
        ("d/a/x.zip", 1, _zip({"items.csv": b"id\n4\n", "names.csv": b"id,name\n1,x\n", "other.csv": b"a\n1\n"})),
        ("d/a/x.zip", 3, _zip({"items.csv": b"id\n4\n", "more.csv": b"id\n2\n", "other.csv": b"a\n2\n"})),
    ]
    rows = [(i, p, p.rsplit("/", 1)[1], dt.datetime(2018, 11, day), len(c), c) for i, (p, day, c) in enumerate(landings)]
    landed = configure(spark).createDataFrame(
        rows, "file_id bigint, path string, file_name string, modification_time timestamp, length bigint, content binary"
    )
    return landed, spark.createDataFrame([("items", "ITEMS"), ("names", "NAMES"), ("more", "NAMES")], "file_stem string, table_name string")


def test_only_corrected_files_change(spark, made, tmp_path):
    tables = corrections.FileTables(spark, str(tmp_path))
    corrections.load_first_landings(*made, tables)
    before = {r.PATH: r.BATCH for r in tables.files().collect()}
    report = {r.PATH: tuple(r)[1:] for r in corrections.reload_corrections(*made, tables).collect()}
    assert report.pop("d/a/items.csv") == ("ITEMS", 3, 3, 1, 1)
    assert report.pop("d/c/items.csv") == ("ITEMS", 1, 0, 1, 0)
    assert report.pop("d/a/x.zip/items.csv") == ("ITEMS", 1, 1, 0, 0)
    assert report.pop("d/a/x.zip/names.csv") == ("NAMES", 1, 0, 1, 0)
    assert report == {"d/a/x.zip/more.csv": ("NAMES", 0, 1, 0, 1)}
    after = {r.PATH: r.BATCH for r in tables.files().collect()}
    assert {p for p in before if before[p] == after[p]} == {"d/b/items.csv", "d/a/x.zip/items.csv"}
    assert bag(tables.table("ITEMS").collect()) == bag([("1", "5"), ("2", None), ("3", "7"), ("1", "5"), ("4", None)])

    again = corrections.reload_corrections(*made, tables)
    assert again.where("REMOVED + ADDED > 0 OR ROWS_BEFORE <> ROWS_AFTER").isEmpty()
    assert {r.PATH: r.BATCH for r in tables.files().collect()} == after


def test_a_stopped_run_changes_nothing_and_the_next_one_ends_it(spark, made, tmp_path, monkeypatch):
    tables = corrections.FileTables(spark, str(tmp_path))
    corrections.load_first_landings(*made, tables)
    before = bag(tables.records().collect())

    def stop():
        raise InterruptedError

    with monkeypatch.context() as patch:
        log, calls = tables._log, []
        # The log is read once for the known files and once more after the new
        # records are written, where this run stops.
        patch.setattr(tables, "_log", lambda: calls.append(1) or (log() if len(calls) < 2 else stop()))
        with pytest.raises(InterruptedError):
            corrections.reload_corrections(*made, tables)
    assert len(list((tmp_path / "records").iterdir())) == 2
    assert bag(tables.records().collect()) == before
    assert not corrections.reload_corrections(*made, tables).where("ADDED > 0").isEmpty()
    assert bag(tables.records().collect()) != before

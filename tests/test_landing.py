"""Landing area and ingest, checked against a plain-Python model of the
rules (zipfile and pandas), plus archives, load-once and resume laws."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest

from conftest import bag, data_dir
from sparkelt.plans import landing_reports
from sparkelt.sources import files
from sparkelt.sources.files import UnsafeMemberError

FOLDERS = ["sf0.01", "sf0.1", "odd"]


def py_candidates(folder):
    rows = pq.read_table(f"{folder}/landed_files.parquet").to_pylist()
    latest = {}
    for r in rows:
        cur = latest.get(r["path"])
        if cur is None or (r["modification_time"], r["file_id"]) > (cur["modification_time"], cur["file_id"]):
            latest[r["path"]] = r
    out = {}
    for r in latest.values():
        if r["file_name"].endswith(".zip"):
            with zipfile.ZipFile(io.BytesIO(r["content"])) as z:
                for info in z.infolist():
                    if not info.is_dir():
                        out[f"{r['path']}/{info.filename}"] = (info.filename, z.read(info))
        else:
            out[r["path"]] = (r["file_name"], r["content"])
    return out


def py_routes(folder):
    return {r["file_stem"]: r["table_name"] for r in pq.read_table(f"{folder}/file_routes.parquet").to_pylist()}


def py_table(name, routes):
    return routes.get(name[:-4]) if name.endswith(".csv") else None


def py_records(text) -> int:
    if not text.strip():
        return 0
    return len(pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False, skip_blank_lines=True))


def _frames(spark, folder):
    return (spark.read.parquet(f"{folder}/landed_files.parquet"), spark.read.parquet(f"{folder}/file_routes.parquet"))


@pytest.mark.parametrize("name", FOLDERS)
def test_routing_and_transcoding(spark, name):
    folder = data_dir(name)
    landed, routes = _frames(spark, folder)
    cands, r = py_candidates(folder), py_routes(folder)
    got = bag(landing_reports.file_routing(landed, routes).collect())
    assert got == bag([(p, n, py_table(n, r)) for p, (n, _) in cands.items()])
    csvs = {p: c for p, (n, c) in cands.items() if n.endswith(".csv")}
    trans = {row.PATH: (row.LENGTH, bytes(row.CONTENT)) for row in landing_reports.csv_transcode(landed).collect()}
    want = {p: c.decode("latin-1").encode("utf-8") for p, c in csvs.items()}
    assert trans == {p: (len(v), v) for p, v in want.items()}
    for p, c in csvs.items():
        assert trans[p][0] == len(c) + sum(b >= 0x80 for b in c)


@pytest.mark.parametrize("name", FOLDERS)
def test_encoding_detection(spark, name):
    folder = data_dir(name)
    landed, _ = _frames(spark, folder)
    want = {}
    for p, (n, c) in py_candidates(folder).items():
        if not n.endswith(".csv"):
            continue
        bom = c.startswith(b"\xef\xbb\xbf")
        body = c[3:] if bom else c
        high = sum(b >= 0x80 for b in body)
        try:
            body.decode("utf-8")
            utf8 = True
        except UnicodeDecodeError:
            utf8 = False
        want[p] = (bom, high, "ascii" if high == 0 else "utf-8" if utf8 else "iso-8859-1")
    got = {r.PATH: (r.HAS_BOM, r.NON_ASCII_BYTES, r.ENCODING) for r in landing_reports.file_encoding_detection(landed).collect()}
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_input_guard(spark, name):
    folder = data_dir(name)
    landed, _ = _frames(spark, folder)
    stems = sorted(py_routes(folder))
    cands = py_candidates(folder)
    drops = {"/".join(p.split("/")[:2]) for p in cands}
    want = {}
    for d in drops:
        for s in stems:
            files = [c for p, (n, c) in cands.items() if n == s + ".csv" and "/".join(p.split("/")[:2]) == d]
            if not files:
                want[(d, s)] = "missing"
            elif all(py_records(c.decode("latin-1")) == 0 for c in files):
                want[(d, s)] = "empty"
            else:
                want[(d, s)] = "ok"
    got = {(r.DROP, r.FILE_STEM): r.STATUS for r in landing_reports.input_guard(landed, stems).collect()}
    assert got == want


WALL = "%Y-%m-%d %H:%M:%S"


@pytest.mark.parametrize("name", FOLDERS)
def test_typed_scan_binds_by_name(spark, name):
    folder = data_dir(name)
    landed, _ = _frames(spark, folder)
    want = []
    for p, (n, c) in py_candidates(folder).items():
        if n != "shop_orders_dataset.csv":
            continue
        text = c[3:].decode("utf-8") if c.startswith(b"\xef\xbb\xbf") else c.decode("latin-1")
        df = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False)
        for rec in df.to_dict("records"):
            vals = [rec.get(col) or None for col in landing_reports.ORDER_FILE_COLUMNS]
            times = [dt.datetime.strptime(v, WALL) if v else None for v in vals[3:]]
            want.append((p, *vals[:3], *times))
    assert bag(landing_reports.csv_scan_typed(landed).collect()) == bag(want)


@pytest.mark.parametrize("name", FOLDERS)
def test_inferred_types(spark, name):
    folder = data_dir(name)
    landed, routes = _frames(spark, folder)
    r = py_routes(folder)
    kinds = defaultdict(set)
    for p, (n, c) in py_candidates(folder).items():
        t = py_table(n, r)
        if t is None:
            continue
        text = c[3:].decode("utf-8") if c.startswith(b"\xef\xbb\xbf") else c.decode("latin-1")
        if py_records(text) == 0:
            continue
        df = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False)
        for col in df.columns:
            key = (t, col.upper())
            kinds[key]  # seen
            for v in df[col]:
                if v == "":
                    continue
                if re.fullmatch(r"[+-]?\d+", v) and -(2**63) <= int(v) < 2**63:
                    kinds[key].add("BIGINT")
                elif re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v):
                    kinds[key].add("DOUBLE")
                else:
                    kinds[key].add("STRING")

    def pick(s):
        if not s or "STRING" in s:
            return "STRING"
        return "DOUBLE" if "DOUBLE" in s else "BIGINT"

    want = {k: pick(s) for k, s in kinds.items()}
    got = {(x.TABLE_NAME, x.COLUMN_NAME): x.INFERRED_TYPE for x in landing_reports.csv_scan_inferred(landed, routes).collect()}
    assert got == want


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for n, data in members.items():
            z.writestr(n, data)
    return buf.getvalue()


def _landed(spark, rows):
    return spark.createDataFrame(
        rows, "file_id bigint, path string, file_name string, modification_time timestamp, length bigint, content binary"
    )


def test_archive_member_names_cannot_escape(spark):
    t = dt.datetime(2018, 11, 1)
    # Made up for the test: an archive whose member climbs out of its
    # folder, and bytes that only pretend to be an archive.
    evil = _zip({"../escape.csv": b"a\n1\n"})
    df = _landed(spark, [(1, "landing/d/x.zip", "x.zip", t, len(evil), evil)])
    with pytest.raises(Exception, match="leaves the folder|UnsafeMember"):
        landing_reports.zip_extract(df).collect()
    broken = b"PK\x03\x04 not really"
    bad = _landed(spark, [(1, "landing/d/y.zip", "y.zip", t, len(broken), broken)])
    with pytest.raises(Exception, match="cannot read archive"):
        landing_reports.zip_extract(bad).collect()
    assert UnsafeMemberError


def _py_landed_frame(folder, stem):
    frames = []
    for p, (n, c) in sorted(py_candidates(folder).items()):
        if n != stem + ".csv" or py_records(c.decode("latin-1")) == 0:
            continue
        df = pd.read_csv(io.StringIO(c.decode("latin-1")), dtype=str, keep_default_na=False)
        df.columns = [col.upper().removeprefix("ï»¿".upper()).removeprefix("ï»¿") for col in df.columns]
        frames.append(df.replace({"": None}))
    return pd.concat(frames) if frames else None

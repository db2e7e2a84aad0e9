"""A real landing folder read as landed files."""

from __future__ import annotations
from sparkelt.session import configure
from sparkelt.sources.folder import scan_folder

# Made-up files: blanks, accents, signs that have a meaning in addresses, names
# that Spark's own reader skips, and an empty file.
FILES = {
    "shop_orders.csv": b'"ORDER_ID","n"\r\n"a","1"\r\n',
    "drop 1/preços é.csv": b"x\n1\n",
    "drop 1/deep/50%20 #1?.csv": b"\x00\xff",
    "drop 1/empty.csv": b"",
    "_started/.part.csv": b"h",
    "_day=1/_x.csv": b"d",
}


def _write(root):
    for path, content in FILES.items():
        at = root / path
        at.parent.mkdir(parents=True, exist_ok=True)
        at.write_bytes(content)


def test_every_file_is_listed_with_its_bytes(spark, tmp_path):
    _write(tmp_path)
    rows = scan_folder(configure(spark), str(tmp_path)).collect()
    assert {r.path: bytes(r.content) for r in rows} == FILES
    assert len(rows) == len(FILES) == len({r.file_id for r in rows})
    assert all(r.length == len(FILES[r.path]) and r.file_name == r.path.split("/")[-1] for r in rows)
    changed = {p: int((tmp_path / p).stat().st_mtime) for p in FILES}
    assert {r.path: int(r.modification_time.timestamp()) for r in rows} == changed

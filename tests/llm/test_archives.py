"""Archives compressed record by record, and the headers that records need."""

from __future__ import annotations

import gzip
import re

from made_texts import session
from sparkelt.llm import warc
from sparkelt.llm.scratch import Scratch


def test_archives_with_one_member_per_record_are_read_whole(session, tmp_path):
    # Made-up pages: one longer than a segment, one twice, one empty.
    html = ["<p>short</p>", "é" * 50_000, "<p>short</p>", None]
    pages = session.createDataFrame([(i, f"http://a.example/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    scratch = Scratch(session, "test")
    whole, parts = tmp_path / "whole", tmp_path / "parts"
    warc.write_archives(pages, str(whole), scratch)
    parts.mkdir()
    records = []
    for file in whole.glob("*.gz"):
        text = gzip.decompress(file.read_bytes())  # empty where a task had no pages
        own = re.split(rb"(?<=\r\n\r\n)(?=WARC/1\.1\r\n)", text) if text else []
        records += own
        (parts / file.name).write_bytes(b"".join(map(gzip.compress, own)))
    assert len(records) > len(html)
    for record in records:
        head = record.split(b"\r\n\r\n")[0]
        assert re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", head)
        assert (b"WARC-Type: revisit" in head) == (b"WARC-Profile: " in head)
    got = {r.page_id: (r.record_type, r.refers_to, r.payload) for r in warc.read_archives(session, str(parts), scratch).collect()}
    assert got == {
        0: ("response", None, b"<p>short</p>"), 1: ("response", None, html[1].encode()), 2: ("revisit", 0, None), 3: ("response", None, b""),
    }

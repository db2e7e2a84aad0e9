"""Text keys that ignore case, accents and spacing, as native expressions."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkelt.functions import _col


@lru_cache(maxsize=1)
def _base_letters() -> tuple[str, str]:
    """Pairs (precomposed letter, base letter) built from Unicode data.

    A letter is listed when its canonical decomposition (NFD) is one base
    character followed only by combining marks.
    """
    src, dst = [], []
    for cp in range(0xC0, sys.maxunicode + 1):
        ch = chr(cp)
        parts = unicodedata.normalize("NFD", ch)
        base = "".join(p for p in parts if not unicodedata.combining(p))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(c: Column | str) -> Column:
    """Replace precomposed accented letters by their base letters and drop
    free-standing combining marks."""
    src, dst = _base_letters()
    return F.regexp_replace(F.translate(_col(c), src, dst), r"\p{M}+", "")


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def folded_key(c: Column | str) -> Column:
    """Accents removed, lower-cased, trimmed, inner white-space runs as one space."""
    return F.regexp_replace(trim_space(F.lower(strip_accents(c))), r"(?U)\s+", " ")

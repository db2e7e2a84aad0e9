"""Column functions: time zones and parsing, cleaning, JSON checks, text keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: "Column | str") -> Column:
    return F.col(c) if isinstance(c, str) else c

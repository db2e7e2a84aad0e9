"""Write a DataFrame as a headed CSV folder, replacing the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quotes are doubled, spaces kept, null written as an empty field, NaN as
# the token NaN. No index column is ever written.
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


# Stands for null where empty text must stay apart from it. Text that looks like
# the token gets one more backslash in front.
NULL_TOKEN = "\\N"


def write_csv(df: DataFrame, path: str, *, max_records_per_file: int | None = None, keep_empty: bool = True) -> None:
    """Replace the CSV folder at ``path`` with the rows of ``df``.

    Null is written as ``NULL_TOKEN``, so that ``read_csv_typed`` can tell it
    from empty text. Without ``keep_empty`` it is written as an empty field, for
    readers that expect that; empty text then reads back as null.
    """
    options = dict(WRITE_OPTIONS)
    if keep_empty:
        options["nullValue"] = NULL_TOKEN
        texts = [c for c, t in df.dtypes if t == "string"]
        df = df.withColumns({c: F.regexp_replace(df[c], r"^(\\+N)$", r"\\$1") for c in texts})
    writer = df.write.mode("overwrite").options(**options)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.csv(path)

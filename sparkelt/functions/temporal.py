"""Timestamp parsing, zone conversion and rendering, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkelt.functions import _col

LOCAL_ZONE = "America/Sao_Paulo"
ISO_8601_OFFSET = "yyyy-MM-dd'T'HH:mm:ssXXX"


def parse_timestamp_ntz(c: Column | str) -> Column:
    """Zone-less timestamp from 'YYYY-MM-DD HH:MM:SS' or the 'T' form.

    Null stays null; any other text, a bare date or a zone offset included,
    fails the query (in ANSI mode).
    """
    return F.to_timestamp_ntz(F.translate(_col(c), "T", " "), F.lit("yyyy-MM-dd HH:mm:ss"))


def convert_wall_time(
    c: Column | str, source_zone: str = "UTC", target_zone: str = LOCAL_ZONE
) -> Column:
    """Move a zone-less wall time from one zone to another.

    The target zone's rules at that instant apply (daylight saving
    included), and the result stays zone-less so that ``year`` and
    ``to_date`` do not depend on the session zone.
    """
    return F.convert_timezone(F.lit(source_zone), F.lit(target_zone), _col(c))


def local_wall_time(
    text: Column | str, source_zone: str = "UTC", target_zone: str = LOCAL_ZONE
) -> Column:
    """Parse wall-time text of ``source_zone`` and convert it to ``target_zone``."""
    return convert_wall_time(parse_timestamp_ntz(text), source_zone, target_zone)


def utc_instant(text: Column | str, source_zone: str = "UTC") -> Column:
    """Read zone-less wall-time text of ``source_zone`` as a TIMESTAMP instant.

    The wall time is moved to the session zone before the cast, so the
    instant does not depend on the session setting.
    """
    wall = parse_timestamp_ntz(text)
    return F.convert_timezone(F.lit(source_zone), F.current_timezone(), wall).cast(
        "timestamp"
    )


def epoch_to_instant(c: Column | str) -> Column:
    """Epoch seconds to a TIMESTAMP instant."""
    return F.timestamp_seconds(_col(c))


def format_iso8601(c: Column | str) -> Column:
    """ISO-8601 text with offset, e.g. ``2023-11-14T22:13:20+00:00``.

    Rendered in the session zone; the jobs run with a UTC session.
    """
    return F.date_format(_col(c), ISO_8601_OFFSET)


def parse_timestamp_with_offset(c: Column | str) -> Column:
    """Parse ISO-8601 text honouring its offset into a TIMESTAMP instant."""
    return F.to_timestamp(_col(c))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as DATE."""
    return F.trunc(_col(c), "month")

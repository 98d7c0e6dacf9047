"""Reading-time expressions: strict parsing, minute ticks and text formats.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.  Parsing is strict: a text parses only when it has exactly
the expected shape and names a real date; anything else gives null, never an
error (ANSI mode would otherwise fail the whole job on one bad message).
Reading times have no time zone, so they are ``timestamp_ntz`` values, which
the session's time zone never shifts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardwatch.schemas import STORED_TIME_PATTERN, WIRE_TIME_PATTERN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_parse(c: Column | str, pattern: str) -> Column:
    """Text ``c`` as a zone-less timestamp when it matches ``pattern``, else null."""
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def parse_wire_time(c: Column | str) -> Column:
    """Parse a device time ``yyyy-MM-ddTHH:mm:ss``; other shapes give null."""
    return strict_parse(c, WIRE_TIME_PATTERN)


def parse_stored_time(c: Column | str) -> Column:
    """Parse a stored time ``yyyy-MM-dd HH:mm:ss``; other shapes give null."""
    return strict_parse(c, STORED_TIME_PATTERN)


def format_stored_time(c: Column | str) -> Column:
    """Write a timestamp as stored text ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(_col(c).cast("string"), 1, 19)


def format_wire_time(c: Column | str) -> Column:
    """Write a timestamp as device text ``yyyy-MM-ddTHH:mm:ss``."""
    return F.translate(format_stored_time(c), " ", "T")


def minute_tick(c: Column | str) -> Column:
    """Floor a timestamp to its minute and write it as zone-less ISO text."""
    return F.concat(F.substring(format_wire_time(c), 1, 16), F.lit(":00"))


def hour_start(c: Column | str) -> Column:
    """Floor a timestamp to its hour, zone-less."""
    return F.concat(F.substring(_col(c).cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def file_tick(c: Column | str) -> Column:
    """Write a timestamp in a colon-free form usable as a file or folder name."""
    return F.translate(format_stored_time(c), " :", "T-")


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less timestamp."""
    c = _col(c)
    return F.unix_date(c.cast("date")).cast("long") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def wire_to_stored_text(c: Column | str) -> Column:
    """Rewrite a device time text in the stored format; null if it does not parse."""
    return format_stored_time(parse_wire_time(c))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double (negative if reversed)."""
    return (F.unix_micros(_col(later).cast("timestamp")) - F.unix_micros(_col(earlier).cast("timestamp"))) / 1e6

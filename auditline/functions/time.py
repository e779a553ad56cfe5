"""Load clock and lenient parsing of time text."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LOAD_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
LEGACY_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
# A complete date and time in the pattern's shape, fields possibly unpadded,
# at the very start of the text.
LEGACY_TIME_SHAPE = r"^[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+"
# Lenient legacy parsing, reading time text as wall-clock time in UTC.
LEGACY_PARSER_SETTINGS = {
    "spark.sql.legacy.timeParserPolicy": "LEGACY",
    "spark.sql.session.timeZone": "UTC",
}
MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class LoadClock:
    """One clock reading shared by every audit column of a load."""

    text: str
    epoch_ms: int
    year: str


def load_clock(load_time: dt.datetime | None = None, tz: dt.tzinfo = dt.timezone.utc) -> LoadClock:
    """Read the clock once (or take ``load_time``) and derive the audit values.

    A naive ``load_time`` is taken to be in ``tz``; the text and year are the
    wall-clock time in ``tz``.
    """
    if load_time is None:
        load_time = dt.datetime.now(tz)
    elif load_time.tzinfo is None:
        load_time = load_time.replace(tzinfo=tz)
    local = load_time.astimezone(tz)
    epoch_ms = int(load_time.timestamp() * 1000)
    return LoadClock(local.strftime(LOAD_TIME_FORMAT), epoch_ms, f"{local.year:04d}")


def parse_legacy_time(text: Column, pattern: str = LEGACY_TIME_PATTERN) -> Column:
    """Parse time text by Spark's legacy (lenient) rules.

    Unpadded fields and text after the seconds are accepted; impossible dates
    give null. The session must run with ``LEGACY_PARSER_SETTINGS`` in force
    while the result is computed (see ``auditline.session.session_conf``).
    Text that does not start with a full date and time, such as a leading
    space, gives null for the default pattern.
    """
    parsed = F.try_to_timestamp(text, F.lit(pattern))
    if pattern != LEGACY_TIME_PATTERN:
        return parsed
    return F.when(text.rlike(LEGACY_TIME_SHAPE), parsed)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))

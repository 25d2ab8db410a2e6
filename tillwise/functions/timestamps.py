"""Strict parsing of the sales and feed date texts.

Dates are parsed from their parts with ``try_make_timestamp_ntz`` rather than
with a pattern parser: the result is a wall-clock value that no session time
zone can shift, impossible dates (30 February, hour 24) give null, and any
text around the date (an ``h`` suffix, ``N/A``) fails the pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Sales time as month first, ``M/d/yyyy H:mm``; month, day and hour may be unpadded.
US_MINUTE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
#: Sales time as ISO text, ``yyyy-MM-dd HH:mm:ss``.
ISO_SECOND_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
#: Feed day as ISO date, ``yyyy-MM-dd``.
ISO_DAY_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})\z"
#: Feed day as ``M/d/yyyy``, unpadded allowed.
US_DAY_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
#: Feed day written with a midnight time, ``yyyy-MM-dd HH:mm:ss``.
ISO_DAY_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) \d{2}:\d{2}:\d{2}\z"


def _when_matches(text: Column, pattern: str, value: Column) -> Column:
    """``value`` where ``text`` has the pattern's shape; the value is only evaluated there."""
    return F.when(text.rlike(pattern), value)


def _int(col: Column) -> Column:
    return col.cast("int")


def _us_date_parts(text: Column) -> tuple[Column, Column, Column]:
    """Month, day and year of a text already known to start ``M/d/yyyy``."""
    date = F.substring_index(text, " ", 1)
    return (_int(F.substring_index(date, "/", 1)),
            _int(F.substring_index(F.substring_index(date, "/", 2), "/", -1)),
            _int(F.substring_index(date, "/", -1)))


def _iso_part(text: Column, pos: int, length: int) -> Column:
    return _int(F.substring(text, pos, length))


def parse_sales_timestamp(text: Column) -> Column:
    """``M/d/yyyy H:mm`` or ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, else null.

    The shape is checked with one pattern; the numbers are then cut out by
    position, which is several times cheaper than a capture group per field.
    """
    month, day, year = _us_date_parts(text)
    clock = F.substring_index(text, " ", -1)
    us = F.try_make_timestamp_ntz(year, month, day, _int(F.substring_index(clock, ":", 1)),
                                  _int(F.substring_index(clock, ":", -1)), F.lit(0))
    iso = F.try_make_timestamp_ntz(_iso_part(text, 1, 4), _iso_part(text, 6, 2),
                                   _iso_part(text, 9, 2), _iso_part(text, 12, 2),
                                   _iso_part(text, 15, 2), _iso_part(text, 18, 2))
    return F.coalesce(_when_matches(text, US_MINUTE_PATTERN, us),
                      _when_matches(text, ISO_SECOND_PATTERN, iso))


def _make_day(year: Column, month: Column, day: Column) -> Column:
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def parse_feed_day(text: Column) -> Column:
    """``yyyy-MM-dd``, ``M/d/yyyy`` or ``yyyy-MM-dd HH:mm:ss`` (time dropped) as a date."""
    iso = _make_day(_iso_part(text, 1, 4), _iso_part(text, 6, 2), _iso_part(text, 9, 2))
    month, day, year = _us_date_parts(text)
    return F.coalesce(_when_matches(text, ISO_DAY_PATTERN, iso),
                      _when_matches(text, US_DAY_PATTERN, _make_day(year, month, day)),
                      _when_matches(text, ISO_DAY_TIME_PATTERN, iso))


def weekday_name(ts: Column) -> Column:
    """English day name (Monday ... Sunday)."""
    return F.date_format(ts, "EEEE")


def weekday_index(ts: Column) -> Column:
    """0 for Monday up to 6 for Sunday."""
    return F.weekday(ts)

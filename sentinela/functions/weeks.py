"""Epidemiological week codes (``YYYYWW`` labels, never rebuilt from dates), and days in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_year(year_week: Column) -> Column:
    """The year of a YYYYWW code (201301 -> 2013)."""
    return F.floor(year_week / 100).cast("int")


def split_week(year_week: Column) -> Column:
    """The week of year of a YYYYWW code (201301 -> 1)."""
    return (year_week % 100).cast("int")


def make_year_week(year: Column, week: Column) -> Column:
    """YYYYWW code from year and week of year."""
    return (year * 100 + week).cast("int")


def year_week_label(year: Column, week: Column) -> Column:
    """Six-character label: the year's digits and the zero-padded week ('201307')."""
    return F.concat(year.cast("string"), F.lpad(week.cast("string"), 2, "0"))


def week_start(day: Column) -> Column:
    """The Sunday on or before ``day``."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def utc_date(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def midnight_utc(day: dt.date) -> Column:
    """The first moment of ``day`` in UTC, as a constant that filters can push to the scan."""
    return F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86400))

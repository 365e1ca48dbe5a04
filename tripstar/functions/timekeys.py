"""Wall-clock trip times as column expressions.

Trip times are local minutes with no zone. Everything here is built from
checked numeric parts and zone-free timestamps, never from a pattern
parser or `date_format`, so a session time zone with daylight-saving gaps
cannot shift a value (2019-03-10 02:30 stays 02:30), and a bad date such as
30 February yields NULL instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-padded MM/DD/YYYY HH:MM, matched against the whole text (\z, not $,
# so a trailing line end does not slip through).
PADDED_MINUTE = r"^\d\d/\d\d/\d{4} \d\d:\d\d\z"
# The same on a day that every month has, so that it is a real minute in any year.
COMMON_DAY_MINUTE = r"^(?:0[1-9]|1[0-2])/(?:0[1-9]|1\d|2[0-8])/\d{4} (?:[01]\d|2[0-3]):[0-5]\d\z"
# Month, day and hour with or without a leading zero.
LOOSE_MINUTE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
# Optional :SS after either form; seconds are validated then dropped.
LOOSE_MINUTE_SECONDS = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?\z"
ISO_MINUTE_SECONDS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})(?::(\d{2}))?\z"


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _minute_from_parts(text: Column, pattern: str, sep: str, order: tuple[int, int, int]) -> Column:
    """Validate the whole text with one regex, then split it into numeric parts.

    `order` gives the positions of (year, month, day) among the split parts;
    hour, minute and optional seconds follow. One split is far cheaper than a
    regex extraction per part.
    """
    parts = F.split(text, sep)
    y, m, d = (_int(F.element_at(parts, i + 1)) for i in order)
    hour, minute = _int(F.element_at(parts, 4)), _int(F.element_at(parts, 5))
    seconds = F.when(F.size(parts) > 5, _int(F.element_at(parts, 6))).otherwise(F.lit(0))
    ts = F.try_make_timestamp_ntz(y, m, d, hour, minute, F.lit(0))
    return F.when(text.rlike(pattern) & (seconds <= 59), ts)


def parse_padded_minute(text: Column) -> Column:
    """`MM/DD/YYYY HH:MM`, zero-padded, naming a real minute; else NULL."""
    return F.when(text.rlike(PADDED_MINUTE), padded_minute(text))


def names_padded_minute(text: Column) -> Column:
    """Whether `parse_padded_minute` gives a minute; only the last days of a month are parsed to find out."""
    return text.rlike(COMMON_DAY_MINUTE) | parse_padded_minute(text).isNotNull()


def padded_minute(text: Column) -> Column:
    """The minute that a text names of which `parse_padded_minute` is known not to be NULL."""
    iso = F.concat(text.substr(7, 4), F.lit("-"), text.substr(1, 2), F.lit("-"), text.substr(4, 2), text.substr(11, 6))
    return iso.try_cast("timestamp_ntz")


def parse_loose_minute(text: Column) -> Column:
    """`M/D/YYYY H:MM` with optional leading zeros; else NULL."""
    iso = F.regexp_replace(text, LOOSE_MINUTE, "$3-$1-$2 $4:$5")
    return F.when(text.rlike(LOOSE_MINUTE), iso.try_cast("timestamp_ntz"))


def parse_any_minute(text: Column) -> Column:
    """Any accepted trip-time form, brought to its wall-clock minute.

    Accepts `M/D/YYYY H:MM` (padded or not) and `YYYY-MM-DD HH:MM`, each
    optionally followed by `:SS`, whose seconds are checked (0-59) and
    dropped. Other text, surrounding spaces included, gives NULL.
    """
    us = _minute_from_parts(text, LOOSE_MINUTE_SECONDS, "[/ :]", (2, 0, 1))
    iso = _minute_from_parts(text, ISO_MINUTE_SECONDS, "[- :]", (0, 1, 2))
    return F.coalesce(us, iso)


def time_key(ts: Column) -> Column:
    """YYYYMMDDHHMI as a long, from the parts of a wall-clock timestamp."""
    return (
        F.year(ts).cast("long") * 100000000
        + F.month(ts).cast("long") * 1000000
        + F.dayofmonth(ts).cast("long") * 10000
        + F.hour(ts).cast("long") * 100
        + F.minute(ts).cast("long")
    )


def key_year(key: Column) -> Column:
    return (key / 100000000).cast("long").cast("int")


def key_month(key: Column) -> Column:
    return (F.pmod(key, F.lit(100000000)) / 1000000).cast("long").cast("int")


def key_day(key: Column) -> Column:
    return (F.pmod(key, F.lit(1000000)) / 10000).cast("long").cast("int")


def key_hour(key: Column) -> Column:
    return (F.pmod(key, F.lit(10000)) / 100).cast("long").cast("int")


def key_minute(key: Column) -> Column:
    return F.pmod(key, F.lit(100)).cast("int")


def key_timestamp(key: Column) -> Column:
    """The wall-clock minute a YYYYMMDDHHMI key names."""
    return F.try_make_timestamp_ntz(key_year(key), key_month(key), key_day(key),
                                    key_hour(key), key_minute(key), F.lit(0))


def key_date(key: Column) -> Column:
    """Calendar date of a YYYYMMDDHHMI key."""
    return F.make_date(key_year(key), key_month(key), key_day(key))


def hour_key_parts(hour_key: Column) -> dict[str, Column]:
    """Calendar attributes of a YYYYMMDDHH hour key.

    week is the ISO 8601 week kept beside the calendar year (2021-01-01 is
    year 2021, week 53); weekday runs from Sunday 1 to Saturday 7.
    """
    minute_key = hour_key * 100
    d = key_date(minute_key)
    return {
        "year": key_year(minute_key),
        "quarter": F.quarter(d),
        "month": key_month(minute_key),
        "day": key_day(minute_key),
        "week": F.weekofyear(d),
        "weekday": F.dayofweek(d),
        "hour": key_hour(minute_key),
    }


def format_minute(ts: Column) -> Column:
    """`MM/DD/YYYY HH:MM` text of a wall-clock minute, independent of the session zone."""
    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        two(F.month(ts)), F.lit("/"), two(F.dayofmonth(ts)), F.lit("/"),
        F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit(" "),
        two(F.hour(ts)), F.lit(":"), two(F.minute(ts)),
    )


def season_of_month(month: Column) -> Column:
    """Lower-case season: winter Dec-Feb, spring Mar-May, summer Jun-Aug, autumn Sep-Nov."""
    return (
        F.when(month.isin(12, 1, 2), "winter")
        .when(month.isin(3, 4, 5), "spring")
        .when(month.isin(6, 7, 8), "summer")
        .otherwise("autumn")
    )


def season_year(year: Column, month: Column) -> Column:
    """The start year, except that December belongs to the next year's winter."""
    return F.when(month == 12, year + 1).otherwise(year)


def season_index(season_yr: Column, season: Column) -> Column:
    """Consecutive number of a season: autumn of Y is followed by winter of Y+1."""
    order = (
        F.when(season == "winter", 0).when(season == "spring", 1)
        .when(season == "summer", 2).otherwise(3)
    )
    return season_yr * 4 + order

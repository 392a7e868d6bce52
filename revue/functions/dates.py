"""Review date parsing and zone-free timestamp arithmetic.

All functions work on ``TIMESTAMP_NTZ`` by calendar fields, so results do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revue.functions.binding import let
from revue.functions.text import trim_space

ISO_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)
US_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"

MICROS_PER_DAY = 86_400_000_000
EPOCH_DATE = "1970-01-01"


def _iso(c: Column, group: int) -> Column:
    return F.regexp_extract(c, ISO_PATTERN, group)


def _canonical_of(s: Column) -> Column:
    iso = s.rlike(ISO_PATTERN)
    us = s.rlike(US_PATTERN)
    iso_time = F.when(_iso(s, 4) != "", F.concat(_iso(s, 4), F.lit(":"), _iso(s, 5), F.lit(":"), _iso(s, 6), _iso(s, 7)))
    iso_text = F.concat(_iso(s, 1), F.lit("-"), _iso(s, 2), F.lit("-"), _iso(s, 3), F.lit(" "), F.coalesce(iso_time, F.lit("00:00:00")))
    us_text = F.concat(
        F.regexp_extract(s, US_PATTERN, 3), F.lit("-"),
        F.regexp_extract(s, US_PATTERN, 1), F.lit("-"),
        F.regexp_extract(s, US_PATTERN, 2), F.lit(" 00:00:00"),
    )
    return F.when(iso, iso_text).when(us, us_text)


def _canonical(raw: Column) -> Column:
    return let(trim_space(raw), _canonical_of)


def parse_timestamp(raw: Column) -> Column:
    """Parse review date text into a wall-clock ``TIMESTAMP_NTZ``; bad text gives NULL.

    Accepted: ``YYYY-MM-DD``, optionally followed by ``T`` or a space,
    ``HH:MM:SS``, up to six fraction digits and a zone ``Z`` / ``+HH:MM``,
    and ``MM/DD/YYYY``. The zone is dropped, not applied. Year 0 and
    impossible calendar dates give NULL.
    """
    return let(_canonical(raw), lambda canon: F.when(F.substring(canon, 1, 4) != "0000", canon).try_cast("timestamp_ntz"))


def zone_offset_minutes(raw: Column) -> Column:
    """Written zone offset in minutes east of UTC; NULL when the text carries no zone."""
    def offset(zone: Column) -> Column:
        hours = F.substring(zone, 2, 2).try_cast("int")
        minutes = F.substring(zone, 5, 2).try_cast("int")
        sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        return F.when(zone == "Z", F.lit(0)).when(zone != "", sign * (hours * 60 + minutes))

    zone = let(trim_space(raw), lambda s: F.when(s.rlike(ISO_PATTERN), _iso(s, 8)))
    return let(zone, offset)


def ntz_to_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp, exact."""
    return let(ts, _micros_of)


def _micros_of(ts: Column) -> Column:
    days = F.datediff(ts.cast("date"), F.lit(EPOCH_DATE).cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        days * F.lit(MICROS_PER_DAY)
        + F.hour(ts).cast("bigint") * 3_600_000_000
        + F.minute(ts).cast("bigint") * 60_000_000
        + (seconds * 1_000_000).cast("bigint")
    )


def micros_to_ntz(micros: Column) -> Column:
    """Inverse of :func:`ntz_to_micros`."""
    secs = (micros.cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit(EPOCH_DATE).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def time_of_day(ts: Column) -> Column:
    """``HH:MM:SS`` on a 24-hour clock, then ``.ffffff`` only when the microseconds are not zero."""
    return let(ts, _time_of)


def _time_of(ts: Column) -> Column:
    seconds = F.date_part(F.lit("SECOND"), ts)
    whole = F.floor(seconds).cast("int")
    micros = ((seconds - whole) * 1_000_000).cast("int")
    base = F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), whole)
    return F.when(
        ts.isNotNull(),
        F.concat(base, F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))),
    )

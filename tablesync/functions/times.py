"""Date-time column jobs: parse, place in a zone, convert, label, truncate and reformat.

Every function returns a native Spark ``Column`` (no Python UDF), so whole-stage code generation
covers it. Wall times are ``timestamp_ntz`` and never depend on the session time zone: parsing
writes the fields as one ISO text, which a ``try_cast`` reads, and zone changes go through
``convert_timezone`` with explicit zones.

Patterns use Spark's letters with these meanings:

``yyyy`` four-digit year, ``yy`` two-digit year read as 20yy, ``MM`` month, ``MMM`` upper-case
English month abbreviation (``JAN`` ... ``DEC``), ``dd`` day, ``HH`` hour 00-23, ``hh`` hour 01-12
(needs ``a``), ``a`` ``AM`` or ``PM``, ``mm`` minute, ``ss`` second, ``SSS`` / ``SSSSSS``
fraction digits, ``XXX`` a numeric offset ``+hh:mm``. Any other character is literal. A text
matches only when the whole of it has the pattern's shape and every field is a valid calendar value.
"""

from __future__ import annotations

import os
import re
import struct
import zoneinfo
from datetime import datetime, timedelta, timezone
from functools import lru_cache
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# English month abbreviations, in calendar order, as written in upper case by legacy systems.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

# Legacy fixed-offset zone codes: hours from UTC, the same all year (no daylight saving).
FIXED_ZONE_OFFSETS = {"AST": -4, "EST": -5, "MST": -7, "PST": -8}

# Token, regex of its text, the length of that text, and what it says.
_TOKENS = [
    ("yyyy", r"\d{4}", 4, "year"),
    ("yy", r"\d{2}", 2, "year2"),
    ("MMM", "(?:" + "|".join(MONTH_ABBREVIATIONS) + ")", 3, "mon"),
    ("MM", r"\d{2}", 2, "month"),
    ("dd", r"\d{2}", 2, "day"),
    ("HH", r"\d{2}", 2, "hour"),
    ("hh", r"(?:0[1-9]|1[0-2])", 2, "hour12"),
    ("mm", r"\d{2}", 2, "minute"),
    ("ss", r"\d{2}", 2, "second"),
    ("SSSSSS", r"\d{6}", 6, "fraction"),
    ("SSS", r"\d{3}", 3, "fraction"),
    ("XXX", r"[+-]\d{2}:\d{2}", 6, "offset"),
    ("a", r"(?:AM|PM)", 2, "ampm"),
]


@lru_cache(maxsize=None)
def _compile(pattern: str) -> tuple[str, dict[str, tuple[int, int]]]:
    """Turn a pattern into an anchored Java regex and the place and length of each field."""
    rx, fields, i, at = "^", {}, 0, 1
    while i < len(pattern):
        for token, part, length, role in _TOKENS:
            if pattern.startswith(token, i):
                rx += part
                fields[role] = at, length
                i += len(token)
                at += length
                break
        else:
            rx += re.escape(pattern[i])
            i += 1
            at += 1
    return rx + r"\z", fields


def _parts(text: Column, pattern: str) -> tuple[Column, dict[str, Column]]:
    """Whether the text fits, and its fields: their places are fixed, so one regex checks the text and none cuts it up."""
    rx, fields = _compile(pattern)
    return text.rlike(rx), {role: F.substring(text, *place) for role, place in fields.items()}


def _as_int(c: Column) -> Column:
    return c.try_cast("int")


def _wall_time(matched: Column, g: dict[str, Column]) -> Column:
    """The fields written as ``yyyy-M-d H:m:s.S``, which a cast reads and checks against the calendar."""
    year = g.get("year", F.concat(F.lit("20"), g["year2"]) if "year2" in g else F.lit("1970"))
    month = g.get("month", F.lit("01"))
    if "mon" in g:
        month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), g["mon"]).cast("string")
    hour = g.get("hour", F.lit("00"))
    if "hour12" in g:
        hour = (_as_int(g["hour12"]) % 12 + F.when(g.get("ampm", F.lit("AM")) == "PM", 12).otherwise(0)).cast("string")
    zero = F.lit("00")
    written = F.concat(year, F.lit("-"), month, F.lit("-"), g.get("day", F.lit("01")), F.lit(" "),
                       hour, F.lit(":"), g.get("minute", zero), F.lit(":"), g.get("second", zero), F.lit("."), g.get("fraction", zero))
    return F.when(matched, written.try_cast("timestamp_ntz"))


def parse_wall_time(text: Column, pattern: str) -> Column:
    """Text to ``timestamp_ntz`` by one pattern; NULL when the text does not fit it exactly."""
    matched, g = _parts(text, pattern)
    return _wall_time(matched, g)


def parse_first(text: Column, patterns: list[str]) -> Column:
    """Text to ``timestamp_ntz`` by the first of several patterns that fits the whole text."""
    return F.coalesce(*[parse_wall_time(text, p) for p in patterns])


def offset_text_minutes(offset: Column) -> Column:
    """``+hh:mm`` / ``-hh:mm`` to signed minutes."""
    sign = F.when(F.substring(offset, 1, 1) == "-", -1).otherwise(1)
    return sign * (_as_int(F.substring(offset, 2, 2)) * 60 + _as_int(F.substring(offset, 5, 2)))


def parse_zoned(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss.SSS XXX") -> Column:
    """Text with a numeric offset to ``struct<utc: timestamp_ntz, zone: string>``.

    ``utc`` is the wall time minus the offset; ``zone`` is the offset as written. Spark keeps no
    zone per value, so the struct carries it; compare and sort such values on ``utc`` only.
    """
    matched, g = _parts(text, pattern)
    wall = _wall_time(matched, g)
    zone = g["offset"]
    minutes = offset_text_minutes(zone)
    ok = wall.isNotNull() & (F.abs(minutes) <= 18 * 60) & (_as_int(F.substring(zone, 5, 2)) < 60)
    utc = F.timestamp_add("MINUTE", -minutes, wall)
    return F.when(ok, F.struct(utc.alias("utc"), zone.alias("zone")))


def zoned_wall(zoned: Column) -> Column:
    """The wall time as written: ``utc`` plus the carried offset."""
    return F.timestamp_add("MINUTE", offset_text_minutes(zoned["zone"]), zoned["utc"])


@lru_cache(maxsize=None)
def _region_names() -> tuple[str, ...]:
    """Zone regions that Spark's JVM knows."""
    return tuple(sorted(SparkSession.active()._jvm.java.time.ZoneId.getAvailableZoneIds()))


def zone_id(zone: Column) -> Column:
    """A zone name Spark can use: legacy fixed codes become their fixed offsets, unknown names NULL."""
    expr = F.when(zone.isin(*_region_names()) | zone.rlike(r"^[+-](0[0-9]|1[0-7]):[0-5][0-9]\z"), zone)
    for code, hours in FIXED_ZONE_OFFSETS.items():
        expr = F.when(zone == code, F.lit(f"{'-' if hours < 0 else '+'}{abs(hours):02d}:00")).otherwise(expr)
    return expr


def wall_to_utc(local: Column, zone: Column) -> Column:
    """Read ``local`` as a wall time in ``zone`` (region with daylight saving, or a fixed code)."""
    return F.when(local.isNotNull() & zone.isNotNull(),
                  F.convert_timezone(zone_id(zone), F.lit("UTC"), local))


def utc_to_wall(utc: Column, zone: Column) -> Column:
    """Show a UTC instant as a wall time in ``zone``."""
    return F.when(utc.isNotNull() & zone.isNotNull(),
                  F.convert_timezone(F.lit("UTC"), zone_id(zone), utc))


def convert_zone(local: Column, from_zone: Column, to_zone: Column) -> Column:
    """A wall time in one zone shown in another, daylight saving included."""
    return utc_to_wall(wall_to_utc(local, from_zone), to_zone)


def shift_fixed_zone(local: Column, from_code: Column, to_code: str = "PST") -> Column:
    """Shift between legacy fixed-offset codes: ``local - offset(from) + offset(to)``, all year."""
    hours = F.create_map(*[x for code, h in FIXED_ZONE_OFFSETS.items() for x in (F.lit(code), F.lit(h))])
    delta = F.lit(FIXED_ZONE_OFFSETS[to_code]) - hours[from_code]
    return F.timestamp_add("HOUR", delta, local)


def offset_minutes(local: Column, zone: Column) -> Column:
    """Minutes east of UTC in force in ``zone`` at wall time ``local``."""
    return F.timestamp_diff("MINUTE", wall_to_utc(local, zone), local)


def format_offset(minutes: Column) -> Column:
    """Signed minutes to ``+hh:mm`` / ``-hh:mm``."""
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    m = F.abs(minutes)
    return F.concat(sign, F.lpad((m / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
                    F.lpad((m % 60).cast("string"), 2, "0"))


def wall_text(local: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as the clock showed it, whatever the session's zone."""
    return F.substring(local.cast("timestamp_ntz").cast("string"), 1, 19)


def format_with_region(local: Column, zone: Column) -> Column:
    """Wall time, a space and the zone region in upper case (``... AMERICA/NEW_YORK``)."""
    return F.when(local.isNotNull() & zone.isNotNull(),
                  F.concat(wall_text(local), F.lit(" "), F.upper(zone)))


def format_with_offset(local: Column, zone: Column) -> Column:
    """Wall time, a space and the UTC offset in force (``... -04:00``)."""
    return F.when(local.isNotNull() & zone.isNotNull(),
                  F.concat(wall_text(local), F.lit(" "), format_offset(offset_minutes(local, zone))))


def floor_day(ts: Column) -> Column:
    """Midnight of the same day, as a wall time."""
    return ts.cast("date").cast("timestamp_ntz")


def floor_year(ts: Column) -> Column:
    """January 1, 00:00 of the same year, as a wall time."""
    return F.trunc(ts.cast("date"), "YEAR").cast("timestamp_ntz")


def whole_seconds(ts: Column) -> Column:
    """Drop the fraction of a second, as a cast to a date type that keeps the time of day does."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.minute(ts), F.second(ts).cast("decimal(8,6)"))


def reformat_compact_stamp(text: Column) -> Column:
    """20-digit ``yyyyMMddHHmmss`` + 6 fraction digits to ``yyyyMMdd-HH:mm:ss.SSS``, truncated.

    The fraction is cut, not rounded, to milliseconds. Text that is not exactly 20 digits or not
    a valid date-time gives NULL.
    """
    valid = parse_wall_time(text, "yyyyMMddHHmmssSSSSSS").isNotNull()
    return F.when(valid, F.concat(F.substring(text, 1, 8), F.lit("-"), F.substring(text, 9, 2), F.lit(":"),
                                  F.substring(text, 11, 2), F.lit(":"), F.substring(text, 13, 2), F.lit("."),
                                  F.substring(text, 15, 3)))


def _zone_file(name: str) -> bytes:
    for folder in zoneinfo.TZPATH:
        if os.path.isfile(path := os.path.join(folder, name)):
            with open(path, "rb") as source:
                return source.read()
    return resources.files("tzdata").joinpath("zoneinfo", name).read_bytes()


def zone_names(name: str) -> list[tuple[int, datetime, str]]:
    """``(offset in seconds, since, abbreviation)``: which name each offset of a zone had from when on.

    Read from the tz database's file of the zone (RFC 8536), whose second part lists all changes with 64-bit times.
    Rules that go on after the last change are asked for a winter and a summer.
    """
    data, sizes = _zone_file(name), struct.Struct(">20x6l")
    ut, std, leap, times, types, chars = sizes.unpack_from(data)
    start = 44 + times * 5 + types * 6 + chars + leap * 8 + std + ut
    *_, times, types, chars = sizes.unpack_from(data, start)
    start += 44
    changes = struct.unpack_from(f">{times}q", data, start)
    kinds = struct.unpack_from(f">{times}B", data, start + times * 8)
    start += times * 9
    texts = data[start + types * 6:start + types * 6 + chars]
    offsets = [struct.unpack_from(">lBB", data, start + i * 6) for i in range(types)]
    named = [(offset, texts[at:texts.index(b"\0", at)].decode()) for offset, _, at in offsets]

    epoch = datetime(1970, 1, 1)
    states = [(datetime.min, *named[0])] + [(epoch + timedelta(seconds=max(t, -5 * 10 ** 10)), *named[k]) for t, k in zip(changes, kinds)]
    for month in (1, 7):
        later = datetime(2050, month, 1, tzinfo=timezone.utc).astimezone(zoneinfo.ZoneInfo(name))
        states.append((states[-1][0], int(later.utcoffset().total_seconds()), later.tzname()))
    found, latest = [], {}
    for since, offset, text in states:
        if latest.get(offset) != text:
            found.append((offset, since if offset in latest else datetime.min, text))
            latest[offset] = text
    return found


@lru_cache(maxsize=None)
def _all_zone_names() -> list[tuple[str, int, list]]:
    rows = []
    for zone in sorted(zoneinfo.available_timezones() - set(FIXED_ZONE_OFFSETS)):
        by_offset: dict[int, list] = {}
        for offset, since, text in zone_names(zone):
            by_offset.setdefault(offset, []).append((since.isoformat(" "), text))
        rows += [(zone, offset, names) for offset, names in by_offset.items()]
    return rows


def label_zone_abbreviation(df: DataFrame, utc_col: str, zone_col: str, out: str = "abbreviation") -> DataFrame:
    """Add the zone abbreviation in force at each instant (GMT or BST, EST or EDT, ...), also in earlier years.

    Spark's zone rules give the offset. The name of that offset comes from a lookup of a few thousand rows, bounded by the
    tz database and so safe to broadcast, which says since when an offset has had a name (+4 hours in Moscow were MSD in
    the summer of 2010 and MSK from 2011 on). Fixed codes (EST, PST, ...) are their own abbreviation all year.
    """
    names = F.broadcast(df.sparkSession.createDataFrame(_all_zone_names(), "_zone string, _offset long, _names array<struct<since:string,name:string>>"))
    utc, zone = F.col(utc_col), F.col(zone_col)
    rows = df.withColumn("_seconds", F.timestamp_diff("SECOND", utc, utc_to_wall(utc, zone)))
    rows = rows.join(names, (rows[zone_col] == names["_zone"]) & (rows["_seconds"] == names["_offset"]), "left")
    begun = F.filter("_names", lambda n: n["since"] <= utc.cast("string"))
    label = F.when(utc.isNotNull() & zone.isin(*FIXED_ZONE_OFFSETS), zone).otherwise(F.try_element_at(begun, F.lit(-1))["name"])
    return rows.withColumn(out, label).drop("_seconds", "_zone", "_offset", "_names")


def stamp_time(as_of: str, zone: str) -> tuple[Column, Column, Column]:
    """(UTC instant, wall time in ``zone``, zone) for a load stamp fixed by ``as_of``."""
    utc = F.lit(as_of).cast("timestamp_ntz")
    return utc, F.convert_timezone(F.lit("UTC"), zone_id(F.lit(zone)), utc), F.lit(zone)

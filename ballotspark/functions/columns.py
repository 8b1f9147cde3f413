"""Column expressions used across operators.

Time handling works on ``TIMESTAMP_NTZ`` values that hold UTC wall-clock time
and never depends on the session time zone.  Random draws are hashes of a seed,
a tag naming the decision, and the row's key, so they repeat exactly at any
partitioning and after a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND

# A lower-case UUID: 36 characters of hexadecimal in 8-4-4-4-12 groups, and no line feed after them.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}(?![\s\S])"


def epoch_start() -> Column:
    """1970-01-01 00:00:00 as a ``TIMESTAMP_NTZ`` literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_diff("MICROSECOND", epoch_start(), _col(ts))


def epoch_seconds(ts) -> Column:
    """Whole seconds since the epoch, floored (also before 1970)."""
    micros = epoch_micros(ts)
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_SECOND))) / _MICROS_PER_SECOND).cast("long")


def truncate_to_hour(ts) -> Column:
    """Start of the hour of a ``TIMESTAMP_NTZ``, without a time-zone round trip."""
    c = _col(ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(epoch_micros(c), F.lit(_MICROS_PER_HOUR)), c)


def truncate_to_millisecond(ts) -> Column:
    c = _col(ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(epoch_micros(c), F.lit(1000)), c)


def seconds_of_day(ts) -> Column:
    """Whole seconds since midnight of the value's own date."""
    c = _col(ts)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def is_off_hours(ts) -> Column:
    """Time of day in the suspicious night window [02:00:00, 05:00:00)."""
    s = seconds_of_day(ts)
    return (s >= 2 * 3600) & (s < 5 * 3600)


def code_points(c) -> Column:
    """Length in Unicode code points (Spark's ``char_length``)."""
    return F.char_length(_col(c))


def is_uuid(c) -> Column:
    return _col(c).rlike(UUID_PATTERN)


def _hash(seed: int, tag: str, keys) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *[_col(k) for k in keys])


def uniform(seed: int, tag: str, *keys) -> Column:
    """A uniform double in [0, 1) determined by (seed, tag, keys).

    The top 53 bits of a 64-bit xxHash become the mantissa, so every value is
    an exact multiple of 2^-53.
    """
    return F.shiftrightunsigned(_hash(seed, tag, keys), 11) / float(2 ** 53)


def uniform_int(seed: int, tag: str, n, *keys) -> Column:
    """A uniform integer in [0, n) determined by (seed, tag, keys)."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.floor(uniform(seed, tag, *keys) * n_col).cast("long")


def seeded_uuid(seed: int, tag: str, *keys) -> Column:
    """A version-4 UUID string derived from two independent 64-bit hashes.

    The hash passes over NULLs, so each key goes with a mark that tells whether it is one.
    """
    keys = [part for k in keys for part in (_col(k), _col(k).isNull())]
    hi = F.lpad(F.hex(_hash(seed, tag + "/hi", keys)), 16, "0")
    lo = F.lpad(F.hex(_hash(seed, tag + "/lo", keys)), 16, "0")
    hex32 = F.lower(F.concat(hi, lo))
    # Variant nibble: one of 8, 9, a, b chosen by two bits of the hash.
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(hex32, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.concat(F.lit("4"), F.substring(hex32, 14, 3)),
        F.concat(variant, F.substring(hex32, 18, 3)),
        F.substring(hex32, 21, 12),
    )

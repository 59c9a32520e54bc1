"""Built-in column expressions used across the library."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integer column types by SQL name, narrowest first, with their value ranges.
INTEGER_RANGES: dict[str, tuple[int, int]] = {
    "tinyint": (-128, 127),
    "smallint": (-32768, 32767),
    "int": (-2147483648, 2147483647),
    "bigint": (-9223372036854775808, 9223372036854775807),
}

INTEGER_TYPES: dict[str, T.DataType] = {
    "tinyint": T.ByteType(),
    "smallint": T.ShortType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
}

_ALIASES = {
    "byte": "tinyint",
    "short": "smallint",
    "integer": "int",
    "long": "bigint",
}


def integer_type_name(t: str | T.DataType) -> str:
    """Canonical SQL name of an integer type; raises for anything else."""
    if isinstance(t, T.DataType):
        for name, dt in INTEGER_TYPES.items():
            if dt == t:
                return name
        raise TypeError(f"{t.simpleString()} is not an integer type")
    name = _ALIASES.get(t.strip().lower(), t.strip().lower())
    if name not in INTEGER_RANGES:
        raise TypeError(f"{t} is not an integer type")
    return name


def type_width(t: str | T.DataType) -> int:
    """Position of an integer type in the order tinyint < smallint < int < bigint."""
    return list(INTEGER_RANGES).index(integer_type_name(t))


def out_of_range(col: Column, type_name: str) -> Column:
    """True for a non-null value outside the range of ``type_name``; null stays false."""
    lo, hi = INTEGER_RANGES[integer_type_name(type_name)]
    return F.coalesce((col < F.lit(lo)) | (col > F.lit(hi)), F.lit(False))


def modulus_partition(col: Column, n: int = 256) -> Column:
    """Non-negative ``col mod n`` as int: -1 gives n-1, n gives 0."""
    return F.pmod(col, F.lit(n)).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as double; null when either side is null.

    Uses microsecond differences so wall-clock (timestamp_ntz) values are
    compared as written, independent of the session time zone.
    """
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6)


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours as double; null when either side is null."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3.6e9)


def is_blank_after_trim(col: Column) -> Column:
    """True when the value is empty once spaces are trimmed from both ends."""
    return F.length(F.trim(col)) == 0

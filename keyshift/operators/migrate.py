"""Changing the width of integer id columns, and the column rules around it.

Widening is a cast.  Narrowing is a cast guarded by a range check that fails
the job on the first value that does not fit, so a value is never wrapped or
nulled whatever the session's ANSI setting.  The audit reports the same
check as counts, one table scan per table for all its audited columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift.functions.columns import (
    INTEGER_RANGES,
    integer_type_name,
    out_of_range,
    type_width,
)


class NarrowingError(ValueError):
    """A requested type change goes the wrong way (narrows on widen or widens on narrow)."""


def _field_types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def _check_columns(df: DataFrame, changes: Mapping[str, str]) -> dict[str, T.DataType]:
    types = _field_types(df)
    missing = [c for c in changes if c not in types]
    if missing:
        raise KeyError(f"columns not in the table: {missing}")
    return types


def widen_columns(df: DataFrame, changes: Mapping[str, str]) -> DataFrame:
    """Cast integer columns to a wider (or equal) integer type.

    Values, nulls, rows and column order are unchanged.  A target narrower
    than the column's current type raises :class:`NarrowingError` before any
    work is done.
    """
    types = _check_columns(df, changes)
    for col, target in changes.items():
        if type_width(target) < type_width(types[col]):
            raise NarrowingError(
                f"{col}: {integer_type_name(types[col])} -> {integer_type_name(target)} narrows; "
                "use narrow_columns"
            )
    return df.withColumns({c: F.col(c).cast(integer_type_name(t)) for c, t in changes.items()})


def checked_narrow(col: Column, name: str, target: str) -> Column:
    """``col`` cast to ``target``, raising on a non-null value that does not fit.

    The range test runs before the cast, so the cast itself never overflows
    and the result does not depend on the session's overflow setting.
    """
    target = integer_type_name(target)
    lo, hi = INTEGER_RANGES[target]
    message = F.concat(
        F.lit(f"value out of {target} range [{lo}, {hi}] in column {name}: "),
        col.cast("string"),
    )
    return F.when(out_of_range(col, target), F.raise_error(message)).otherwise(col).cast(target)


def narrow_columns(df: DataFrame, changes: Mapping[str, str]) -> DataFrame:
    """Cast integer columns to a narrower (or equal) integer type.

    Evaluating the result fails on the first non-null value outside the
    target range; nothing is wrapped or nulled.  A target wider than the
    current type raises :class:`NarrowingError` (use :func:`widen_columns`).
    """
    types = _check_columns(df, changes)
    for col, target in changes.items():
        if type_width(target) > type_width(types[col]):
            raise NarrowingError(
                f"{col}: {integer_type_name(types[col])} -> {integer_type_name(target)} widens; "
                "use widen_columns"
            )
    return df.withColumns({c: checked_narrow(F.col(c), c, t) for c, t in changes.items()})


def range_audit(df: DataFrame, columns: Iterable[str], target: str = "smallint",
                table_name: str | None = None) -> DataFrame:
    """Per column: n_rows, n_null, min_value, max_value, n_out_of_range against ``target``.

    All columns of one table are audited in a single aggregation pass (one
    scan, partial aggregation on every task), then unpivoted to one row per
    column.  Bounds are over non-null values and are null for an empty or
    all-null column; counts are zero on an empty table.
    """
    columns = list(columns)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"n_null_{i}"),
            F.min(col).cast("bigint").alias(f"min_{i}"),
            F.max(col).cast("bigint").alias(f"max_{i}"),
            F.count_if(out_of_range(col, target)).alias(f"oor_{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n_null_{i}").cast("bigint").alias("n_null"),
            F.col(f"min_{i}").alias("min_value"),
            F.col(f"max_{i}").alias("max_value"),
            F.col(f"oor_{i}").cast("bigint").alias("n_out_of_range"),
        )
        for i, c in enumerate(columns)
    ])
    out = one.select(F.col("n_rows").cast("bigint").alias("n_rows"), F.inline(rows))
    return out.select(
        F.lit(table_name).cast("string").alias("table_name"),
        "column_name", "n_rows", "n_null", "min_value", "max_value", "n_out_of_range",
    )


def narrowing_audit(tables: Mapping[str, tuple[DataFrame, Iterable[str]]],
                    target: str = "smallint") -> DataFrame:
    """:func:`range_audit` over several tables: ``{table_name: (df, columns)}``."""
    parts = [range_audit(df, cols, target, name) for name, (df, cols) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class NullInRequiredColumn(ValueError):
    """Raised by name when a required column holds a null."""


def enforce_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Pass rows through unchanged; evaluating a null in a required column fails.

    The check is part of the projection, so a write of the result fails on
    the first null, naming the column, and its files are never committed.
    Checks fire only where the column is evaluated: write or fully collect
    the result (a bare ``count()`` may prune the column).
    """
    columns = list(columns)
    _check_columns(df, {c: "bigint" for c in columns})
    return df.withColumns({
        c: F.when(F.col(c).isNull(),
                  F.raise_error(F.lit(f"null in required column {c}"))).otherwise(F.col(c))
        for c in columns
    })


def apply_defaults(df: DataFrame, columns: list[tuple[str, str]],
                   defaults: Mapping[str, object]) -> DataFrame:
    """Add the columns that incoming rows omit, filled with their defaults.

    ``columns`` is the target table's ``(name, type)`` list in order.  A
    column the input lacks gets its default (or null without one) cast to
    its type; a column the input has is kept as is, nulls included, so this
    is not a null fill.  Output columns follow the table order, and input
    columns the table does not know come last in their own order.
    """
    have = set(df.columns)
    known = [name for name, _ in columns]
    added = {
        name: F.lit(defaults.get(name)).cast(typ)
        for name, typ in columns if name not in have
    }
    out = df.withColumns(added) if added else df
    extra = [c for c in df.columns if c not in known]
    return out.select(*known, *extra)

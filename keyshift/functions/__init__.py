"""Column expressions shared by the operators: integer ranges, partition
numbers, durations and text normal forms.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from keyshift.functions.columns import (
    INTEGER_RANGES,
    INTEGER_TYPES,
    hours_between,
    integer_type_name,
    is_blank_after_trim,
    modulus_partition,
    out_of_range,
    seconds_between,
    type_width,
)

__all__ = [
    "INTEGER_RANGES",
    "INTEGER_TYPES",
    "hours_between",
    "integer_type_name",
    "is_blank_after_trim",
    "modulus_partition",
    "out_of_range",
    "seconds_between",
    "type_width",
]

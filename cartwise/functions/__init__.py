"""Column expressions shared by the operators. All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from cartwise.functions.numeric import ratio, round_half_even, to_double
from cartwise.functions.segments import DEFAULT_SEGMENT_RULES, OTHERS, segment_of

__all__ = [
    "DEFAULT_SEGMENT_RULES",
    "OTHERS",
    "ratio",
    "round_half_even",
    "segment_of",
    "to_double",
]

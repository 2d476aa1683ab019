"""Column expressions used across the jobs; all run inside whole-stage code generation."""

from spark_insights.functions.core import (
    DAY_PART_EDGES,
    day_part,
    recode_category,
    round_half_even,
    seconds_between,
    uniform_hash,
    weekday_name,
)

__all__ = [
    "DAY_PART_EDGES",
    "day_part",
    "recode_category",
    "round_half_even",
    "seconds_between",
    "uniform_hash",
    "weekday_name",
]

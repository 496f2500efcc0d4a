"""Rounding a need in units to whole boxes, and integer arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(num: Column, den: Column) -> Column:
    """Integer division truncated toward zero (SQL ``div``), as bigint."""
    return F.call_function("div", num.cast("long"), den.cast("long"))


def truncated_mean(total: Column, days: Column) -> Column:
    """``total div days`` as int, NULL when there are no days."""
    return F.when(days > 0, int_div(total, days)).cast("int")


def ceil_div(num: Column, den: Column) -> Column:
    """Ceiling of num / den for num >= 0 and den > 0, without overflow."""
    return int_div(num, den) + F.when(num.cast("long") % den.cast("long") > 0, 1).otherwise(0)


def boxes_for_need(need: Column, capacity: Column, zero_need_is_surplus: bool = False) -> Column:
    """Whole boxes that cover ``need`` units in boxes of ``capacity`` units.

    NULL need gives NULL; a non-null need with a capacity <= 0 fails the job;
    a negative need (a surplus) gives 0; an unknown capacity gives NULL;
    otherwise the smallest whole number of boxes holding the need.  With
    ``zero_need_is_surplus`` a zero need also gives 0 before the capacity is
    looked at.
    """
    need_l = need.cast("long")
    cap_l = capacity.cast("long")
    surplus = need_l <= 0 if zero_need_is_surplus else need_l < 0
    failure = F.raise_error(F.concat(F.lit("box capacity must be positive, got "), cap_l.cast("string")))
    return (
        F.when(need_l.isNull(), F.lit(None))
        .when(cap_l <= 0, failure)
        .when(surplus, F.lit(0))
        .when(cap_l.isNull(), F.lit(None))
        .otherwise(ceil_div(need_l, cap_l))
        .cast("int")
    )

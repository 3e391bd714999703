"""Aggregates that are missing when any input is missing.

Spark's aggregates skip nulls; the study's summaries do not.  These wrappers return null for a
group that holds a null input, which decides which cells reach imputation later.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortspark.functions.recode import col


def no_nulls(*inputs: str | Column) -> Column:
    cond = None
    for x in inputs:
        term = F.count_if(col(x).isNull()) == 0
        cond = term if cond is None else cond & term
    return cond


def strict_avg(x: str | Column) -> Column:
    return F.when(no_nulls(x), F.avg(col(x)))


def strict_sum(x: str | Column) -> Column:
    return F.when(no_nulls(x), F.sum(col(x)))


def strict_max(x: str | Column) -> Column:
    return F.when(no_nulls(x), F.max(col(x)))


def strict_min(x: str | Column) -> Column:
    return F.when(no_nulls(x), F.min(col(x)))


def distinct_with_null(x: str | Column) -> Column:
    """Distinct values, a null counting as one more value."""
    return F.count_distinct(col(x)) + F.max(col(x).isNull().cast("int"))

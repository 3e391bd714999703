"""Recodes of raw visit columns into study flags.

Each flag keeps a missing input missing, so the strict aggregates downstream see it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Visit billing codes of new-patient office visits.
NEW_PATIENT_CODES = ["99201", "99202", "99203", "99204", "99205"]
# Visit billing codes of established-patient and annual wellness visits.
ESTABLISHED_PATIENT_CODES = ["99211", "99212", "99213", "99214", "99215", "G0402", "G0438", "G0439"]
# Exact spellings of a female patient gender; anything else non-null counts as not female.
FEMALE_SPELLINGS = ["F", "female", "Female", "FEMALE"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def level_flag(c: str | Column, level: str = "F") -> Column:
    """1 when the value equals ``level`` exactly, 0 otherwise, null when missing."""
    return (col(c) == F.lit(level)).cast("int")


def in_set_flag(c: str | Column, values: list[str]) -> Column:
    """1 when the value is exactly one of ``values``, 0 otherwise, null when missing."""
    return col(c).isin(values).cast("int")


def female_patient(c: str | Column = "gender") -> Column:
    return in_set_flag(c, FEMALE_SPELLINGS)


def new_patient_visit(c: str | Column = "encountertypecode") -> Column:
    return in_set_flag(c, NEW_PATIENT_CODES)


def established_patient_visit(c: str | Column = "encountertypecode") -> Column:
    return in_set_flag(c, ESTABLISHED_PATIENT_CODES)


def medicaid_share_term(medicaid: str | Column = "insmcaid", medicare: str | Column = "insmcare") -> Column:
    """1 when Medicaid is exactly 1; the Medicare flag adds nothing but passes on its missingness."""
    m, c = col(medicaid), col(medicare)
    return F.when(m.isNotNull() & c.isNotNull(), (m == 1).cast("int"))


def clean_code(c: str | Column) -> Column:
    """Upper-case a diagnosis code and strip every white-space character and dot."""
    return F.regexp_replace(F.upper(col(c)), r"[\s.]", "")


def normalized_gender(c: str | Column = "gender") -> Column:
    """Trim and lower-case: f/female is F, m/male is M, other non-null is U, null stays null."""
    g = F.lower(F.trim(col(c)))
    return (
        F.when(col(c).isNull(), F.lit(None).cast("string"))
        .when(g.isin("f", "female"), F.lit("F"))
        .when(g.isin("m", "male"), F.lit("M"))
        .otherwise(F.lit("U"))
    )

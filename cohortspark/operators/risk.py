"""Patient risk from diagnosis codes: Charlson comorbidity scores and condition categories.

Both scorers look codes up in caller-supplied code maps, small enough to be sent to every task, and hold
what a patient has as bits.  A visit row becomes a few bits before the shuffle, a patient's rows are
joined by ``bit_or``, and outranked conditions are cleared from the result, so each score takes one
scan of the visits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.bitsets import BitSet
from cohortspark.functions.joins import broadcast_if_small
from cohortspark.functions.recode import clean_code

CODE = "encounterdiagnosiscode"


def _lower(table: DataFrame, higher: str, lower: str) -> dict:
    """From each value of ``higher`` to the values of ``lower`` beside it, in a small table of ranks."""
    out = defaultdict(list)
    for above, below in table.select(higher, lower).where(F.col(lower).isNotNull()).collect():
        out[above].append(below)
    return out


def with_charlson_bits(encounters: DataFrame, charlson_map: DataFrame, code_col: str = CODE) -> tuple[DataFrame, BitSet]:
    """Add the Charlson conditions of each row's diagnosis code, by every prefix length of the map."""
    conditions = BitSet.of_column("__charlson", charlson_map, "condition")
    lengths = [r[0] for r in charlson_map.select(F.length("prefix")).distinct().collect() if r[0]]
    by_prefix = charlson_map.select("prefix", *conditions.from_value(F.col("condition"))).groupBy("prefix").agg(*conditions.union())
    rows = encounters.withColumn("__code", clean_code(code_col))
    for n in lengths:
        found = by_prefix.where(F.length("prefix") == n).select(F.col("prefix").alias(f"__prefix{n}"), *(F.col(c).alias(f"{c}_{n}") for c in conditions.columns))
        # A code shorter than the prefix is not cut, and so doesn't equal it.
        rows = rows.join(broadcast_if_small(found), F.substring("__code", 1, n) == F.col(f"__prefix{n}"), "left")
    bits = [reduce(lambda a, b: a.bitwiseOR(b), (F.coalesce(f"{c}_{n}", F.lit(0)) for n in lengths), F.lit(0).cast("bigint")).alias(c)
            for c in conditions.columns]
    return rows.select(*encounters.columns, *bits), conditions


def with_category_bits(encounters: DataFrame, hcc_map: DataFrame, code_col: str = CODE) -> tuple[DataFrame, BitSet]:
    """Add the condition categories of each row's diagnosis code in the year of its visit."""
    categories = BitSet.of_column("__hcc", hcc_map.select(F.col("category").cast("int")), "category")
    found = hcc_map.select(F.col("code").alias("__map_code"), F.col("year").cast("int").alias("__year"), *categories.from_value(F.col("category").cast("int")))
    found = found.groupBy("__map_code", "__year").agg(*categories.union())
    here = (clean_code(code_col) == F.col("__map_code")) & (F.year("encounterdate") == F.col("__year"))
    return encounters.join(broadcast_if_small(found), here, "left").drop("__map_code", "__year"), categories


def charlson_ranks(charlson_weights: DataFrame) -> dict:
    return _lower(charlson_weights, "condition", "outranks")


def charlson_conditions(encounters: DataFrame, charlson_map: DataFrame, charlson_weights: DataFrame, code_col: str = CODE) -> tuple[DataFrame, BitSet]:
    """One row per distinct non-null patient with the bits of their conditions, outranked milder ones cleared."""
    rows = encounters.where(F.col("patientuid").isNotNull()).select("patientuid", code_col)
    rows, conditions = with_charlson_bits(rows, charlson_map, code_col)
    patients = rows.groupBy("patientuid").agg(*conditions.union())
    return patients.select("patientuid", *conditions.without_outranked(charlson_ranks(charlson_weights))), conditions


def charlson_weight(charlson_weights: DataFrame):
    """Weight of a condition, 0 for one that the table lacks."""
    weights = dict(charlson_weights.select("condition", F.coalesce("weight", F.lit(0))).collect())
    return lambda condition: weights.get(condition, 0)


def charlson_scores(encounters: DataFrame, charlson_map: DataFrame, charlson_weights: DataFrame, code_col: str = CODE) -> DataFrame:
    """Charlson score per distinct non-null patient over all their codes; 0 without conditions."""
    patients, conditions = charlson_conditions(encounters, charlson_map, charlson_weights, code_col)
    return patients.select("patientuid", conditions.sum(charlson_weight(charlson_weights)).cast("int").alias("charl"))


def category_ranks(hcc_hierarchy: DataFrame) -> dict:
    return _lower(hcc_hierarchy.select(F.col("higher").cast("int"), F.col("lower").cast("int")), "higher", "lower")


def dated_categories(encounters: DataFrame, hcc_map: DataFrame, hcc_hierarchy: DataFrame, code_col: str = CODE) -> tuple[DataFrame, BitSet]:
    """One row per patient and visit date with the bits of the categories left after the hierarchy of that date.

    Dates without any category, null ones included, have a row with no bit set.
    """
    rows = encounters.where(F.col("patientuid").isNotNull()).select("patientuid", "encounterdate", code_col)
    rows, categories = with_category_bits(rows, hcc_map, code_col)
    dates = rows.groupBy("patientuid", "encounterdate").agg(*categories.union())
    return dates.select("patientuid", "encounterdate", *categories.without_outranked(category_ranks(hcc_hierarchy))), categories


def hcc_categories(encounters: DataFrame, hcc_map: DataFrame, hcc_hierarchy: DataFrame, code_col: str = CODE) -> DataFrame:
    """Distinct (patientuid, encounterdate, category) after the category hierarchy per date."""
    dates, categories = dated_categories(encounters, hcc_map, hcc_hierarchy, code_col)
    return dates.select("patientuid", "encounterdate", F.explode(categories.values().cast("array<int>")).alias("category"))


def patient_hcc_filled(encounters: DataFrame, hcc_map: DataFrame, hcc_hierarchy: DataFrame, code_col: str = CODE) -> DataFrame:
    """Category rows with hcc = category, plus hcc = 1 and no date for patients without any."""
    dates, categories = dated_categories(encounters, hcc_map, hcc_hierarchy, code_col)
    some = categories.count() > 0
    # Of each patient's dates without a category one row is left, to stand for a patient who has none at all.
    dates = dates.groupBy("patientuid", F.when(some, F.col("encounterdate")).alias("encounterdate")).agg(*categories.union())
    any_date = Window.partitionBy("patientuid")
    dates = dates.withColumn("has", F.max(some).over(any_date)).where(some | ~F.col("has"))
    values = F.when(some, categories.values().cast("array<int>")).otherwise(F.array(F.lit(1)))
    return dates.select("patientuid", "encounterdate", F.explode(values).alias("hcc"))


def _coefficient(hcc_weights: DataFrame) -> Callable[[int], float]:
    """Coefficient of a category, 0 for one that the table lacks."""
    coefficients = dict(hcc_weights.select(F.col("category").cast("int"), F.coalesce("coefficient", F.lit(0.0))).collect())
    return lambda category: coefficients.get(category, 0.0)


def hcc_risk_score(encounters: DataFrame, hcc_map: DataFrame, hcc_hierarchy: DataFrame, hcc_weights: DataFrame, code_col: str = CODE) -> DataFrame:
    """Per patient and year: categories left after the hierarchy within the year, and their coefficient sum."""
    dates, categories = dated_categories(encounters, hcc_map, hcc_hierarchy, code_col)
    years = dates.where(F.col("encounterdate").isNotNull()).groupBy("patientuid", F.year("encounterdate").cast("int").alias("year")).agg(*categories.union())
    years = years.select("patientuid", "year", *categories.without_outranked(category_ranks(hcc_hierarchy)))
    risk = categories.sum(_coefficient(hcc_weights))
    return years.select("patientuid", "year", categories.count().alias("n_categories"), risk.cast("double").alias("risk"))


def patient_risk(
    encounters: DataFrame, charlson_map: DataFrame, charlson_weights: DataFrame, hcc_map: DataFrame, hcc_hierarchy: DataFrame, code_col: str = CODE,
    hcc_weights: DataFrame | None = None, both_sums: bool = False,
) -> DataFrame:
    """Both scores of every patient from one scan: ``charl``, and ``hcc_rows`` and ``hcc_sum`` of ``patient_hcc_filled``.

    With ``hcc_weights`` a category counts by its coefficient instead of its number, or with ``both_sums`` by its
    number in ``hcc_sum`` and by its coefficient in ``hcc_risk_sum``.
    """
    rows = encounters.where(F.col("patientuid").isNotNull()).select("patientuid", "encounterdate", code_col)
    rows, conditions = with_charlson_bits(rows, charlson_map, code_col)
    rows, categories = with_category_bits(rows, hcc_map, code_col)
    dates = rows.groupBy("patientuid", "encounterdate").agg(*conditions.union(), *categories.union())
    dates = dates.select("patientuid", *conditions.columns, *categories.without_outranked(category_ranks(hcc_hierarchy)))
    sums = {"hcc_sum": categories.sum(int).cast("bigint")}
    if hcc_weights is not None:
        sums["hcc_risk_sum" if both_sums else "hcc_sum"] = categories.sum(_coefficient(hcc_weights)).cast("double")
    patients = dates.groupBy("patientuid").agg(
        *conditions.union(), F.sum(categories.count()).alias("n"), *(F.sum(total).alias(name) for name, total in sums.items()))
    patients = patients.select("patientuid", "n", *sums, *conditions.without_outranked(charlson_ranks(charlson_weights)))
    return patients.select(
        "patientuid", conditions.sum(charlson_weight(charlson_weights)).cast("int").alias("charl"),
        F.greatest("n", F.lit(1)).alias("hcc_rows"),
        *(F.when(F.col("n") > 0, F.col(name)).otherwise(F.lit(1)).cast("double").alias(name) for name in sums))

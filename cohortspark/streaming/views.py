"""Result tables kept current from visit arrival streams.

After a micro-batch is stored, only the result keys it touches are recomputed, from the current
table (latest version per visit) or the arrival log (every version), and replaced in a keyed
result table at version = batch id.  The final result therefore equals the batch computation
over the whole stream, however the arrivals were split into batches or the job restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.joins import join_null_safe
from cohortspark.functions.nulls import distinct_with_null, strict_sum
from cohortspark.operators.pricing import price_encounters
from cohortspark.operators.risk import charlson_scores
from cohortspark.sources.current_table import CurrentTable
from cohortspark.streaming.ingest import ArrivalStore, affected_keys, rows_for_keys, run_stream, written_keys, year_col

# Seconds after the start of a visit's date (UTC) within which its record counts as on time.
ON_TIME_SECONDS = 30 * 24 * 3600


def annual_revenue_rows(current: DataFrame, fee_schedule: DataFrame) -> DataFrame:
    """Per provider and year over current visit rows priced from the schedule."""
    priced = year_col(price_encounters(current, fee_schedule))
    return priced.groupBy("npi", "enc_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("encounters"),
        distinct_with_null("patientuid").cast("bigint").alias("patients"),
        strict_sum("payment").cast("decimal(24,2)").alias("gross_rev"),
    )


def stream_annual_revenue(spark: SparkSession, source: str, fee_schedule: DataFrame, work_dir: str, **kw) -> DataFrame:
    store = ArrivalStore(spark, work_dir)
    result = CurrentTable(spark, f"{work_dir}/result", ["npi", "enc_year"])
    keys = ["npi", "enc_year"]

    def handle(df: DataFrame, batch_id: int) -> None:
        valid = store.ingest(df, batch_id)
        touched = affected_keys(store, valid, batch_id, keys, year_col)
        current = store.current.read(as_of=batch_id)
        rows = annual_revenue_rows(rows_for_keys(current, touched, keys, year_col).drop("enc_year"), fee_schedule)
        result.replace_keys(touched, rows, version=batch_id)

    run_stream(spark, source, work_dir, handle, **kw)
    return result.read()


def stream_charlson_scores(
    spark: SparkSession, source: str, charlson_map: DataFrame, charlson_weights: DataFrame, work_dir: str, **kw
) -> DataFrame:
    store = ArrivalStore(spark, work_dir)
    result = CurrentTable(spark, f"{work_dir}/result", ["patientuid"])

    def handle(df: DataFrame, batch_id: int) -> None:
        valid = store.ingest(df, batch_id)
        touched = affected_keys(store, valid, batch_id, ["patientuid"]).where(F.col("patientuid").isNotNull())
        current = store.current.read(as_of=batch_id)
        rows = charlson_scores(rows_for_keys(current, touched, ["patientuid"]), charlson_map, charlson_weights)
        result.replace_keys(touched, rows, version=batch_id)

    run_stream(spark, source, work_dir, handle, **kw)
    return result.read()


def first_visit_rows(arrivals: DataFrame) -> DataFrame:
    """Per patient over every arrival: first date, smallest provider on it, visits, first arrival time."""
    rows = arrivals.where(F.col("patientuid").isNotNull())
    per = rows.groupBy("patientuid").agg(
        F.min("encounterdate").alias("first_date"),
        F.min(F.struct("encounterdate", F.col("npi").isNull().alias("nonull"), "npi")).alias("first"),
        F.count_distinct("encounterid").cast("bigint").alias("visits"),
        F.min("received_at").alias("first_seen_at"),
    )
    return per.select("patientuid", "first_date", F.col("first.npi").alias("first_npi"), "visits", "first_seen_at")


def stream_patient_first_visit(spark: SparkSession, source: str, work_dir: str, **kw) -> DataFrame:
    store = ArrivalStore(spark, work_dir)
    result = CurrentTable(spark, f"{work_dir}/result", ["patientuid"])

    def handle(df: DataFrame, batch_id: int) -> None:
        valid = store.ingest(df, batch_id, keep_log=True, keep_current=False)
        touched = written_keys(valid.where(F.col("patientuid").isNotNull()).select("patientuid"))
        rows = first_visit_rows(rows_for_keys(store.arrivals(), touched, ["patientuid"]))
        result.replace_keys(touched, rows, version=batch_id)

    run_stream(spark, source, work_dir, handle, **kw)
    return result.read()


def with_month_and_lateness(df: DataFrame) -> DataFrame:
    start = F.unix_date("encounterdate").cast("bigint") * F.lit(86400)
    late = (F.unix_seconds("received_at") - start) > F.lit(ON_TIME_SECONDS)
    return df.withColumn("month", F.trunc("encounterdate", "month")).withColumn("late", late)


def monthly_volume_rows(arrivals: DataFrame) -> DataFrame:
    """Per practice and month: on-time distinct visits and late arrivals of other visits."""
    a = with_month_and_lateness(arrivals)
    on_time = a.where(~F.col("late")).select("practiceid", "month", "encounterid").distinct()
    visits = on_time.groupBy("practiceid", "month").agg(F.count(F.lit(1)).alias("visits"))
    late = join_null_safe(a.where(F.col("late")), on_time, ["practiceid", "month", "encounterid"], "left_anti")
    late_n = late.groupBy("practiceid", "month").agg(F.count(F.lit(1)).alias("late_arrivals"))
    j = join_null_safe(visits, late_n, ["practiceid", "month"], "full")
    out = j.select(
        "practiceid", "month",
        F.coalesce(F.col("visits"), F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce(F.col("late_arrivals"), F.lit(0)).cast("bigint").alias("late_arrivals"),
    )
    return out.where((F.col("visits") > 0) | (F.col("late_arrivals") > 0))


def stream_practice_monthly_volume(spark: SparkSession, source: str, work_dir: str, **kw) -> DataFrame:
    store = ArrivalStore(spark, work_dir)
    result = CurrentTable(spark, f"{work_dir}/result", ["practiceid", "month"])
    keys = ["practiceid", "month"]

    def handle(df: DataFrame, batch_id: int) -> None:
        valid = store.ingest(df, batch_id, keep_log=True, keep_current=False)
        touched = written_keys(with_month_and_lateness(valid).select(*keys))
        log = with_month_and_lateness(store.arrivals())
        rows = monthly_volume_rows(rows_for_keys(log, touched, keys).drop("month", "late"))
        late_side = with_month_and_lateness(valid).where(F.col("late")).drop("month", "late")
        late_side.write.mode("overwrite").parquet(f"{work_dir}/late_arrivals/batch={batch_id}")
        result.replace_keys(touched, rows, version=batch_id)

    run_stream(spark, source, work_dir, handle, **kw)
    return result.read()


"""Visit pricing from a fee schedule by payer flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.joins import broadcast_if_small

PAYMENT_TYPE = "decimal(14,2)"
# Visit code whose rates serve as the default price of a visit that prices to zero.
DEFAULT_RATE_CODE = "99214"


def price_encounters(encounters: DataFrame, fee_schedule: DataFrame, code_col: str = "encountertypecode") -> DataFrame:
    """Add ``payment`` to every visit row.

    The payment sums flag times rate over the Medicare, Medicaid-or-self-pay and private
    schedules, so two payers add and the shared Medicaid/self-pay schedule counts once.  A code
    not in the schedule, or a null rate, prices at 0; a null code or any null term gives null.
    A payment of exactly 0 takes the first default that holds: private, self-pay, Medicare,
    Medicaid, each the payer's rate for the default code.  The schedule is a small lookup joined
    by broadcast after a size check.
    """
    sched = fee_schedule.select(
        F.col("code").alias("__code"),
        F.coalesce(F.col("medicare_rate"), F.lit(0)).cast("decimal(12,2)").alias("__rm"),
        F.coalesce(F.col("medicaid_selfpay_rate"), F.lit(0)).cast("decimal(12,2)").alias("__ro"),
        F.coalesce(F.col("commercial_rate"), F.lit(0)).cast("decimal(12,2)").alias("__rp"),
    )
    default = fee_schedule.where(F.col("code") == DEFAULT_RATE_CODE).select(
        "medicare_rate", "medicaid_selfpay_rate", "commercial_rate"
    ).first()
    d_rm = F.lit(default["medicare_rate"] if default else None).cast("decimal(12,2)")
    d_ro = F.lit(default["medicaid_selfpay_rate"] if default else None).cast("decimal(12,2)")
    d_rp = F.lit(default["commercial_rate"] if default else None).cast("decimal(12,2)")

    joined = encounters.join(broadcast_if_small(sched), F.col(code_col) == F.col("__code"), "left")
    zero = F.lit(0).cast("decimal(12,2)")
    rm = F.coalesce(F.col("__rm"), zero)
    ro = F.coalesce(F.col("__ro"), zero)
    rp = F.coalesce(F.col("__rp"), zero)
    mcaid, self_, mcare, priv = F.col("insmcaid"), F.col("insself"), F.col("insmcare"), F.col("inspriv")
    other = (
        F.when((mcaid != 0) | (self_ != 0), F.lit(1))
        .when((mcaid == 0) & (self_ == 0), F.lit(0))
    )
    raw = F.when(
        F.col(code_col).isNotNull(),
        mcare.cast("decimal(10,0)") * rm + other.cast("decimal(10,0)") * ro + priv.cast("decimal(10,0)") * rp,
    ).cast(PAYMENT_TYPE)
    priced = joined.withColumn("payment", raw).drop("__code", "__rm", "__ro", "__rp")
    pay = F.col("payment")
    is_zero = pay == F.lit(0)
    with_default = (
        F.when(is_zero & (priv == 1), d_rp)
        .when(is_zero & (self_ == 1), d_ro)
        .when(is_zero & (mcare == 1), d_rm)
        .when(is_zero & (mcaid == 1), d_ro)
        .otherwise(pay)
    )
    return priced.withColumn("payment", with_default.cast(PAYMENT_TYPE))

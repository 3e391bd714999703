"""Declared schemas and readers for the study tables.

Schemas are declared rather than inferred: an inferred reader can take visit codes for numbers
and lose ``G0402``, or read a practice id as a number and bin it instead of matching it exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENCOUNTER_SCHEMA = T.StructType(
    [
        T.StructField("encounterid", T.LongType()),
        T.StructField("npi", T.LongType()),
        T.StructField("practiceid", T.StringType()),
        T.StructField("Provider_Gender_Code", T.StringType()),
        T.StructField("Healthcare_Provider_Taxonomy_Code_1", T.StringType()),
        T.StructField("patientuid", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birthyear", T.IntegerType()),
        T.StructField("encounterdate", T.DateType()),
        T.StructField("encountertypecode", T.StringType()),
        T.StructField("encounterdiagnosiscode", T.StringType()),
        T.StructField("insmcare", T.IntegerType()),
        T.StructField("insmcaid", T.IntegerType()),
        T.StructField("insself", T.IntegerType()),
        T.StructField("inspriv", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ENCOUNTER_COLUMNS = [f.name for f in ENCOUNTER_SCHEMA.fields]

REGISTRY_YEAR_SCHEMA = T.StructType(
    [T.StructField("NPI", T.LongType()), T.StructField("Grd_yr", T.DoubleType())]
)

FEE_SCHEDULE_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("medicare_rate", T.DecimalType(12, 2)),
        T.StructField("medicaid_selfpay_rate", T.DecimalType(12, 2)),
        T.StructField("commercial_rate", T.DecimalType(12, 2)),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_encounters(spark: SparkSession, path: str) -> DataFrame:
    """Visit records with the declared 16-column schema."""
    return spark.read.schema(ENCOUNTER_SCHEMA).parquet(path)


def read_registry_years(spark: SparkSession, path: str) -> DataFrame:
    """Provider number and graduation year from the wide registry file; other columns stay unread."""
    raw = spark.read.parquet(path).select("NPI", "Grd_yr")
    return raw.select(raw["NPI"].cast("bigint").alias("NPI"), raw["Grd_yr"].cast("double").alias("Grd_yr"))


def read_fee_schedule(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEE_SCHEDULE_SCHEMA).parquet(path)


@dataclass
class StudyTables:
    """The seven inputs of the study plus the optional category weights."""

    encounters: DataFrame
    registry: DataFrame
    fee_schedule: DataFrame
    charlson_map: DataFrame
    charlson_weights: DataFrame
    hcc_map: DataFrame
    hcc_hierarchy: DataFrame
    hcc_weights: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str) -> "StudyTables":
        def read(name: str) -> DataFrame:
            return spark.read.parquet(table_path(tables_dir, name))

        return cls(
            encounters=read_encounters(spark, table_path(tables_dir, "encounters")),
            registry=read_registry_years(spark, table_path(tables_dir, "registry")),
            fee_schedule=read_fee_schedule(spark, table_path(tables_dir, "fee_schedule")),
            charlson_map=read("charlson_map"),
            charlson_weights=read("charlson_weights"),
            hcc_map=read("hcc_map"),
            hcc_hierarchy=read("hcc_hierarchy"),
            hcc_weights=read("hcc_weights"),
        )

    def with_encounters(self, encounters: DataFrame) -> "StudyTables":
        return StudyTables(
            encounters, self.registry, self.fee_schedule, self.charlson_map,
            self.charlson_weights, self.hcc_map, self.hcc_hierarchy, self.hcc_weights,
        )

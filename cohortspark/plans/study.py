"""The study as a chain of materialised stages.

Provider-level stages are small next to the visit table but are read several times (means for
filling, bin edges for coarsening, totals for weights), so each is checkpointed once into the
session's shared checkpoint folder.  That cuts lineage, survives lost executors and keeps the
visit table from being re-scanned for every downstream action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.config import DEFAULT, StudyConfig
from cohortspark.functions.joins import join_null_safe
from cohortspark.operators import allocation, features, impute, matching
from cohortspark.session import checkpoint_root, materialize
from cohortspark.sources.tables import StudyTables


class Study:
    """Stages of the pay-equity study over one set of input tables."""

    def __init__(
        self,
        spark: SparkSession,
        tables: StudyTables,
        config: StudyConfig = DEFAULT,
        limit: int | None = None,
        hcc_fanout: bool = True,
        imputation: str = "mean",
        hcc_coefficients: bool = False,
        providers_apart: bool = False,
        visits: features.VisitTerms | None = None,
    ):
        self.spark = spark
        self.tables = tables
        self.config = config
        self.limit = config.volume_limit if limit is None else limit
        self.hcc_fanout = hcc_fanout
        self.hcc_coefficients = hcc_coefficients
        self.providers_apart = providers_apart
        self.visits = visits
        if imputation not in ("mean", "cart"):
            raise ValueError("imputation is 'mean' or 'cart'")
        self.imputation = imputation

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str, **kw) -> "Study":
        return cls(spark, StudyTables.from_dir(spark, tables_dir), **kw)

    @cached_property
    def features(self) -> DataFrame:
        table = features.provider_features(self.tables, self.limit, self.hcc_fanout, self.config, self.hcc_coefficients, self.visits)
        return materialize(table, "provider_features")

    @cached_property
    def filled(self) -> DataFrame:
        """The completed feature table: column means, or chained trees as in the study."""
        if self.imputation == "cart":
            done = impute.completed(self.imputation_states, self.features, self.config.imputation_sweeps)
            return materialize(done, "completed_features")
        return materialize(features.fill_feature_means(self.features), "completed_features")

    @cached_property
    def imputation_states(self) -> DataFrame:
        """The feature table after every sweep of the tree imputation."""
        return impute.imputation_states(
            self.features, self.imputation_dir, sweeps=self.config.imputation_sweeps, seed=self.config.seed
        )

    @property
    def imputation_dir(self) -> str:
        """A folder named by the feature table's content, so a rerun resumes the same imputation."""
        digest = impute.content_fingerprint(self.features)
        return (
            f"{checkpoint_root(self.spark)}/impute_chained/"
            f"{digest}-sweeps{self.config.imputation_sweeps}-seed{self.config.seed}"
        )

    @cached_property
    def pools(self) -> DataFrame:
        return allocation.practice_pool(self.filled, self.config)

    @cached_property
    def pay(self) -> DataFrame:
        return materialize(allocation.pay_models(self.filled, self.pools, self.config, self.providers_apart), "pay_models")

    @cached_property
    def coarsened(self) -> DataFrame:
        usable = matching.usable_rows(self.filled)
        return materialize(matching.coarsen(usable, matching.NUMERIC_COVARIATES))

    @cached_property
    def matched(self) -> DataFrame:
        return materialize(matching.cem_match(self.coarsened))

    @cached_property
    def matched_pay_weighted(self) -> DataFrame:
        return materialize(matching.match_rows(self.pay))

    @cached_property
    def matched_pay(self) -> DataFrame:
        return self.matched_pay_weighted.select(*allocation.PAY_COLUMNS)

    @cached_property
    def matched_features(self) -> DataFrame:
        keys = self.matched.select("npi", "spec", "practiceid", "stratum", "weight")
        return join_null_safe(self.filled, keys, ["npi", "spec", "practiceid"], "inner")

def coarsen_output(coarsened: DataFrame) -> DataFrame:
    return coarsened.select(
        "npi", "spec", "practiceid", F.col("prov_gdr").cast("int"), "yrs_prac_bin", "encounters_bin"
    )

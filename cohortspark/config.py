"""Study parameters with the defaults of the published analysis."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class StudyConfig:
    """Constants of the pay-equity study.

    ref_year: calendar year that ages and years in practice are measured from.
    visits_per_patient: visits per patient used to turn a visit count into a panel estimate.
    overhead: share of gross revenue kept by the practice before pay is allocated.
    ffs_share: fee-for-service share of the hybrid pay models.
    taus: quantiles at which pay gaps are reported.
    volume_limit: a provider-year counts for revenue only with more visits than this.
    imputation_sweeps, seed: sweeps and random seed of the chained tree imputation.
    """

    ref_year: int = 2019
    visits_per_patient: float = 3.19
    overhead: float = 0.34
    ffs_share: float = 0.8
    taus: tuple[float, ...] = (0.25, 0.5, 0.75)
    volume_limit: int = 50
    imputation_sweeps: int = 50
    seed: int = 123
    pay_outcomes: tuple[str, ...] = field(
        default=(
            "ffs_salary",
            "cap_salary",
            "cap_salary_ra_age",
            "cap_salary_ra_age_sex",
            "cap_salary_ra_charl",
            "cap_salary_ra_hcc",
            "cap_salary_ra_charl_o",
            "cap_salary_ra_hcc_o",
            "hybrid_charl",
            "hybrid_hcc",
        )
    )


DEFAULT = StudyConfig()

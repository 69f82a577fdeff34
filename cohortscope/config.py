"""Keys, thresholds and defaults shared by every job.

An enrolment is one student in one run of a module (a cohort). Days are integers counted from
the cohort's start, so no calendar arithmetic is involved anywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

# A cohort is one run of a module.
COHORT = ["code_module", "code_presentation"]
# An enrolment is a student within a cohort; id_student alone is not a key.
ENROLMENT = ["id_student", "code_module", "code_presentation"]

# Last day (inclusive) of the early-alert window.
EARLY_CUTOFF_DAY = 30
# A score below this mark is a fail.
FAIL_MARK = 40
# Stored in date_unregistration when a student never left.
NEVER_UNREGISTERED = -999
# Quantiles of the total risk score that split Low / Medium / High.
TIER_QUANTILES = (0.33, 0.66)
# Cutoff days compared by the sweep reports.
SWEEP_CUTOFFS = (7, 14, 30, 60, 90)

# Coursework types that count as early coursework.
COURSEWORK_TYPES = ("TMA", "CMA")
# Final results kept as they are; anything else becomes "Unknown".
CANONICAL_RESULTS = ("Pass", "Fail", "Withdrawn", "Distinction")
# Final results that reach the "passed" stage of the funnel.
PASSING_RESULTS = ("Pass", "Distinction")
# Final results counted as not completing the course.
NON_COMPLETION_RESULTS = ("Withdrawn", "Fail")

# Dimension tables at or below this many rows are broadcast to the join.
BROADCAST_MAX_ROWS = 200_000


@dataclass(frozen=True)
class RiskComponent:
    """One additive part of the 0-100 risk score.

    ``source`` is scaled to ``[0, points]`` over all enrolments after missing values are filled
    with ``fill`` ("median" of known values or "zero"). ``low_is_risky`` flips the scale.
    When ``override`` is set, enrolments without early coursework get ``override`` points.
    """

    name: str
    source: str
    points: float
    low_is_risky: bool
    fill: str = "median"
    override: float | None = None


# The six components of the risk score, in the order they are added up.
RISK_COMPONENTS = (
    RiskComponent("risk_vle", "early_total_clicks", 35.0, True, "zero"),
    RiskComponent("risk_assess", "early_avg_score", 25.0, True, "median", 25.0),
    RiskComponent("risk_timeliness", "early_avg_days_late", 15.0, False, "median", 15.0),
    RiskComponent("risk_repeat", "is_repeat_attempt", 10.0, False, "flag"),
    RiskComponent("risk_imd", "imd_rank", 10.0, True, "median"),
    RiskComponent("risk_reg", "date_registration", 5.0, False, "median"),
)

TIERS = ("Low", "Medium", "High")

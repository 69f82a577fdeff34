"""Clean enrolment attributes and attach registration days (the ``base_students`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.config import EARLY_CUTOFF_DAY, ENROLMENT, NEVER_UNREGISTERED
from cohortscope.functions import labels
from cohortscope.schemas import BASE_STUDENTS, conform


def clean_student_info(student_info: DataFrame) -> DataFrame:
    """Normalise bands and results and add ranks and flags; one row per input row."""
    band = labels.normalize_band("imd_band")
    result = labels.canonical_outcome("final_result")
    return (
        student_info
        .withColumns({"imd_band": band, "final_result": result})
        .withColumns({
            "imd_rank": labels.imd_rank("imd_band"),
            "age_rank": labels.age_rank("age_band"),
            "education_rank": labels.education_rank("highest_education"),
            "is_repeat_attempt": labels.flag(F.col("num_of_prev_attempts") > 0),
            "did_not_complete": labels.non_completion("final_result"),
        })
    )


def base_students(
    student_info: DataFrame,
    student_registration: DataFrame,
    cutoff_day: int = EARLY_CUTOFF_DAY,
) -> DataFrame:
    """Cleaned enrolments left-joined to their registration rows on the enrolment key.

    Enrolments without a registration row survive with NULL days; repeated rows on either
    side repeat output rows, as a relational join does. A missing unregistration day becomes
    the ``-999`` sentinel and ``early_withdrawal`` marks leaving on day 0 to ``cutoff_day``.
    """
    reg = student_registration.select(*ENROLMENT, "date_registration", "date_unregistration")
    joined = clean_student_info(student_info).join(reg, ENROLMENT, "left")
    unreg = F.col("date_unregistration")
    out = joined.withColumns({
        "early_withdrawal": labels.flag(unreg.between(0, cutoff_day)),
        "date_unregistration": F.coalesce(unreg, F.lit(NEVER_UNREGISTERED).cast("long")),
    })
    return conform(out, BASE_STUDENTS)

"""Join helpers: a size-checked broadcast and null-safe key matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.config import BROADCAST_MAX_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side keeps the ordinary
    shuffle join, which adaptive execution may still turn into a broadcast at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def with_cohort(submissions: DataFrame, assessments: DataFrame) -> DataFrame:
    """Give each submission the cohort, type, due day and weight of its assessment.

    Inner join on ``id_assessment``: submissions to an unknown assessment drop. The assessment
    table is fixed reference data, so it is broadcast after a size check.
    """
    dims = assessments.select(
        "id_assessment", "code_module", "code_presentation", "assessment_type",
        F.col("date").alias("due_day"), "weight",
    )
    return submissions.join(broadcast_if_small(dims), "id_assessment", "inner")

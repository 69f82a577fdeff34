"""Sketch-based and sampled variants for very large click logs.

Each uses a mergeable aggregate (HyperLogLog++ for distinct counts, a quantile summary for
quantiles), so partial results combine map-side and no group is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortscope.config import COHORT, EARLY_CUTOFF_DAY, ENROLMENT
from cohortscope.functions.numeric import week_number
from cohortscope.operators.features import early_activity
from cohortscope.operators.joins import broadcast_if_small


# Buckets of the sample's hash: a cohort's counts are at most so many rows.
SAMPLE_BUCKETS = 1_000_000


def approx_weekly_active_students(student_vle: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and estimated distinct students per cohort and week (relative error ~rsd)."""
    return (student_vle.withColumn("week_number", week_number("date"))
            .groupBy(*COHORT, "week_number").agg(
                F.count(F.lit(1)).alias("exact_rows"),
                F.approx_count_distinct("id_student", rsd).cast("double")
                .alias("approx_active_students")))


def approx_click_quantiles_by_cohort(
    student_vle: DataFrame, cutoff_day: int = EARLY_CUTOFF_DAY, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of early clicks per enrolment in each cohort.

    The quantile summary's rank error is at most ``n / accuracy``.
    """
    totals = (early_activity(student_vle, cutoff_day).groupBy(*ENROLMENT)
              .agg(F.sum("sum_click").cast("long").alias("x")))
    return totals.groupBy(*COHORT).agg(
        F.count(F.lit(1)).alias("n_enrolments"),
        F.percentile_approx("x", [0.5, 0.9], accuracy).alias("_q"),
    ).select(*COHORT, "n_enrolments", F.col("_q")[0].cast("long").alias("p50"),
             F.col("_q")[1].cast("long").alias("p90"))


def heavy_hitter_resources(student_vle: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Resources holding at least ``min_share`` of their cohort's clicks, in one pass.

    Sites are fixed reference data (a few thousand), so per-site click totals are a small
    map-side combined aggregate; the estimate is exact and the cut is applied to exact shares.
    """
    per_site = student_vle.groupBy(*COHORT, "id_site").agg(
        F.sum("sum_click").cast("long").alias("est_clicks"))
    in_cohort = Window.partitionBy(*COHORT)  # over the few rows that are left, one per site
    totals = per_site.withColumn("cohort_clicks", F.sum("est_clicks").over(in_cohort))
    share_ok = F.col("est_clicks").cast("double") >= F.lit(min_share) * F.col("cohort_clicks")
    return totals.where((F.col("cohort_clicks") > 0) & share_ok).select(
        *COHORT, "id_site", "est_clicks", "cohort_clicks")


def stratified_sample(student_info: DataFrame, fraction: float = 0.1,
                      seed: int = 17) -> DataFrame:
    """A reproducible ``fraction`` sample of the distinct enrolments of each cohort.

    An enrolment's key is hashed into one of a million buckets, and each cohort keeps its lowest
    buckets, as many as bring it closest to ``fraction`` of its enrolments from below. The buckets'
    exact counts decide, so the same input and seed give the same sample on any cluster; the
    sample misses the share by less than the enrolments of one bucket.
    """
    keys = student_info.select(*ENROLMENT).distinct().withColumn(
        "_bucket", F.pmod(F.xxhash64(F.lit(seed), *ENROLMENT), F.lit(SAMPLE_BUCKETS)))
    sizes = keys.groupBy(*COHORT, "_bucket").agg(F.count("*").alias("_n"))
    in_cohort = Window.partitionBy(*COHORT)
    up_to_here = F.sum("_n").over(in_cohort.orderBy("_bucket"))
    kept = sizes.select(*COHORT, "_bucket", up_to_here.alias("_low"),
                        F.sum("_n").over(in_cohort).alias("_all")).where(
        F.col("_low") <= F.round(F.col("_all") * F.lit(fraction)))
    cuts = kept.groupBy(*COHORT).agg(F.max("_bucket").alias("_cut"))
    joined = keys.join(broadcast_if_small(cuts), COHORT, "inner")
    return joined.where(F.col("_bucket") <= F.col("_cut")).select(*COHORT, "id_student")

"""Run reports over the risk export and the funnel: distributions, coverage, calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.config import COHORT
from cohortscope.functions.numeric import count_where, ratio, round_half_even
from cohortscope.schemas import STUDENT_RISK


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: row count (repeats included) and column count."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"))
        for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_summary(risk: DataFrame, column: str = "risk_score_total") -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of the non-NULL total score.

    Every statistic but the count is rounded half to even to 2 places.
    """
    x = F.col(column)
    q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = risk.agg(F.count(x).alias("n"), F.avg(x).alias("mean"),
                   F.stddev_samp(x).alias("std"), F.min(x).alias("min"), q.alias("_q"),
                   F.max(x).alias("max"))

    def r(c):
        return round_half_even(c, 2)

    return agg.select(
        "n", r(F.col("mean")).alias("mean"), r(F.col("std")).alias("std"),
        r(F.col("min")).alias("min"), r(F.col("_q")[0]).alias("p25"),
        r(F.col("_q")[1]).alias("p50"), r(F.col("_q")[2]).alias("p75"),
        r(F.col("max")).alias("max"))


def null_counts(risk: DataFrame) -> DataFrame:
    """NULLs in four key columns of the risk export."""
    cols = ("early_total_clicks", "early_avg_score", "imd_rank", "risk_score_total")
    return risk.agg(*[count_where(F.col(c).isNull()).alias(f"null_{c}") for c in cols])


def coverage_counts(risk: DataFrame) -> DataFrame:
    """Enrolments with no early clicks, no early assessment and no usable band."""
    return risk.agg(
        count_where(F.col("early_total_clicks") == 0).alias("zero_early_clicks"),
        count_where(F.col("has_early_assessment") == 0).alias("no_early_assessment"),
        count_where(F.col("has_imd_info") == 0).alias("missing_imd"),
    )


def tier_distribution(risk: DataFrame) -> DataFrame:
    """Rows per risk tier, largest first."""
    return (risk.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.desc("n_rows")))


def outcome_by_tier(risk: DataFrame) -> DataFrame:
    """Rows and non-completion rate (3 places, half to even) per tier, in tier-name order."""
    return (risk.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("students"),
        round_half_even(F.avg("did_not_complete"), 3).alias("did_not_complete_rate"))
        .orderBy("risk_tier"))


def risk_by_cohort(risk: DataFrame) -> DataFrame:
    """Tier mix, mean score and non-completion rate per cohort (global cut points)."""
    tier = F.col("risk_tier")
    return risk.groupBy(*COHORT).agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_where(tier == "Low").alias("n_low"),
        count_where(tier == "Medium").alias("n_medium"),
        count_where(tier == "High").alias("n_high"),
        F.avg("risk_score_total").alias("mean_score"),
        F.avg("did_not_complete").alias("did_not_complete_rate"),
    )


COMPONENT_COLUMNS = ("risk_vle", "risk_assess", "risk_timeliness", "risk_repeat", "risk_imd",
                     "risk_reg", "risk_score_total")


def risk_component_profile(risk: DataFrame) -> DataFrame:
    """Mean of each component and of the total per tier."""
    return risk.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(c).alias(f"mean_{c}") for c in COMPONENT_COLUMNS])


def risk_score_bands(risk: DataFrame) -> DataFrame:
    """Observed non-completion per ten-point band of the total (100 falls in band 9)."""
    band = F.least(F.floor(F.col("risk_score_total") / 10), F.lit(9)).cast("int")
    per_band = risk.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("did_not_complete").cast("long").alias("n_did_not_complete"))
    total = risk.agg(F.count(F.lit(1))).scalar()
    return per_band.select(
        "band", "n_rows", "n_did_not_complete",
        ratio("n_did_not_complete", "n_rows").alias("did_not_complete_rate"),
        ratio(F.col("n_rows"), total).alias("share_of_rows"))


def risk_score_auc(risk: DataFrame) -> DataFrame:
    """Area under the ROC curve of the total for predicting non-completion.

    Computed from a histogram of (score, outcome): the score has at most 1,001 distinct values,
    so the running count of lower-scored negatives is a window over that small histogram,
    never over rows.
    """
    hist = risk.groupBy("risk_score_total").agg(
        count_where(F.col("did_not_complete") == 1).alias("pos"),
        count_where(F.col("did_not_complete") == 0).alias("neg"))
    w = Window.orderBy("risk_score_total").rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = ranked.agg(
        F.sum("pos").cast("long").alias("n_positive"),
        F.sum("neg").cast("long").alias("n_negative"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * F.lit(0.5))).alias("_wins"))
    pairs = F.col("n_positive").cast("double") * F.col("n_negative").cast("double")
    return agg.select(
        F.coalesce("n_positive", F.lit(0)).cast("long").alias("n_positive"),
        F.coalesce("n_negative", F.lit(0)).cast("long").alias("n_negative"),
        F.when(pairs > 0, F.col("_wins") / pairs).alias("auc"))


def engagement_by_outcome(risk: DataFrame) -> DataFrame:
    """Mean early clicks, early score, missing early coursework and score per cohort/outcome."""
    return risk.groupBy(*COHORT, "final_result").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("early_total_clicks").alias("mean_early_clicks"),
        F.avg("early_avg_score").alias("mean_early_score"),
        F.avg(F.when(F.col("has_early_assessment") == 0, 1.0).otherwise(0.0))
        .alias("share_no_early_assessment"),
        F.avg("risk_score_total").alias("mean_risk_score"),
    )


AUDITED_ATTRIBUTES = ("gender", "disability", "age_band", "region", "highest_education",
                      "imd_band")


def risk_fairness_audit(scores: DataFrame) -> DataFrame:
    """Per attribute and value (a missing one is a group of its own), how the global risk tiers
    serve its enrolments: who does not complete without being flagged High, and who completes
    though flagged.

    Enrolments are first counted per value, tier, outcome and score; rates and the ROC area
    (as in :func:`risk_score_auc`) come from these few counts.
    """
    columns = [f.name for f in STUDENT_RISK.fields if f.name in scores.columns]
    attributes = F.explode(F.array(*[
        F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value"))
        for name in AUDITED_ATTRIBUTES])).alias("_of")
    counts = (scores.select(*columns).distinct()
              .select(attributes, (F.col("risk_tier") == "High").alias("_high"),
                      (F.col("did_not_complete") == 1).alias("_left"), "risk_score_total")
              .groupBy("_of.attribute", "_of.value", "_high", "_left", "risk_score_total")
              .agg(F.count(F.lit(1)).alias("_n")))

    def total(condition=None):
        return F.coalesce(F.sum(F.when(condition, F.col("_n")) if condition is not None
                                else F.col("_n")), F.lit(0))

    high, left = F.col("_high"), F.col("_left")
    per_score = counts.groupBy("attribute", "value", "risk_score_total").agg(
        total(left).alias("_pos"), total(~left).alias("_neg"), total(high).alias("_flagged"),
        total(left & ~high).alias("_missed"), total(~left & high).alias("_false"))
    below = Window.partitionBy("attribute", "value").orderBy("risk_score_total").rowsBetween(
        Window.unboundedPreceding, -1)
    wins = F.col("_pos") * (F.coalesce(F.sum("_neg").over(below), F.lit(0)) + F.col("_neg") * 0.5)
    sums = per_score.withColumn("_wins", wins).groupBy("attribute", "value").agg(
        *[F.sum(c).alias(c) for c in ("_pos", "_neg", "_flagged", "_missed", "_false", "_wins")])
    n = F.col("_pos") + F.col("_neg")
    return sums.select(
        "attribute", "value", n.cast("long").alias("n_enrolments"),
        F.try_divide(F.col("_flagged"), n).alias("flagged_share"),
        F.try_divide(F.col("_pos"), n).alias("non_completion_rate"),
        F.try_divide("_missed", "_pos").alias("miss_rate"),
        F.try_divide("_false", "_neg").alias("false_alarm_rate"),
        F.try_divide(F.col("_wins"), F.col("_pos").cast("double") * F.col("_neg")).alias("auc"))

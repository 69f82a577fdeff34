"""The explainable 0-100 day-30 risk score and its Low / Medium / High tiers.

Scaling statistics (min, max, exact median of each component's source column) and the tier
cut points are global, one-row aggregates. They are attached as scalar subqueries, so the
planner runs each aggregate once and hands its single row to every task; no table is ever
collected to the driver.

Exact medians and quantiles use ``percentile``, whose partial state is a map from value to
count. Its size is bounded by the number of distinct values, not rows: ranks have 10 values,
registration days a few hundred, means of whole-number scores a few thousand, and the rounded
total at most 1,001 (0.0 to 100.0 in steps of 0.1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.config import ENROLMENT, RISK_COMPONENTS, TIER_QUANTILES, RiskComponent
from cohortscope.functions.numeric import round_half_even
from cohortscope.schemas import STUDENT_RISK, conform

FILL_STRATEGIES = ("median", "zero")


def check_fill(strategy: str) -> None:
    """Reject a fill strategy other than ``median`` or ``zero``."""
    if strategy not in FILL_STRATEGIES:
        raise ValueError(f"missing values can be filled by {' or '.join(FILL_STRATEGIES)}, "
                         f"not by {strategy!r}")


def scaling_table(df: DataFrame, components=RISK_COMPONENTS) -> DataFrame:
    """One row with min, max and median of every scaled column."""
    aggs = []
    for comp in components:
        if comp.fill == "flag":
            continue
        check_fill(comp.fill)
        x = F.col(comp.source)
        if comp.fill == "zero":
            x = F.coalesce(x, F.lit(0))
        aggs += [
            F.min(x).cast("double").alias(f"{comp.name}_min"),
            F.max(x).cast("double").alias(f"{comp.name}_max"),
        ]
        if comp.fill == "median":
            aggs.append(F.percentile(x.cast("double"), F.lit(0.5)).alias(f"{comp.name}_median"))
    return df.agg(*aggs)


def as_struct(row: DataFrame) -> Column:
    """The single row of a table as one struct (a scalar subquery)."""
    return row.select(F.struct(*row.columns).alias("row")).scalar()


def scaled_component(comp: RiskComponent, stats: Column, within: bool = False) -> Column:
    """``comp``'s points for each row, before the no-early-coursework override.

    Missing values are filled (median of known values, or 0), then ``n = (x - min) / (max -
    min)`` (``1 - n`` when low values are risky) is multiplied by the points and rounded half
    to even to 2 places. A constant column gives half the points; an all-missing column
    gives NULL. ``within`` limits ``n`` to 0 to 1, for rows that the statistics don't cover.
    """
    if comp.fill == "flag":
        return (F.col(comp.source) * F.lit(int(comp.points))).cast("double")
    lo = stats.getField(f"{comp.name}_min")
    hi = stats.getField(f"{comp.name}_max")
    fill = stats.getField(f"{comp.name}_median") if comp.fill == "median" else F.lit(0.0)
    x = F.coalesce(F.col(comp.source).cast("double"), fill)
    n = (x - lo) / (hi - lo)
    if comp.low_is_risky:
        n = F.lit(1.0) - n
    if within:
        n = F.least(F.greatest(n, F.lit(0.0)), F.lit(1.0))
    scaled = round_half_even(n * F.lit(comp.points), 2)
    return F.when(hi == lo, F.lit(comp.points / 2)).otherwise(scaled)


def add_components(features: DataFrame, components=RISK_COMPONENTS,
                   scales: DataFrame | None = None) -> DataFrame:
    """Add every component column and the clipped, rounded total to the feature table.

    The scales are those of ``features`` itself, or a :func:`scaling_table` learned from other
    rows, in which case no component leaves its range.
    """
    stats = as_struct(scaling_table(features, components) if scales is None else scales)
    cols = {}
    for comp in components:
        value = scaled_component(comp, stats, within=scales is not None)
        if comp.override is not None:
            value = F.when(F.col("has_early_assessment") == 1, value).otherwise(
                F.lit(comp.override))
        cols[comp.name] = value
    out = features.withColumns(cols)
    total = None
    for comp in components:
        term = F.coalesce(F.col(comp.name), F.lit(0.0))
        total = term if total is None else total + term
    clipped = F.least(F.greatest(total, F.lit(0.0)), F.lit(100.0))
    return out.withColumn("risk_score_total", round_half_even(clipped, 1))


def tier_thresholds(scored: DataFrame, column: str = "risk_score_total") -> DataFrame:
    """One row: number of scores and the interpolated 0.33 and 0.66 quantiles."""
    q = F.percentile(F.col(column), F.array(*[F.lit(p) for p in TIER_QUANTILES]))
    return scored.agg(F.count(column).alias("n_scores"), q.alias("_q")).select(
        "n_scores", F.col("_q")[0].alias("p33"), F.col("_q")[1].alias("p66"))


def approx_tier_thresholds(
    scored: DataFrame, column: str = "risk_score_total", accuracy: int = 10_000
) -> DataFrame:
    """Tier cut points from a mergeable quantile sketch (rank error at most ``n / accuracy``)."""
    q = F.percentile_approx(F.col(column), [float(p) for p in TIER_QUANTILES], accuracy)
    return scored.agg(F.count(column).alias("n_scores"), q.alias("_q")).select(
        "n_scores", F.col("_q")[0].cast("double").alias("p33"),
        F.col("_q")[1].cast("double").alias("p66"))


def assign_tiers(scored: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """``Low`` up to p33, ``Medium`` up to p66, else ``High``; equal totals share a tier."""
    cuts = (thresholds if thresholds is not None else tier_thresholds(scored))
    cut = cuts.select(F.struct("p33", "p66")).scalar()
    total = F.col("risk_score_total")
    tier = (F.when(total <= cut.getField("p33"), "Low")
            .when(total <= cut.getField("p66"), "Medium")
            .otherwise("High"))
    return scored.withColumn("risk_tier", tier)


def score_enrolments(features: DataFrame) -> DataFrame:
    """Score and tier every enrolment of the assembled feature table.

    Imputed values live only inside the component expressions, so the feature columns keep
    their missing values.
    """
    return assign_tiers(add_components(features))


def student_risk(scores: DataFrame, summary: DataFrame) -> DataFrame:
    """The 38 export columns: the scores with each enrolment's whole-course assessment summary,
    which never feeds the score."""
    return conform(scores.join(summary, ENROLMENT, "left"), STUDENT_RISK)


def learn_scales(past: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The scales and the tier cut points of past enrolments, one row each."""
    scales = scaling_table(past)
    return scales, tier_thresholds(add_components(past))


def score_with(new: DataFrame, scales: DataFrame, cuts: DataFrame) -> DataFrame:
    """Score new enrolments with learned scales and cut points; one row per distinct enrolment.

    A row's score depends on the row and the learned values alone. Cut points learned from no
    row give no output.
    """
    learned = cuts.select(F.col("n_scores") > 0).scalar()
    scored = assign_tiers(add_components(new.where(learned), scales=scales), cuts)
    return scored.select("code_module", "code_presentation", "id_student",
                         *[comp.name for comp in RISK_COMPONENTS], "risk_score_total",
                         "risk_tier").distinct()

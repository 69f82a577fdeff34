"""Dashboard tables that combine products: the cohort overview and the intervention list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.config import COHORT, ENROLMENT, RISK_COMPONENTS
from cohortscope.functions.numeric import ratio
from cohortscope.operators.joins import broadcast_if_small
from cohortscope.session import checkpoint_dir

_LOCAL_BITS = 33


def rank_within_groups(
    df: DataFrame, groups: list[str], order: list[Column], name: str = "rank"
) -> DataFrame:
    """Number rows 1, 2, ... within each group in the given total order, without gathering a
    group into one task.

    Rows are range-partitioned on (groups, order) and sorted within partitions; each row's
    position inside its partition comes from ``monotonically_increasing_id`` (partition index
    in the high bits, position in the low bits). Per-partition row counts and per-group first
    positions are aggregates with one row per partition or group, so they are broadcast back.
    ``order`` must make the ordering total (ties broken by a key), so positions do not depend
    on the order rows arrive in. The numbered rows are checkpointed, so the three readers of
    the positions see one computation of them.
    """
    keys = [F.col(g).asc() for g in groups] + order
    sorted_rows = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    indexed = sorted_rows.withColumn("_mid", mid).withColumns({
        "_part": F.shiftright(F.col("_mid"), _LOCAL_BITS),
        "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    })
    checkpoint_dir(df.sparkSession)
    indexed = indexed.checkpoint(eager=True)
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    placed = indexed.join(F.broadcast(offsets), "_part", "inner").withColumn(
        "_pos", F.col("_offset") + F.col("_local"))
    starts = placed.groupBy(*groups).agg(F.min("_pos").alias("_start"))
    ranked = placed.join(broadcast_if_small(starts), groups, "inner").withColumn(
        name, (F.col("_pos") - F.col("_start") + 1).cast("int"))
    return ranked.drop("_mid", "_part", "_local", "_offset", "_pos", "_start")


def top_component(components=RISK_COMPONENTS) -> Column:
    """Name of the component with the largest share of its maximum points (first on ties)."""
    best_name, best_value = None, None
    for comp in components:
        value = F.coalesce(F.col(comp.name) / F.lit(comp.points), F.lit(float("-inf")))
        if best_name is None:
            best_name, best_value = F.lit(comp.name), value
        else:
            better = value > best_value
            best_name = F.when(better, F.lit(comp.name)).otherwise(best_name)
            best_value = F.when(better, value).otherwise(best_value)
    return best_name


def high_risk_watchlist(risk: DataFrame) -> DataFrame:
    """High-tier enrolments per cohort ranked by score (then id), with the main reason."""
    high = risk.where(F.col("risk_tier") == "High").distinct()
    ranked = rank_within_groups(
        high, COHORT, [F.col("risk_score_total").desc(), F.col("id_student").asc()])
    return ranked.select(
        *COHORT, "rank", "id_student", "risk_score_total",
        top_component().alias("top_component"), "early_total_clicks",
        "has_early_assessment")


def cohort_overview(
    courses: DataFrame,
    student_info: DataFrame,
    funnel: DataFrame,
    risk: DataFrame,
    student_vle: DataFrame,
) -> DataFrame:
    """One row per course run: size, funnel counts, High share and click volume."""
    sizes = student_info.select(*ENROLMENT).distinct().groupBy(*COHORT).agg(
        F.count(F.lit(1)).alias("n_enrolments"))
    high = risk.groupBy(*COHORT).agg(
        F.avg(F.when(F.col("risk_tier") == "High", 1.0).otherwise(0.0)).alias(
            "high_risk_share"))
    clicks = student_vle.groupBy(*COHORT).agg(
        F.sum("sum_click").cast("long").alias("total_clicks"))
    out = (courses.select(*COHORT, "module_presentation_length")
           .join(sizes, COHORT, "left")
           .join(funnel.select(*COHORT, "n_registered", "n_passed"), COHORT, "left")
           .join(high, COHORT, "left")
           .join(clicks, COHORT, "left")
           .fillna(0, subset=["n_enrolments", "n_registered", "n_passed", "total_clicks"]))
    return out.select(
        *COHORT, "module_presentation_length", "n_enrolments", "n_registered", "n_passed",
        "high_risk_share", "total_clicks",
        ratio("total_clicks", "n_enrolments").alias("clicks_per_enrolment"))

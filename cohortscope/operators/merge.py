"""Keyed merges: upserts and incremental early click features.

Early click features need distinct days and resources, which do not add up across batches
as plain counts. The stored state therefore keeps, per enrolment, the click total and the
sets of early days and resources; the sets are bounded by the window's days and by the
cohort's resources, so merging a batch never rereads old clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.config import EARLY_CUTOFF_DAY, ENROLMENT
from cohortscope.schemas import EARLY_VLE_FEATURES, conform

CLICK_STATE = T.StructType([
    T.StructField("id_student", T.LongType()),
    T.StructField("code_module", T.StringType()),
    T.StructField("code_presentation", T.StringType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("days", T.ArrayType(T.LongType())),
    T.StructField("sites", T.ArrayType(T.LongType())),
])


def upsert(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``changes`` replace target rows with the same key; new keys are inserted.

    Repeated change rows count once; applying the same changes again gives the same table.
    """
    changes = changes.select(*target.columns).distinct()
    kept = target.join(changes.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(changes)


def click_state(clicks: DataFrame, cutoff_day: int = EARLY_CUTOFF_DAY) -> DataFrame:
    """Per-enrolment state of a batch of click rows dated up to the cutoff."""
    early = clicks.where(F.col("date") <= cutoff_day)
    return early.groupBy(*ENROLMENT).agg(
        F.sum("sum_click").cast("long").alias("clicks"),
        F.collect_set("date").alias("days"),
        F.collect_set("id_site").alias("sites"))


def merge_click_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch's state into the stored state by enrolment key."""
    a, b = state.alias("a"), batch.alias("b")
    on = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in ENROLMENT]
    empty = F.array().cast(T.ArrayType(T.LongType()))
    joined = a.join(b, on, "full")
    return joined.select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in ENROLMENT],
        (F.coalesce(F.col("a.clicks"), F.lit(0)) + F.coalesce(F.col("b.clicks"), F.lit(0)))
        .cast("long").alias("clicks"),
        F.array_union(F.coalesce(F.col("a.days"), empty), F.coalesce(F.col("b.days"), empty))
        .alias("days"),
        F.array_union(F.coalesce(F.col("a.sites"), empty),
                      F.coalesce(F.col("b.sites"), empty)).alias("sites"))


def features_from_state(state: DataFrame) -> DataFrame:
    """Early click features of the stored state (same columns as ``early_vle_features``)."""
    return conform(state.select(
        *ENROLMENT, F.col("clicks").alias("early_total_clicks"),
        F.size("days").cast("long").alias("early_active_days"),
        F.size("sites").cast("long").alias("early_resources_accessed")), EARLY_VLE_FEATURES)

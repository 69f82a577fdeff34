"""Jobs that keep keyed tables current by merging batches of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscope.config import ENROLMENT
from cohortscope.operators import merge
from cohortscope.sources.store import VersionedTable


def apply_click_batches(
    spark: SparkSession, batches: list[tuple[str, DataFrame]], store_dir: str
) -> DataFrame:
    """Merge click batches, in order, into the keyed early-feature state under
    ``store_dir``, and return the features after the last batch.

    A batch whose id is already recorded is skipped, so a repeated batch is a no-op and a
    stopped run resumes at the first unapplied batch. Each version is written once and
    made visible by a rename, so a stop never leaves a half-written state.
    """
    table = VersionedTable(spark, store_dir)
    for batch_id, clicks in batches:
        if batch_id in table.applied():
            continue
        state = table.current()
        if state is None:
            state = spark.createDataFrame([], merge.CLICK_STATE)
        table.commit(merge.merge_click_state(state, merge.click_state(clicks)), batch_id)
    current = table.current()
    if current is None:
        current = spark.createDataFrame([], merge.CLICK_STATE)
    return merge.features_from_state(current)


def apply_registration_changes(
    spark: SparkSession, table_dir: str, initial: DataFrame, changes: DataFrame, change_id: str
) -> DataFrame:
    """Upsert ``changes`` into the registration table under ``table_dir`` by enrolment key.

    ``initial`` seeds the table when it does not exist yet. The merged table becomes the new
    current version; a change id already applied is not applied again.
    """
    table = VersionedTable(spark, table_dir)
    if table.current() is None:
        table.commit(initial, "initial")
    if change_id not in table.applied():
        table.commit(merge.upsert(table.current(), changes, ENROLMENT), change_id)
    return table.current()

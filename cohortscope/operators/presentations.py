"""What earlier presentations of the courses tell about a later one: whether its students look
alike, and how well a model learned from the earlier ones serves them.

Presentations follow each other in the order of their names. The first one has nothing before it, so
it is never the new one.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.config import RISK_COMPONENTS
from cohortscope.operators.joins import broadcast_if_small
from cohortscope.operators.modeling import (IMPUTED_FEATURES, classifier_frame, dropout_pipeline,
                                            heldout_auc)
from cohortscope.session import checkpoint_dir


def early_feature_drift(risk: DataFrame) -> DataFrame:
    """Per presentation and input of the risk score, how far its values lie from those of all
    earlier presentations: the largest difference between the two shares of values up to a point.

    Enrolments are first counted per value. Days, ranks, click sums and means of a few marks have
    few different values, so the running shares are taken over small tables.
    """
    checkpoint_dir(risk.sparkSession)
    features = F.explode(F.array(*[
        F.struct(F.lit(c.source).alias("feature"), F.col(c.source).cast("double").alias("value"))
        for c in RISK_COMPONENTS])).alias("_of")
    counts = (risk.distinct().select(F.col("code_presentation").alias("_from"), features)
              .groupBy("_from", "_of.feature", "_of.value").count().checkpoint())
    first = counts.agg(F.min("_from")).first()[0]
    later = (counts.select(F.col("_from").alias("code_presentation")).distinct()
             .where(F.col("code_presentation") > F.lit(first)))
    own, known = F.col("_from") == F.col("code_presentation"), F.col("value").isNotNull()

    group = ["code_presentation", "feature"]
    values = (counts.join(broadcast_if_small(later), F.col("_from") <= F.col("code_presentation"))
              .groupBy(*group, "value")
              .agg(F.sum(F.when(own, F.col("count")).otherwise(0)).alias("new"),
                   F.sum(F.when(own, 0).otherwise(F.col("count"))).alias("past")))
    everything = Window.partitionBy(*group)
    up_to = everything.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)

    def share_up_to(side: str) -> Column:
        of = F.when(known, F.col(side))
        return F.try_divide(F.sum(of).over(up_to), F.sum(of).over(everything))

    def n_known(side: str) -> Column:
        return F.coalesce(F.sum(F.when(known, F.col(side))), F.lit(0)).cast("long")

    return (values.withColumn("apart", F.abs(share_up_to("new") - share_up_to("past")))
            .groupBy(*group)
            .agg(n_known("new").alias("n_new"), n_known("past").alias("n_past"),
                 (1 - n_known("new") / F.sum("new")).alias("missing_new"),
                 (1 - n_known("past") / F.sum("past")).alias("missing_past"),
                 F.max("apart").alias("distance")))


def dropout_model_backtest(risk: DataFrame) -> DataFrame:
    """Per presentation, how well the dropout model would have served had it been learned from the
    earlier ones alone, next to the risk score.

    The features are stored once. Each model is then fitted and judged by distributed passes over
    them, and only its figures reach the driver.
    """
    spark = risk.sparkSession
    checkpoint_dir(spark)
    frame = classifier_frame(risk).withColumn(
        "label", F.col("did_not_complete").cast("double")).checkpoint()
    names = sorted(row[0] for row in frame.select("code_presentation").distinct().collect())
    results = []
    for name in names[1:]:
        train = frame.where(F.col("code_presentation") < name)
        known = train.agg(F.count("*").alias("n"), *[
            F.count(f"{feature}_value").alias(f"{feature}_value") for feature in IMPUTED_FEATURES
        ]).first().asDict()
        # A feature that no earlier enrolment has can teach nothing, and has no median.
        unknown = [column for column, n in known.items() if n == 0]
        model = dropout_pipeline().fit(train.fillna(0.0, unknown))
        scored = model.transform(
            frame.where(F.col("code_presentation") == name).fillna(0.0, unknown)
        ).select("label", "risk_score_total",
                 vector_to_array("probability")[1].alias("probability")).checkpoint()
        figures = scored.agg(F.count("*"), F.avg("label"), F.avg("probability")).first()
        results.append((name, known["n"], *figures, heldout_auc(scored, "probability"),
                        heldout_auc(scored, "risk_score_total")))
    return spark.createDataFrame(
        results, "code_presentation string, n_train bigint, n_test bigint, non_completion_rate "
                 "double, mean_probability double, auc_model double, auc_score double")

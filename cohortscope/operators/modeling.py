"""Learned models over the day-30 features: a dropout classifier, calibrated risk weights and
engagement-profile clusters.

Every model is fitted with Spark MLlib, so training is distributed: each optimiser step is one
pass of partial gradient (or distance) sums over the partitions, and only the coefficient
vector or the ``k`` cluster centres come back to the driver. Train and test rows are split by
a hash of the enrolment key, not by ``rand``: the split is the same however the data is
partitioned and whichever task recomputes it after an executor is lost, and repeated rows of
one enrolment always fall on the same side.

Rows are one per enrolment. The frames the models train on are checkpointed to the shared
checkpoint folder first, which cuts their lineage back to the click log before the optimiser
reads them many times.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.config import CANONICAL_RESULTS, ENROLMENT, RISK_COMPONENTS
from cohortscope.functions.numeric import round_half_even
from cohortscope.session import checkpoint_dir

# Share of enrolments held out from training, and the seed of the hash that picks them.
TEST_FRACTION = 0.2
SPLIT_SEED = 20_240_901
# Resolution of the hash split: an enrolment is held out when its bucket is below
# TEST_FRACTION * SPLIT_BUCKETS.
SPLIT_BUCKETS = 10_000

# Day-30 features of the dropout classifier. Full-course results (final scores, total
# submissions) are never features: they are not known on day 30.
COUNT_FEATURES = (
    "early_active_days", "early_resources_accessed", "early_assessments_submitted",
    "early_fails", "has_early_assessment", "is_repeat_attempt", "studied_credits",
)
# Features that may be missing: filled with the median of the training rows, and each gets
# a 0/1 column marking where it was missing.
IMPUTED_FEATURES = (
    "early_avg_score", "early_avg_days_late", "imd_rank", "age_rank", "education_rank",
    "date_registration", "num_of_prev_attempts",
)


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def split_column(keys=ENROLMENT, test_fraction: float = TEST_FRACTION,
                 seed: int = SPLIT_SEED) -> Column:
    """``"test"`` for a stable ``test_fraction`` of keys, ``"train"`` for the rest."""
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed)), F.lit(SPLIT_BUCKETS))
    return F.when(bucket < F.lit(int(round(test_fraction * SPLIT_BUCKETS))),
                  F.lit("test")).otherwise(F.lit("train"))


def labelled(final_result: str = "final_result") -> Column:
    """True where the cleaned final result is one of the four known outcomes."""
    return F.col(final_result).isin(list(CANONICAL_RESULTS))


def heldout_auc(scored: DataFrame, score: str, label: str = "label") -> float | None:
    """Exact area under the ROC curve of ``score`` for ``label`` (0/1) on ``scored``.

    Uses MLlib's evaluator without down-sampling: a distributed sort of the distinct scores
    and per-partition running counts, so no step holds all rows in one task. ``None`` when
    one of the classes is absent.
    """
    counts = scored.agg(F.sum(F.col(label)).alias("pos"),
                        F.count(F.col(label)).alias("n")).first()
    if counts["n"] == 0 or counts["pos"] in (0, counts["n"]):
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(scored.select(F.col(score).cast("double").alias(score),
                                            F.col(label).cast("double").alias(label)))


# -- dropout classifier ----------------------------------------------------------------------

def classifier_frame(risk: DataFrame) -> DataFrame:
    """One row per enrolment of the risk export with the classifier's raw features, a
    ``label`` (NULL for unknown outcomes), the split, and 0/1 missing-value markers."""
    first = risk.dropDuplicates(ENROLMENT)
    cols = {
        "label": F.when(labelled(), F.col("did_not_complete").cast("double")),
        "split": split_column(),
        "log_early_clicks": F.log1p(F.col("early_total_clicks").cast("double")),
        "is_female": (F.col("gender") == "F").cast("double"),
        "has_disability": (F.col("disability") == "Y").cast("double"),
    }
    for name in IMPUTED_FEATURES:
        cols[f"{name}_missing"] = F.col(name).isNull().cast("double")
        cols[f"{name}_value"] = F.col(name).cast("double")
    for name in COUNT_FEATURES:
        cols[f"{name}_value"] = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    return first.withColumns(cols).select(
        *ENROLMENT, "final_result", "did_not_complete", "risk_score_total", *cols.keys())


def feature_names() -> list[str]:
    imputed = [f"{n}_value" for n in IMPUTED_FEATURES]
    return ["log_early_clicks", "is_female", "has_disability",
            *[f"{n}_value" for n in COUNT_FEATURES],
            *imputed, *[f"{n}_missing" for n in IMPUTED_FEATURES]]


def dropout_pipeline(reg_param: float = 0.001, max_iter: int = 100) -> Pipeline:
    """Median imputation, feature assembly and an L2-regularised logistic regression
    (features standardised inside the optimiser)."""
    imputed = [f"{n}_value" for n in IMPUTED_FEATURES]
    imputer = Imputer(strategy="median", inputCols=imputed,
                      outputCols=[f"{c}_filled" for c in imputed])
    names = [f"{c}_filled" if c in imputed else c for c in feature_names()]
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                            regParam=reg_param, elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[imputer, assembler, lr])


def fit_dropout_model(risk: DataFrame, reg_param: float = 0.001):
    """The checkpointed classifier frame, its labelled training rows and the fitted pipeline."""
    frame = _checkpointed(classifier_frame(risk))
    train = frame.where((F.col("split") == "train") & F.col("label").isNotNull())
    if train.isEmpty():
        raise ValueError("no training enrolment with a known outcome")
    return frame, train, dropout_pipeline(reg_param).fit(train)


def _feature_label(column: str) -> str:
    for suffix in ("_value_filled", "_value"):
        if column.endswith(suffix):
            return column[: -len(suffix)]
    return column


def dropout_model_coefficients(risk: DataFrame, reg_param: float = 0.001) -> DataFrame:
    """The fitted dropout model explained: one row per day-30 feature with its coefficient
    (log-odds per unit), the training standard deviation of the (imputed) feature, the
    coefficient per standard deviation and the odds ratio of a one-deviation increase, plus
    the intercept. Only the coefficient vector comes back from the fit."""
    _, train, model = fit_dropout_model(risk, reg_param)
    imputer, assembler, lr = model.stages
    names = assembler.getInputCols()
    spread = imputer.transform(train).agg(*[F.stddev_samp(c).alias(c) for c in names]).first()
    rows = []
    for i, name in enumerate(names):
        coef = float(lr.coefficients[i])
        sd = float(spread[name]) if spread[name] is not None else None
        per_sd = coef * sd if sd is not None else None
        rows.append((i + 1, _feature_label(name), coef, sd, per_sd))
    out = risk.sparkSession.createDataFrame(
        rows, "position int, feature string, coefficient double, feature_sd double, "
              "coefficient_per_sd double")
    return out.select(
        "position", "feature", "coefficient", "feature_sd", "coefficient_per_sd",
        F.exp("coefficient_per_sd").alias("odds_ratio_per_sd"),
        F.lit(float(lr.intercept)).alias("intercept"))


def dropout_classifier(risk: DataFrame, reg_param: float = 0.001) -> DataFrame:
    """Probability of not completing (Withdrawn or Fail) for every enrolment, from its day-30
    features, with the area under the ROC curve on the held-out enrolments.

    Trained on the labelled ``train`` enrolments; every enrolment is scored, including those
    with an unknown outcome (``split`` = ``unlabelled``).
    """
    frame, _, model = fit_dropout_model(risk, reg_param)
    scored = model.transform(frame).withColumn(
        "p_not_complete", vector_to_array("probability")[1])
    test = scored.where((F.col("split") == "test") & F.col("label").isNotNull())
    auc = heldout_auc(test, "p_not_complete")
    split = F.when(F.col("label").isNull(), F.lit("unlabelled")).otherwise(F.col("split"))
    return scored.select(
        *ENROLMENT, "final_result",
        F.col("label").cast("int").alias("did_not_complete"),
        split.alias("split"),
        F.col("p_not_complete"),
        (F.col("p_not_complete") >= 0.5).cast("int").alias("predicted_not_complete"),
        F.lit(auc).cast("double").alias("heldout_auc"))


# -- calibrated risk weights -----------------------------------------------------------------

def component_frame(risk: DataFrame) -> DataFrame:
    """Per labelled enrolment, each risk component as a share of its hand-set points
    (0 = no risk, 1 = full points; missing counts as 0, as in the total), the hand-set
    total, the label and the split."""
    first = risk.dropDuplicates(ENROLMENT).where(labelled())
    shares = [
        (F.coalesce(F.col(c.name), F.lit(0.0)) / F.lit(c.points)).alias(f"{c.name}_share")
        for c in RISK_COMPONENTS]
    return first.select(
        *ENROLMENT, *shares, "risk_score_total",
        F.col("did_not_complete").cast("double").alias("label"),
        split_column().alias("split"))


def risk_weight_calibration(risk: DataFrame, reg_param: float = 0.0) -> DataFrame:
    """Fit the six component weights to observed non-completion.

    A logistic regression of non-completion on the six component shares, with every
    coefficient bounded below by 0 so each component can only add risk, is fitted on the
    ``train`` enrolments. Calibrated points are the coefficients rescaled to sum to 100, so
    they replace the hand-set points of the same 0-100 score. Because a component whose
    shares sit in a narrow band (e.g. clicks scaled against one extreme account) needs a large
    coefficient to matter, each row also gives the training standard deviation of the share
    and the coefficient per standard deviation, which compares components fairly. The
    held-out enrolments give the ROC area of the hand-set total and of the calibrated total.
    One row per component.
    """
    frame = _checkpointed(component_frame(risk))
    share_cols = [f"{c.name}_share" for c in RISK_COMPONENTS]
    assembled = VectorAssembler(inputCols=share_cols, outputCol="features").transform(frame)
    train = assembled.where(F.col("split") == "train")
    n = len(share_cols)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=200, regParam=reg_param,
        elasticNetParam=0.0, standardization=False,
        lowerBoundsOnCoefficients=Matrices.dense(1, n, [0.0] * n))
    model = lr.fit(train)
    coefs = [float(x) for x in model.coefficients]
    spread = train.agg(*[F.stddev_samp(c).alias(c) for c in share_cols]).first()
    sds = [float(spread[c]) if spread[c] is not None else None for c in share_cols]
    total = sum(coefs)
    calibrated = [100.0 * c / total if total > 0 else 100.0 / n for c in coefs]

    points = F.lit(0.0)
    for col, pts in zip(share_cols, calibrated):
        points = points + F.col(col) * F.lit(pts)
    test = assembled.where(F.col("split") == "test").withColumn("calibrated_total", points)
    auc_hand = heldout_auc(test, "risk_score_total")
    auc_fit = heldout_auc(test, "calibrated_total")
    counts = frame.groupBy().pivot("split", ["train", "test"]).count().first()

    spark = risk.sparkSession
    rows = [(i + 1, c.name, c.source, float(c.points), coefs[i], calibrated[i], sds[i],
             coefs[i] * sds[i] if sds[i] is not None else None)
            for i, c in enumerate(RISK_COMPONENTS)]
    out = spark.createDataFrame(
        rows, "position int, component string, source string, hand_set_points double, "
              "coefficient double, calibrated_points double, share_sd double, "
              "coefficient_per_sd double")
    return out.select(
        "position", "component", "source", "hand_set_points", "coefficient",
        "share_sd", "coefficient_per_sd",
        round_half_even(F.col("calibrated_points"), 2).alias("calibrated_points"),
        F.lit(float(model.intercept)).alias("intercept"),
        F.lit(auc_hand).cast("double").alias("heldout_auc_hand_set"),
        F.lit(auc_fit).cast("double").alias("heldout_auc_calibrated"),
        F.lit(counts["train"] or 0).cast("long").alias("n_train"),
        F.lit(counts["test"] or 0).cast("long").alias("n_test"))


# -- engagement clusters ---------------------------------------------------------------------

def profile_shares(week_vectors: DataFrame) -> DataFrame:
    """Active enrolments of ``week_vectors`` with each week's share of their clicks as an
    MLlib vector: the shape of the profile, independent of its volume."""
    total = F.col("total_clicks").cast("double")
    shares = F.transform("weekly_clicks", lambda x: x.cast("double") / total)
    return (week_vectors.where(F.col("total_clicks") > 0)
            .select(*ENROLMENT, "total_clicks", "weekly_clicks",
                    array_to_vector(shares).alias("shape")))


def engagement_clusters(
    week_vectors: DataFrame, k: int = 5, seed: int = 42, first_week: int = -3,
) -> DataFrame:
    """Cluster enrolments by the shape of their weekly click profile with k-means.

    Each active enrolment's weekly clicks become shares of its total, clustered with MLlib
    k-means (k-means|| start, fixed seed). Clusters are numbered 0 to k-1 by the centre of
    mass of their centre profile, earliest first, so cluster 0 is the pattern whose clicks
    come earliest (typically early drop-off). Enrolments with no clicks in the range get
    cluster -1. Also reported: total clicks, weeks with clicks, the busiest week and the
    distance to the assigned centre.
    """
    active = _checkpointed(profile_shares(week_vectors))
    if active.isEmpty():
        return week_vectors.select(
            *ENROLMENT, F.lit(-1).alias("cluster"),
            F.col("total_clicks").cast("long").alias("total_clicks"),
            F.lit(0).alias("active_weeks"), F.lit(None).cast("int").alias("peak_week"),
            F.lit(None).cast("double").alias("distance_to_centre"))
    model = KMeans(featuresCol="shape", predictionCol="raw_cluster", k=k, seed=seed,
                   maxIter=50, initMode="k-means||").fit(active)
    centres = model.clusterCenters()
    n_weeks = len(centres[0]) if centres else 0
    weeks = [first_week + i for i in range(n_weeks)]

    def centre_of_mass(c) -> float:
        mass = float(sum(c))
        return sum(w * float(v) for w, v in zip(weeks, c)) / mass if mass else 0.0

    order = sorted(range(len(centres)), key=lambda i: (centre_of_mass(centres[i]), i))
    relabel = {raw: new for new, raw in enumerate(order)}
    mapping = F.create_map(*[x for raw, new in relabel.items()
                             for x in (F.lit(raw), F.lit(new))])
    centre_arrays = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])

    assigned = model.transform(active).withColumn("shape_arr", vector_to_array("shape"))
    centre = F.element_at(centre_arrays, F.col("raw_cluster") + 1)
    sq = F.aggregate(F.zip_with("shape_arr", centre, lambda a, b: (a - b) * (a - b)),
                     F.lit(0.0), lambda acc, x: acc + x)
    clustered = assigned.select(
        *ENROLMENT, F.element_at(mapping, F.col("raw_cluster")).alias("cluster"),
        F.sqrt(sq).alias("distance_to_centre"))

    active_weeks = F.size(F.filter("weekly_clicks", lambda x: x > 0))
    peak = F.array_position("weekly_clicks", F.array_max("weekly_clicks"))
    base = week_vectors.select(
        *ENROLMENT, F.col("total_clicks").cast("long").alias("total_clicks"),
        active_weeks.cast("int").alias("active_weeks"),
        F.when(F.col("total_clicks") > 0, peak - 1 + first_week).cast("int").alias("peak_week"))
    out = base.join(clustered, ENROLMENT, "left")
    return out.select(
        *ENROLMENT, F.coalesce("cluster", F.lit(-1)).cast("int").alias("cluster"),
        "total_clicks", "active_weeks", "peak_week", "distance_to_centre")


def cluster_profiles(clusters: DataFrame, week_vectors: DataFrame, outcomes: DataFrame,
                     first_week: int = -3) -> DataFrame:
    """Per cluster: enrolments, mean total clicks, the mean weekly clicks as a list (the
    profile to chart) and the non-completion rate among enrolments with a known outcome.

    The mean profile is averaged per (cluster, week) from exploded weekly values, so each
    group holds one value per enrolment and week, and only k lists of fixed length are built.
    """
    per_cluster = (clusters.join(outcomes, ENROLMENT, "left").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_enrolments"),
        F.avg("total_clicks").alias("mean_total_clicks"),
        F.avg("did_not_complete").alias("did_not_complete_rate")))
    weekly = (clusters.select(*ENROLMENT, "cluster")
              .join(week_vectors.select(*ENROLMENT, F.posexplode("weekly_clicks")), ENROLMENT)
              .groupBy("cluster", "pos").agg(F.avg("col").alias("mean_clicks")))
    profile = weekly.groupBy("cluster").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "mean_clicks"))),
                    lambda e: e.getField("mean_clicks")).alias("mean_weekly_clicks"))
    return per_cluster.join(profile, "cluster", "left").select(
        "cluster", "n_enrolments", "mean_total_clicks", "did_not_complete_rate",
        "mean_weekly_clicks").orderBy("cluster")

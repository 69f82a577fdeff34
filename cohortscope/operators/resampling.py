"""Bootstrap confidence intervals for the tier cut points of the risk score.

Resampling enrolments with replacement is done as a Poisson bootstrap: in each replicate every
row is drawn Poisson(1) times, independently. Rows with the same score are interchangeable for
a quantile, and a sum of ``n`` independent Poisson(1) draws is one Poisson(``n``) draw, so a
replicate is fully described by one Poisson(``n_v``) count per distinct score ``v`` with ``n_v``
rows. The work after one histogram pass is therefore ``distinct scores x replicates``, not
``rows x replicates``: the score is rounded to 0.1 on 0-100, so at most 1,001 values, at any
data size.

Each count is drawn with its own generator seeded by (seed, replicate, score), so the draws do
not depend on partitioning and a task recomputed after an executor is lost draws the same
counts. Quantiles of each replicate are read off running counts in a window per replicate
(one row per distinct score).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.config import TIER_QUANTILES
from cohortscope.functions.numeric import round_half_even
from cohortscope.session import checkpoint_dir

DEFAULT_REPLICATES = 200
DEFAULT_SEED = 7
# Scores are rounded to this many places before the histogram, which bounds the number of
# distinct values (1,001 for a 0-100 score at one place).
SCORE_PLACES = 1


def score_histogram(scored: DataFrame, column: str = "risk_score_total",
                    places: int = SCORE_PLACES) -> DataFrame:
    """Rows per distinct (rounded, non-null) score: ``value``, ``n``."""
    value = round_half_even(F.col(column).cast("double"), places)
    return (scored.where(F.col(column).isNotNull()).groupBy(value.alias("value"))
            .agg(F.count(F.lit(1)).alias("n")))


def _poisson_counts(seed: int):
    def draw(batches):
        for pdf in batches:
            counts = np.empty(len(pdf), dtype=np.int64)
            reps = pdf["replicate"].to_numpy()
            keys = pdf["value_key"].to_numpy()
            lams = pdf["n"].to_numpy()
            for i in range(len(pdf)):
                rng = np.random.default_rng([seed, int(reps[i]), int(keys[i])])
                counts[i] = rng.poisson(float(lams[i]))
            yield pd.DataFrame({"replicate": reps, "value": pdf["value"].to_numpy(),
                                "count": counts})
    return draw


def replicate_counts(histogram: DataFrame, n_replicates: int = DEFAULT_REPLICATES,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Per replicate (0 to ``n_replicates - 1``) and distinct score, the Poisson draw of how
    many times that score's rows appear; replicate -1 is the original data."""
    keyed = histogram.withColumns({
        "value_key": F.xxhash64(F.col("value")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)),
        "replicate": F.explode(F.sequence(F.lit(0), F.lit(n_replicates - 1))),
    }).select("replicate", "value", "value_key", "n")
    # The histogram is tiny, so spread the draws by replicate over an explicit number of
    # tasks (an explicit count is kept by adaptive execution) instead of one Python worker.
    slices = max(1, min(n_replicates, histogram.sparkSession.sparkContext.defaultParallelism))
    keyed = keyed.repartition(slices, "replicate")
    drawn = keyed.mapInPandas(_poisson_counts(seed),
                              "replicate int, value double, count long")
    original = histogram.select(F.lit(-1).alias("replicate"), "value",
                                F.col("n").cast("long").alias("count"))
    return original.unionByName(drawn)


def weighted_quantiles(counts: DataFrame, quantiles=TIER_QUANTILES) -> DataFrame:
    """Per replicate the interpolated quantiles of the multiset where each ``value`` appears
    ``count`` times: position ``q * (N - 1)`` in sorted order, linear between neighbours, as
    for the exact cut points. Columns ``replicate``, ``n_rows`` and ``q0``, ``q1``, ..."""
    kept = counts.where(F.col("count") > 0)
    by_rep = Window.partitionBy("replicate")
    running = by_rep.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = kept.withColumns({"total": F.sum("count").over(by_rep),
                               "cum": F.sum("count").over(running)})
    aggs = [F.first("total").alias("n_rows")]
    for i, q in enumerate(quantiles):
        h = F.lit(q) * (F.col("total") - 1)
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("total") - 1)
        ranked = ranked.withColumns({f"_h{i}": h, f"_lo{i}": lo, f"_hi{i}": hi})
        aggs += [F.min(F.when(F.col("cum") > F.col(f"_lo{i}"), F.col("value"))).alias(f"_xl{i}"),
                 F.min(F.when(F.col("cum") > F.col(f"_hi{i}"), F.col("value"))).alias(f"_xh{i}"),
                 F.first(F.col(f"_h{i}") - F.col(f"_lo{i}")).alias(f"_f{i}")]
    per_rep = ranked.groupBy("replicate").agg(*aggs)
    outs = [(F.col(f"_xl{i}") + F.col(f"_f{i}") * (F.col(f"_xh{i}") - F.col(f"_xl{i}")))
            .alias(f"q{i}") for i in range(len(quantiles))]
    return per_rep.select("replicate", "n_rows", *outs)


def threshold_bootstrap(
    scored: DataFrame, column: str = "risk_score_total",
    n_replicates: int = DEFAULT_REPLICATES, seed: int = DEFAULT_SEED,
    confidence: float = 0.95, quantiles=TIER_QUANTILES,
) -> DataFrame:
    """Percentile-bootstrap intervals of the tier cut points.

    One row per cut point: its name (``p33``, ``p66``), the quantile, the estimate on the data
    itself, the lower and upper ends of the ``confidence`` interval (quantiles of the
    replicate values), the bootstrap standard error, the mean replicate value and the number
    of replicates.
    """
    if n_replicates < 2:
        raise ValueError("need at least two replicates")
    if not 0.0 < confidence < 1.0:
        raise ValueError("confidence must lie strictly between 0 and 1")
    hist = score_histogram(scored, column)
    per_rep = weighted_quantiles(replicate_counts(hist, n_replicates, seed), quantiles)
    # Both cut points read the replicate table; store it once in the checkpoint folder.
    checkpoint_dir(scored.sparkSession)
    per_rep = per_rep.checkpoint(eager=True)
    alpha = (1.0 - confidence) / 2.0
    rows = []
    for i, q in enumerate(quantiles):
        name = f"p{int(round(q * 100))}"
        boot = F.when(F.col("replicate") >= 0, F.col(f"q{i}"))
        rows.append(per_rep.agg(
            F.lit(name).alias("threshold"), F.lit(float(q)).alias("quantile"),
            F.max(F.when(F.col("replicate") == -1, F.col(f"q{i}"))).alias("estimate"),
            F.percentile(boot, F.lit(alpha)).alias("ci_lower"),
            F.percentile(boot, F.lit(1.0 - alpha)).alias("ci_upper"),
            F.stddev_samp(boot).alias("std_error"),
            F.avg(boot).alias("bootstrap_mean"),
            F.count(boot).cast("int").alias("n_replicates"),
            F.lit(float(confidence)).alias("confidence")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


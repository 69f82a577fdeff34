"""Cohort engagement and early-warning analytics on Spark.

From enrolment, click and assessment tables the package builds cleaned learner records,
early-window features, gated conversion funnels, weekly engagement trends and an explainable
0-100 risk score with quantile tiers, plus data-quality reports and dashboard exports.
"""

# Part of the key of stored derived tables: bump when what a derived table holds changes,
# so a rerun after an upgrade does not reuse tables stored by an older release.
__version__ = "0.1.0"

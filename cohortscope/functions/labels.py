"""Column expressions that clean coded labels and turn ordinal bands into ranks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortscope.config import CANONICAL_RESULTS, NON_COMPLETION_RESULTS

# Deprivation deciles, most deprived first; a band's rank is its position (1-10).
IMD_BANDS = (
    "0-10%", "10-20%", "20-30%", "30-40%", "40-50%",
    "50-60%", "60-70%", "70-80%", "80-90%", "90-100%",
)
# Age bands, youngest first (ranks 1-3).
AGE_BANDS = ("0-35", "35-55", "55<=")
# Highest education, lowest first (ranks 1-5).
EDUCATION_LEVELS = (
    "No Formal quals",
    "Lower Than A Level",
    "A Level or Equivalent",
    "HE Qualification",
    "Post Graduate Qualification",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_band(c: str | Column) -> Column:
    """Trim a deprivation band and add the missing ``%`` to the ten bare bands.

    Other text passes through trimmed; NULL stays NULL.
    """
    trimmed = F.trim(_col(c))
    bare = [b.rstrip("%") for b in IMD_BANDS]
    return F.when(trimmed.isin(bare), F.concat(trimmed, F.lit("%"))).otherwise(trimmed)


def canonical_outcome(c: str | Column) -> Column:
    """Keep an exact canonical final result; anything else (NULL included) is ``Unknown``."""
    col = _col(c)
    return F.when(col.isin(list(CANONICAL_RESULTS)), col).otherwise(F.lit("Unknown"))


def ordinal_rank(c: str | Column, levels: tuple[str, ...]) -> Column:
    """1-based position of the exact label in ``levels``; NULL for any other label."""
    col = _col(c)
    expr = None
    for i, level in enumerate(levels, start=1):
        expr = (F.when(col == level, F.lit(i)) if expr is None
                else expr.when(col == level, F.lit(i)))
    return expr.cast("int")


def imd_rank(normalized_band: str | Column) -> Column:
    """Rank 1 (``0-10%``) to 10 (``90-100%``) of an already normalised band."""
    return ordinal_rank(normalized_band, IMD_BANDS)


def age_rank(c: str | Column) -> Column:
    return ordinal_rank(c, AGE_BANDS)


def education_rank(c: str | Column) -> Column:
    return ordinal_rank(c, EDUCATION_LEVELS)


def flag(condition: Column) -> Column:
    """A 0/1 integer flag; a NULL condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def non_completion(final_result: str | Column) -> Column:
    """1 when the (exact) final result is Withdrawn or Fail, else 0."""
    return flag(_col(final_result).isin(list(NON_COMPLETION_RESULTS)))

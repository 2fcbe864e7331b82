"""Prevalence measures of a county record: the ratio, its label and its map category.

Rounding follows the exact binary value of the double with ties to even. Spark's
``round`` and ``bround`` round the decimal text instead and disagree on values such as
0.15 or 0.35; ``format_number`` with a fixed pattern rounds the way we need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import presets
from .codes import _col


def round_exact(c, digits: int) -> Column:
    """A double rounded to ``digits`` places by its exact value, halves to even."""
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", _col(c), F.lit(pattern)).cast("double")


def prevalence(cases, pop, digits: int = 6) -> Column:
    """cases / pop rounded to ``digits`` places; NULL when either is NULL or pop is 0."""
    ratio = F.try_divide(_col(cases).cast("double"), _col(pop).cast("double"))
    ratio = F.when(_col(pop) != 0, ratio)
    return round_exact(ratio, digits)


def prevalence_label(prev) -> Column:
    """The prevalence rounded to one decimal, written with one decimal, then ' (-)'."""
    return F.concat(F.call_function("format_number", _col(prev), F.lit("0.0")), F.lit(presets.PREVALENCE_LABEL_SUFFIX))


def prevalence_category(prev, bounds=presets.CATEGORY_BOUNDS, labels=presets.CATEGORY_LABELS) -> Column:
    """'<1%' below the first bound, '1-5%' below the second, '>5%' otherwise; NULL stays NULL."""
    p = _col(prev)
    expr = F.when(p < bounds[0], labels[0])
    for bound, label in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(p < bound, label)
    return expr.when(p.isNotNull(), labels[-1])

"""Banding and rule-based labelling of values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.numeric import parse_whole
from tessera.functions.text import _col

# Rater age bands with inclusive ends: (lowest age, highest age, label).
AGE_GROUPS = [
    (None, 17, "Under 18"),
    (18, 24, "18-24"),
    (25, 34, "25-34"),
    (35, 44, "35-44"),
    (45, 49, "45-49"),
    (50, 55, "50-55"),
    (56, None, "56+"),
]

# Wide age bands of the per-movie pivot, lower bound inclusive and upper
# bound exclusive: (column suffix, from age, below age).
AGE_PIVOT_BANDS = [
    ("0_18", 0, 18),
    ("18_35", 18, 35),
    ("35_50", 35, 50),
    ("50_plus", 50, None),
]


def classify(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """The label of the first rule whose condition holds, else ``default``."""
    if not rules:
        return F.lit(default)
    cond, label = rules[0]
    expr = F.when(cond, F.lit(label))
    for cond, label in rules[1:]:
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def bucketize(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label i for ``edges[i-1] <= c < edges[i]``; ``labels`` has one more
    entry than ``edges``. Null stays null."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need len(edges) + 1 labels")
    v = _col(c)
    rules = [(v < e, lab) for e, lab in zip(edges, labels[:-1])]
    return F.when(v.isNotNull(), classify(rules, labels[-1]))


def age_years(age_text: Column | str) -> Column:
    """Age text without outer white space read as whole years, else null."""
    return parse_whole(age_text)


def age_group(years: Column | str, unknown: str = "Unknown") -> Column:
    """Age in whole years to its band label; null years give ``unknown``."""
    y = _col(years)
    rules = []
    for lo, hi, label in AGE_GROUPS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (y >= lo)
        if hi is not None:
            cond = cond & (y <= hi)
        rules.append((cond, label))
    return F.when(y.isNull(), F.lit(unknown)).otherwise(classify(rules, unknown))


def age_pivot_band(years: Column | str) -> Column:
    """Suffix of the wide age band holding ``years``; null outside every band."""
    y = _col(years)
    rules = []
    for suffix, lo, hi in AGE_PIVOT_BANDS:
        cond = y >= lo
        if hi is not None:
            cond = cond & (y < hi)
        rules.append((cond, suffix))
    return classify(rules, None)

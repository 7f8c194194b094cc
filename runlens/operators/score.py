"""Additive outlier scores and first-match cause labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.functions.columns import flag01


def score(conditions: list[Column]) -> Column:
    """Number of conditions that hold, as INT; NULL conditions count 0, so never NULL."""
    return reduce(lambda a, b: a + b, [flag01(c) for c in conditions]).cast("int")


def first_cause(causes: list[tuple[str, Column]]) -> Column:
    """Label of the first condition that holds, in order; NULL when none does.

    A NULL condition does not hold and falls through to the next one.
    """
    expr = None
    for label, cond in causes:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr

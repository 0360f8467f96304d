"""The linear fare model as column expressions.

The score is built as one left-to-right chain of products and sums with the weights as
double literals, so Spark evaluates it in whole-stage generated code and every engine
that adds in the same order gets the same bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareline.schemas import FARE_INTERCEPT, FARE_WEIGHTS, KELVIN_OFFSET


def kelvin_to_celsius(temp_k: Column) -> Column:
    """Kelvin minus 273.15, unrounded."""
    return temp_k - F.lit(KELVIN_OFFSET)


def linear_score(
    features: Sequence[Column],
    weights: Sequence[float] = FARE_WEIGHTS,
    intercept: float = FARE_INTERCEPT,
) -> Column:
    """``f1*w1 + f2*w2 + ... + fn*wn + intercept``, added left to right.

    Features are in Celsius where the model wants Celsius; null in, null out.
    """
    if len(features) != len(weights):
        raise ValueError(f"{len(features)} features for {len(weights)} weights")
    total = features[0] * F.lit(float(weights[0]))
    for feature, weight in zip(features[1:], weights[1:]):
        total = total + feature * F.lit(float(weight))
    return total + F.lit(float(intercept))


def clip_fare(score: Column) -> Column:
    """Floor at zero; no ceiling, no rounding, and a null score stays null."""
    return F.when(score < F.lit(0.0), F.lit(0.0)).otherwise(score)

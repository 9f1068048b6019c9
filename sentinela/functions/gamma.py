"""Quantiles of the gamma distribution."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def below(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The probability that a gamma variable of this ``shape``, rate 1, is at most ``x``, by its power series."""
    term = np.exp(shape * np.log(x) - x - np.array([math.lgamma(a + 1) for a in shape]))
    total, n = term.copy(), 0
    while (term > total * 1e-17).any():
        n += 1
        term = term * x / (shape + n)
        total += term
    return total


def quantile(shape: np.ndarray, share: float) -> np.ndarray:
    """The value that a gamma variable of this ``shape`` (1 or more), rate 1, stays below with probability ``share``.

    Halves an interval that surely holds it until no double lies between its ends.
    """
    low, high = np.full(len(shape), 1e-12), shape + 12 * np.sqrt(shape) + 30
    for _ in range(200):
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        less = below(shape, middle) < share
        low, high = np.where(less, middle, low), np.where(less, high, middle)
    return (low + high) / 2


def gamma_quantiles(shape: Column, shares: Sequence[float]) -> Column:
    """An array with the quantile of each of ``shares``, for rate 1; divide by the rate for others."""

    @F.pandas_udf("array<double>")
    def found(shapes: pd.Series) -> pd.Series:
        distinct, place = np.unique(shapes.to_numpy(float), return_inverse=True)
        return pd.Series(list(np.column_stack([quantile(distinct, s) for s in shares])[place]))

    return found(shape)

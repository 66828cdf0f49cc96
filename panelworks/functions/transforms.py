"""Invertible target transformations applied before standardization."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import exp, expm1, greatest, lit, log, log1p, when

# Softplus is approximated by the identity above this threshold.
SOFTPLUS_LINEAR_ABOVE = 20.0
# Softplus is strictly positive, so targets are clipped to this minimum before applying its inverse.
SOFTPLUS_FLOOR = 1e-6


class Transformation(NamedTuple):
    """A column transformation and its inverse."""

    forward: Callable[[Column], Column]
    backward: Callable[[Column], Column]


def inverse_softplus(value: Column) -> Column:
    """Apply inverse softplus, ``log(exp(x) - 1)``, mapping positive values to the real line."""
    transformed = log(expm1(greatest(value, lit(SOFTPLUS_FLOOR))))
    return when(value <= SOFTPLUS_LINEAR_ABOVE, transformed).otherwise(value)


def softplus(value: Column) -> Column:
    """Apply softplus, ``log(1 + exp(x))``, mapping real values to positive ones."""
    return when(value <= SOFTPLUS_LINEAR_ABOVE, log1p(exp(value))).otherwise(value)


IDENTITY = Transformation(lambda value: value, lambda value: value)
SOFTPLUS = Transformation(inverse_softplus, softplus)

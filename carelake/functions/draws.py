"""Deterministic pseudo-random numbers derived from a row's key.

``rand`` depends on partitioning and row order, so a retried task may produce different values.
Hashing the row's key gives the same values on every run, regardless of partitioning or order.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

from carelake.functions.numeric import ColumnOrName

_FRACTION_BITS = 52


def uniform(*key: ColumnOrName, seed: int, stream: str = "") -> Column:
    """Sample uniformly from the open interval (0, 1). Different ``stream`` names give independent samples."""
    bits = shiftrightunsigned(
        xxhash64(lit(seed), lit(stream), *key), 64 - _FRACTION_BITS
    )
    return (bits + 0.5) / float(2**_FRACTION_BITS)


def standard_normal(*key: ColumnOrName, seed: int, stream: str = "") -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(*key, seed=seed, stream=f"{stream}/radius")))
    return radius * cos(
        2 * math.pi * uniform(*key, seed=seed, stream=f"{stream}/angle")
    )

"""Repeatable Bernoulli sampling by stratum.

Each row is kept with the probability of its stratum, decided by a hash of a
row key and the seed rather than by a random number stream, so the same seed
and input give the same sample however the input is partitioned, and a
retried task keeps exactly the rows the first attempt kept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.codes import col_of

_UNIT_BITS = 53


def unit_hash(key: str | Column, seed: int) -> Column:
    """A pseudo-random number in [0, 1) determined by ``key`` and ``seed``."""
    h = F.xxhash64(col_of(key), F.lit(seed))
    return F.pmod(h, F.lit(1 << _UNIT_BITS)).cast("double") / F.lit(float(1 << _UNIT_BITS))


def stratified_sample(df: DataFrame, stratum: str, fractions: Mapping[int, float], key: str, seed: int) -> DataFrame:
    """Rows kept independently with ``fractions[stratum]`` (0 for any other stratum, NULL included)."""
    p = None
    for value, fraction in fractions.items():
        p = F.when(F.col(stratum) == value, F.lit(float(fraction))) if p is None else p.when(
            F.col(stratum) == value, F.lit(float(fraction)))
    p = p.otherwise(F.lit(0.0))
    return df.where(unit_hash(key, seed) < p)

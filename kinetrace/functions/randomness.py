"""Deterministic pseudo-random values derived from a seed and a row's key.

Unlike ``rand``, they do not depend on partitioning, so a retried task or a reordered input
gives the same values. ``salt`` keeps different uses of the same key independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 100


def random_long(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{seed}:{salt}"), *keys)


def random_index(
    size: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return a uniformly distributed integer from 0 to ``size - 1``."""
    return pmod(random_long(seed, salt, *keys), lit(size))


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed value in the open interval (0, 1)."""
    return (shiftrightunsigned(random_long(seed, salt, *keys), 12) + 0.5) * 2.0**-52


def poisson_cdf(rate: float) -> list[float]:
    """Compute the Poisson CDF at 0, 1, 2, ... until the tail probability is at most 1e-12."""
    pmf = math.exp(-rate)
    cdf = [pmf]
    while 1 - cdf[-1] > 1e-12:
        pmf *= rate / len(cdf)
        cdf.append(cdf[-1] + pmf)
    return cdf


def poisson(rate: float, seed: int, salt: str, *keys: Column | str) -> Column:
    """Draw a Poisson count per row, for sampling with replacement at fraction ``rate``."""
    draw = uniform(seed, salt, *keys)
    return F.size(F.filter(lit(poisson_cdf(rate)), lambda cum_prob: cum_prob < draw))

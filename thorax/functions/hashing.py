"""Seeded, partition-independent randomness.

Every random decision is a pure function of a row key, a salt naming the
decision and a seed, so results are repeatable, survive task retries and do
not depend on partitioning (unlike ``rand(seed)``). Distinct salts keep
decisions such as sampling and splitting independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def _key(key: Column | str) -> Column:
    return F.col(key) if isinstance(key, str) else key


def seeded_hash(key: Column | str, salt: str, seed: int) -> Column:
    """Hex md5 of ``key:salt:seed``; its order is a random permutation of keys."""
    return F.md5(F.concat_ws(":", _key(key).cast("string"), F.lit(salt), F.lit(str(seed))))


def seeded_uniform(key: Column | str, salt: str, seed: int) -> Column:
    """A uniform in (0, 1): the first 32 bits of :func:`seeded_hash`, centred."""
    h = seeded_hash(key, salt, seed)
    return (F.conv(F.substring(h, 1, 8), 16, 10).cast("double") + F.lit(0.5)) / F.lit(TWO_32)


def seeded_uniform_at(key: Column | str, salt: str, seed: int, index: int) -> Column:
    """The ``index``-th independent uniform for a key (a salt per draw)."""
    return seeded_uniform(key, f"{salt}#{index}", seed)


def seeded_normal(key: Column | str, salt: str, seed: int) -> Column:
    """A standard normal by Box-Muller over two hashed uniforms."""
    u1 = seeded_uniform_at(key, salt, seed, 0)
    u2 = seeded_uniform_at(key, salt, seed, 1)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(6.283185307179586) * u2)


def seeded_bucket(key: Column | str, salt: str, seed: int, digits: int = 3) -> Column:
    """The leading hex digits of the hash as an integer: an order-preserving
    prefix of :func:`seeded_hash`, used to split rank computations."""
    return F.conv(F.substring(seeded_hash(key, salt, seed), 1, digits), 16, 10).cast("long")

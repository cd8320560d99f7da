"""Deterministic pseudorandom numbers derived from a hash of each row's key.

Unlike ``rand()``, they do not depend on partitioning or row order, so values are reproducible
across task retries and clusters.
"""

from __future__ import annotations

from collections.abc import Sequence

from platewear.functions.sql import text

DEFAULT_SEED = 42


def _random_bits(keys: Sequence[str], salt: str, seed: int) -> str:
    return f"xxhash64({int(seed)}L, {text(salt)}, {', '.join(keys)})"


def random_below(upper_bound: str, keys: Sequence[str], salt: str, seed: int) -> str:
    """Draw a uniform integer in ``[0, upper_bound)``. Different salts give independent draws."""
    return f"pmod({_random_bits(keys, salt, seed)}, {upper_bound})"


def random_uniform(keys: Sequence[str], salt: str, seed: int) -> str:
    """Draw a uniform double strictly between 0 and 1."""
    return f"((shiftrightunsigned({_random_bits(keys, salt, seed)}, 12) + 0.5D) / {2**52}D)"


def random_normal(keys: Sequence[str], salt: str, seed: int) -> str:
    """Draw a standard normal value using the Box-Muller transform."""
    radius = random_uniform(keys, f"{salt}/radius", seed)
    angle = random_uniform(keys, f"{salt}/angle", seed)
    return f"(sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle}))"


def digest(key: str, seed: int) -> str:
    """Return the MD5 of ``<seed>:<key>``, a pseudorandom sort key that other tools can reproduce."""
    return f"md5(concat('{int(seed)}:', string({key})))"

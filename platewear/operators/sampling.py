"""Deterministic, exact-size splits and samples that are reproducible on any cluster.

``randomSplit`` and ``sample`` only approximate the requested size, and the rows they select depend
on partitioning. The functions here depend only on the keys and the seed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from platewear.functions.randomness import DEFAULT_SEED, digest, random_below
from platewear.functions.sql import quote
from platewear.operators.ordering import add_group_row_numbers

DEFAULT_FOLDS = 5
DEFAULT_SAMPLE_FRACTION = Fraction(1, 5)

# Each pass of the validation cutoff search buckets rows into 16**3 digest prefixes.
_PREFIX_STEP = 3
_MOST_COLLECTED = 16**_PREFIX_STEP
_DIGEST_LENGTH = 32


def with_fold(
    rows: DataFrame,
    key: str,
    label: str,
    num_folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a zero-based cross-validation ``fold`` column, null for unlabelled rows."""
    fold_expr = (
        f"int(bigint(conv(left({digest(quote(key), seed)}, 8), 16, 10)) % {num_folds})"
    )
    return rows.selectExpr(
        "*", f"IF({quote(label)} IS NULL, NULL, {fold_expr}) AS fold"
    )


def with_split(
    rows: DataFrame,
    key: str,
    label: str,
    validation_fraction: Fraction = DEFAULT_SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column: ``'predict'`` if unlabelled, else ``'train'`` or ``'validation'``.

    The validation set is exactly ``validation_fraction`` of the labelled rows, rounded up, taking
    those with the smallest digests of the integer ``key``. ``rows`` must be unique by key and is
    scanned several times.
    """
    sort_key = (
        f"struct({digest(quote(key), seed)} AS digest, bigint({quote(key)}) AS key)"
    )
    digests_df = rows.filter(f"{quote(label)} IS NOT NULL").selectExpr(
        f"inline(array({sort_key}))"
    )
    cutoff_digest, cutoff_key = _find_digest_cutoff(digests_df, validation_fraction)
    split_expr = f"""CASE WHEN {quote(label)} IS NULL THEN 'predict'
        WHEN {sort_key} <= struct('{cutoff_digest}' AS digest, bigint('{cutoff_key}') AS key)
        THEN 'validation' ELSE 'train' END"""
    return rows.selectExpr("*", f"{split_expr} AS split")


def _find_digest_cutoff(digests_df: DataFrame, share: Fraction) -> tuple[str, int]:
    """Return the (digest, key) pair at quantile ``share`` without a global sort.

    Digests are uniformly distributed, so each pass of prefix counts narrows the search 4096-fold.
    """
    prefix, rank, bucket_size = "", None, math.inf
    while bucket_size > _MOST_COLLECTED:
        if len(prefix) == _DIGEST_LENGTH:
            raise ValueError("The key of a split has to be unique")
        prefix_counts = sorted(
            digests_df.filter(f"startswith(digest, '{prefix}')")
            .selectExpr(f"left(digest, {len(prefix) + _PREFIX_STEP}) AS prefix")
            .groupBy("prefix")
            .count()
            .collect()
        )
        if rank is None:
            rank = math.ceil(share * sum(count for _, count in prefix_counts))
        if rank == 0:
            return "", 0
        for prefix, bucket_size in prefix_counts:
            if rank <= bucket_size:
                break
            rank -= bucket_size
    return tuple(
        sorted(digests_df.filter(f"startswith(digest, '{prefix}')").collect())[rank - 1]
    )


def bootstrap(
    rows: DataFrame,
    key: str,
    group_columns: Sequence[str] = (),
    share: Fraction = DEFAULT_SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a fraction ``share`` of each group's rows, rounded down, uniformly with replacement.

    Adds ``draw_no``, starting at 1 in each group. Each of a group's first N rows generates a random
    position and joins to the row at that position, so sampling a large group stays distributed.
    """
    if not 0 <= share <= 1:
        raise ValueError("The share of a bootstrap sample lies between 0 and 1")
    ranked_df = add_group_row_numbers(rows, group_columns, [key], "_position", "_size")
    group_keys = [quote(name) for name in group_columns]
    random_index = random_below("_size", [*group_keys, "_position"], "bootstrap", seed)
    draws_df = ranked_df.filter(
        f"_position <= _size * {share.numerator} div {share.denominator}"
    ).selectExpr(
        *group_keys, "_position AS draw_no", f"{random_index} + 1 AS _position"
    )
    other_columns = [quote(name) for name in rows.columns if name not in group_columns]
    return draws_df.join(ranked_df, [*group_columns, "_position"]).select(
        *group_keys, "draw_no", *other_columns
    )

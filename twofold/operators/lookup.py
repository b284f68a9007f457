"""Joining a large table to a keyed statistics table without skew.

The statistics tables of the estimator are keyed by a count value (a class)
or by a context and probability.  A few keys carry most rows of the large
side: most n-grams occur once or never in a half.  A shuffle join on such a
key sends those rows to one task, so the join here takes one of two paths:

* the statistics table is broadcast whole when its row count is known and
  at most ``max_broadcast_rows``;
* otherwise keys whose weight (the number of large-side rows carrying the
  key, which the statistics table knows exactly) is at least ``hot_rows``
  are broadcast, and the rest go through a shuffle join in which no key
  has more than ``hot_rows`` large-side rows.  The hot set has at most
  ``large rows / hot_rows`` keys, so its size is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 2_000_000
HOT_ROWS = 1_000_000


def keyed_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str, null_safe: bool) -> DataFrame:
    """Equi-join on named columns; with ``null_safe``, null keys match null keys."""
    if not null_safe:
        return big.join(small, list(on), how)
    renamed = small.select(
        *[F.col(c).alias(f"_key_{c}") for c in on], *[c for c in small.columns if c not in on]
    )
    condition = [big[c].eqNullSafe(renamed[f"_key_{c}"]) for c in on]
    joined = big.join(renamed, condition, how)
    if how in ("left_anti", "left_semi", "anti", "semi"):
        return joined
    return joined.drop(*[f"_key_{c}" for c in on])


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    weight: str,
    small_rows: int | None,
    how: str = "inner",
    null_safe: bool = False,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small`` (unique on ``on``) with bounded broadcasts.

    ``weight`` is the column of ``small`` giving how many rows of ``big``
    carry each key; it is dropped from the result.  ``how`` is ``inner`` or
    ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if small_rows is not None and small_rows <= max_broadcast_rows:
        return keyed_join(big, F.broadcast(small.drop(weight)), on, how, null_safe)
    hot = small.where(F.col(weight) >= hot_rows).drop(weight)
    cold = small.where(~(F.col(weight) >= hot_rows) | F.col(weight).isNull()).drop(weight)
    hot_part = keyed_join(big, F.broadcast(hot), on, "inner", null_safe)
    rest = keyed_join(big, F.broadcast(hot.select(*on)), on, "left_anti", null_safe)
    cold_part = keyed_join(rest, cold, on, how, null_safe)
    return hot_part.unionByName(cold_part)

"""Two-way held-out (deleted) estimation as DataFrame operators.

The corpus records are split in two halves by the parity of their stored
key.  Per n-gram ``g``: ``r0``/``r1`` are its summed counts in half 0/1.
Per count value ``r`` (a *class*):

* ``N0[r]``, ``N1[r]``: n-grams with ``r0 = r``, with ``r1 = r``;
* ``T01[r]``: sum of ``r1`` over n-grams with ``r0 = r``;
* ``T10[r]``: sum of ``r0`` over n-grams with ``r1 = r``.

``N`` is the sum of ``r0 + r1``.  The probability of ``g`` is
``((T01[r0] + T10[r1]) / N) / (N0[r0] + N1[r1])`` in doubles, divided in
that order; null when ``N`` is 0.  The *as shipped* variant divides by
``N0[r0] + N1[r0]`` instead, ``N1[r0]`` being 0 when no n-gram has
``r1 = r0``; it gives numbers comparable with saved runs that used it.  Neither
model sums to 1.

Every operator takes optional ``keys``: extra grouping columns (a corpus,
a saved run) so that several independent estimates run in one plan and
never mix.

Plan shape: the counts are one aggregation (one shuffle of partial sums by
n-gram).  The class table is a second, tiny aggregation of the counts.  The
per-n-gram lookups then join the counts to the class table by broadcast, so
no shuffle ever happens on a count value, whose few small classes hold
nearly all n-grams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.operators.lookup import HOT_ROWS, MAX_BROADCAST_ROWS, lookup_join

INTENDED = "intended"
AS_SHIPPED = "as_shipped"
MODES = (INTENDED, AS_SHIPPED)


def _k(keys: Sequence[str]) -> list[str]:
    return list(keys)


def assign_half(records: DataFrame, key: str = "record_id") -> DataFrame:
    """Add ``half``: 0 for an even key, 1 for an odd one (negative keys too)."""
    return records.withColumn("half", F.pmod(F.col(key), F.lit(2)).cast("int"))


def half_counts(records: DataFrame, keys: Sequence[str] = (), count: str = "occurrences") -> DataFrame:
    """Counts table ``[keys], ngram, r0, r1`` from records with ``half``.

    One row per n-gram with a record; a half without records gives 0.
    Partial sums per task are combined before the shuffle, so a very
    frequent n-gram costs one row per task.
    """
    c = F.col(count)
    return records.groupBy(*_k(keys), "ngram").agg(
        F.coalesce(F.sum(F.when(F.col("half") == 0, c)), F.lit(0)).cast("long").alias("r0"),
        F.coalesce(F.sum(F.when(F.col("half") == 1, c)), F.lit(0)).cast("long").alias("r1"),
    )


def corpus_total(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``N`` per key group (``n_total``); 0, not null, for an empty table."""
    return counts.groupBy(*_k(keys)).agg(
        F.coalesce(F.sum(F.col("r0") + F.col("r1")), F.lit(0)).cast("long").alias("n_total")
    )


def class_statistics(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """All four class statistics: ``[keys], r, n0, n1, t01, t10``.

    One row per value taken by ``r0`` or ``r1``; a statistic is 0 where no
    n-gram has that count in that half.  Each n-gram contributes one row per
    direction, so the counts are read once.
    """
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("r0").alias("r"), one.alias("n0"), zero.alias("n1"), F.col("r1").alias("t01"), zero.alias("t10")),
        F.struct(F.col("r1").alias("r"), zero.alias("n0"), one.alias("n1"), zero.alias("t01"), F.col("r0").alias("t10")),
    )
    return (
        counts.select(*_k(keys), F.explode(sides).alias("side"))
        .select(*_k(keys), "side.*")
        .groupBy(*_k(keys), "r")
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("n0", "n1", "t01", "t10")])
    )


def frequency_of_frequencies(classes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``N0`` and ``N1`` as ``[keys], half, r, value``; unused classes have no row."""
    k = _k(keys)
    return (
        classes.where(F.col("n0") > 0).select(*k, F.lit(0).alias("half"), "r", F.col("n0").alias("value"))
        .unionByName(classes.where(F.col("n1") > 0).select(*k, F.lit(1).alias("half"), "r", F.col("n1").alias("value")))
    )


def held_out_totals(classes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``T01`` (half 0) and ``T10`` (half 1) as ``[keys], half, r, value``."""
    k = _k(keys)
    return (
        classes.where(F.col("n0") > 0).select(*k, F.lit(0).alias("half"), "r", F.col("t01").alias("value"))
        .unionByName(classes.where(F.col("n1") > 0).select(*k, F.lit(1).alias("half"), "r", F.col("t10").alias("value")))
    )


def totals_from_classes(classes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``N`` per key group from the class table: all of ``T01`` plus ``T10``."""
    return classes.groupBy(*_k(keys)).agg(
        F.coalesce(F.sum(F.col("t01") + F.col("t10")), F.lit(0)).cast("long").alias("n_total")
    )


def class_table_size(classes: DataFrame) -> tuple[int, int]:
    """Row count of a class table and its ``N`` (over all key groups).

    One small action over the class table, which has one row per count
    value and so stays tiny next to the counts.
    """
    row = classes.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.col("t01") + F.col("t10")), F.lit(0)).cast("long").alias("n_total"),
    ).first()
    return int(row["rows"]), int(row["n_total"])


def class_lookup(
    counts: DataFrame,
    classes: DataFrame,
    keys: Sequence[str] = (),
    class_rows: int | None = None,
    n_total: int | None = None,
    **lookup_options,
) -> DataFrame:
    """Attach each n-gram's class statistics and its group's ``N``.

    Returns ``[keys], ngram, r0, r1, n0, n1, n1_at_r0, t01, t10, n_total``:
    ``n0 = N0[r0]``, ``n1 = N1[r1]``, ``t01 = T01[r0]``, ``t10 = T10[r1]``
    and ``n1_at_r0 = N1[r0]`` (0 when no n-gram has ``r1 = r0``).

    ``class_rows`` is the class table's row count; a small class table is
    broadcast whole.  Without ``keys``, ``n_total`` is the single ``N``;
    both are measured with :func:`class_table_size` when not given.
    """
    k = _k(keys)
    if class_rows is None or (not k and n_total is None):
        class_rows, measured_total = class_table_size(classes)
        if n_total is None:
            n_total = measured_total
    by_r0 = classes.select(
        *k,
        F.col("r").alias("r0"),
        F.col("n0"),
        F.col("n1").alias("n1_at_r0"),
        F.col("t01"),
        F.col("n0").alias("_weight"),
    )
    if k:
        by_r0 = by_r0.join(totals_from_classes(classes, keys), k, "inner")
    else:
        by_r0 = by_r0.withColumn("n_total", F.lit(n_total).cast("long"))
    by_r1 = classes.select(*k, F.col("r").alias("r1"), F.col("n1"), F.col("t10"), F.col("n1").alias("_weight"))
    step = lookup_join(counts, by_r0.where(F.col("_weight") > 0), k + ["r0"], "_weight", class_rows, **lookup_options)
    return lookup_join(step, by_r1.where(F.col("_weight") > 0), k + ["r1"], "_weight", class_rows, **lookup_options)


def attach_class_stat(
    counts: DataFrame, stat: DataFrame, half: int, keys: Sequence[str] = (), stat_rows: int | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS, hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Look up one class statistic for every n-gram: ``[keys], ngram, value``.

    ``stat`` holds ``[keys], r, value`` (one of ``N0, N1, T01, T10``); the
    n-gram's ``r0`` (``half=0``) or ``r1`` (``half=1``) picks the class.  A
    class missing from ``stat`` gives 0, and classes no n-gram has give no
    row.  The statistic is broadcast when ``stat_rows`` (counted when not
    given) is small; otherwise heavy classes are broadcast and the rest
    joined by a shuffle, weighted by how many n-grams fall in each class.
    """
    k = _k(keys)
    column = "r0" if half == 0 else "r1"
    used = counts.groupBy(*k, F.col(column).alias("r")).agg(F.count(F.lit(1)).alias("_weight"))
    if stat_rows is None:
        stat_rows = stat.count()
    # Beyond a broadcast, classes that the statistic lacks keep their weight
    # too, or a heavy one would meet in one task of the shuffle join.
    how = "inner" if stat_rows <= max_broadcast_rows else "left"
    table = used.join(stat.groupBy(*k, "r").agg(F.sum("value").alias("value")), k + ["r"], how)
    looked = lookup_join(
        counts.select(*k, "ngram", F.col(column).alias("r")), table, k + ["r"], "_weight", stat_rows, how="left",
        max_broadcast_rows=max_broadcast_rows, hot_rows=hot_rows,
    )
    return looked.select(*k, "ngram", F.coalesce(F.col("value"), F.lit(0)).cast("long").alias("value"))


def direction_sums(lookup: DataFrame, mode: str = INTENDED) -> DataFrame:
    """Add ``nr`` and ``tr``: the two directions of each statistic summed."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    other = F.col("n1") if mode == INTENDED else F.col("n1_at_r0")
    return lookup.withColumn("nr", F.col("n0") + other).withColumn("tr", F.col("t01") + F.col("t10"))


def probability(tr: str = "tr", n_total: str = "n_total", nr: str = "nr"):
    """``(double(tr) / N) / nr``, null when ``N`` is 0."""
    return F.when(
        F.col(n_total) != 0, (F.col(tr).cast("double") / F.col(n_total)) / F.col(nr)
    ).cast("double")


def with_probability(paired: DataFrame) -> DataFrame:
    """Apply the probability formula to rows holding ``nr, tr, n_total``."""
    return paired.withColumn("probability", probability())


def sum_by_ngram(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows ``[keys], ngram, value`` of one or more tables, summed per n-gram."""
    return rows.groupBy(*_k(keys), "ngram").agg(F.sum("value").cast("long").alias("value"))


def union_sum(a: DataFrame, b: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Union of two ``[keys], ngram, value`` tables, summed per n-gram.

    An n-gram present on one side keeps its one-sided sum.
    """
    return sum_by_ngram(a.unionByName(b), keys)


def pair_stats(nr: DataFrame, tr: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pair ``nr`` and ``tr`` tables (``[keys], ngram, value``) per n-gram.

    Only n-grams present on both sides are kept, as in an inner join.  The
    pairing is one aggregation over the union, so it needs no join.
    """
    k = _k(keys)
    tagged = nr.select(*k, "ngram", F.col("value").alias("nr"), F.lit(None).cast("long").alias("tr")).unionByName(
        tr.select(*k, "ngram", F.lit(None).cast("long").alias("nr"), F.col("value").alias("tr"))
    )
    return (
        tagged.groupBy(*k, "ngram")
        .agg(F.sum("nr").cast("long").alias("nr"), F.sum("tr").cast("long").alias("tr"))
        .where(F.col("nr").isNotNull() & F.col("tr").isNotNull())
    )

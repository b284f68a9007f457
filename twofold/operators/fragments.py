"""Counting the n-grams of running text without sending each one on its own.

Neighbouring n-grams share all but one of their words.  Each n-gram is dealt out
by its longest word (of equally long ones, by hash), which it mostly shares with
its neighbours and with shorter and longer n-grams.  So the text around a word,
up to the next longer one, travels once as a fragment for the n-grams of all
orders, and is cut into them where it arrives.  Long words are rare ones:
frequent words, being short, decide only where n-grams have nothing longer.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens that are cut into fragments together.
CHUNK_TOKENS = 1 << 21


def cut(rank: np.ndarray, sizes: np.ndarray, *orders: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fragments of texts for n-grams of the given orders: ``(first word, words, words before the highest)``.

    ``rank`` orders the words of texts with ``sizes`` words each, given one after
    another.  A fragment has all n-grams in which a certain word is the highest,
    or the first of equally high ones; each n-gram is in one fragment.
    """
    place = np.arange(len(rank)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rest = np.repeat(sizes, sizes) - 1 - place
    before, after = np.zeros((2, len(rank)), np.int64)
    for k in range(1, min(max(orders), len(rank))):
        # a word is reached if all words up to it are lower
        before[k:] += (before[k:] == k - 1) & (place[k:] >= k) & (rank[:-k] < rank[k:])
        after[:-k] += (after[:-k] == k - 1) & (rest[:-k] >= k) & (rank[k:] <= rank[:-k])
    highest = np.flatnonzero(before + after + 1 >= min(orders))
    before = before[highest]
    return highest - before, before + after[highest] + 1, before


def _join(texts: pa.Array, bounds: np.ndarray, separator: str) -> pa.Array:
    """Join the texts between each two bounds."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), texts), pa.scalar(separator, pa.large_string()))


def _phrases(words: pa.Array, first: np.ndarray, length: np.ndarray) -> pa.Array:
    """So many words from each place on, joined by spaces."""
    ends = np.cumsum(length)
    at = np.repeat(first - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)
    return _join(words.take(pa.array(at)), np.append(0, ends), " ")


def count_windows(documents: DataFrame, orders: Sequence[int], tasks: int) -> DataFrame:
    """Counts ``n, ngram, r0, r1`` of every window of n tokens, for each order.

    ``documents`` has ``half`` (0 or 1; 2 counts in neither), ``words`` (the
    tokens, none of which has white space) and ``ranks`` (a number for each token
    that is higher for longer ones).  ``tasks`` tasks share the counting; each
    holds its n-grams in memory if it can.
    """
    width = max(orders)

    def fragments(tables):
        for table in tables:
            bounds = np.append(0, np.cumsum(table.column("words").value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
            low = 0
            while low < len(table):
                high = min(len(table), max(low + 1, int(np.searchsorted(bounds, bounds[low] + CHUNK_TOKENS, "right")) - 1))
                part = table.slice(low, high - low)
                sizes, half = np.diff(bounds[low : high + 1]), part.column("half").to_numpy()
                words = part.column("words").flatten().cast(pa.large_string())
                rank, halves = part.column("ranks").flatten().to_numpy(), np.repeat(half, sizes)
                first, length, before = cut(rank, sizes, *orders)
                highest = rank[first + before]
                group = ((highest.view(np.uint64) % np.uint64(tasks)).astype(np.int64) * 3 + halves[first]) * width + before
                # fragments with the same words side by side take less space once compressed
                order = np.lexsort((rank[first], highest, group))
                group, starts = np.unique(group[order], return_index=True)
                texts = _join(_phrases(words, first[order], length[order]), np.append(starts, len(order)), "\n")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int32()) for x in (group // width // 3, group // width % 3, group % width)] + [texts.cast(pa.string())], names=["bucket", "half", "before", "texts"]
                )
                low = high

    dealt = documents.select("half", "words", "ranks").mapInArrow(fragments, "bucket int, half int, before int, texts string").repartitionById(tasks, F.col("bucket"))
    words = dealt.select("bucket", "half", "before", F.explode(F.split("texts", "\n")).alias("text")).select("bucket", "half", "before", F.split("text", " ").alias("w"))

    def gram(n: int, k: int):
        """The n-gram that has k words before the fragment's highest one, if the fragment has it."""
        start = F.col("before") + 1 - k
        inside = (start >= 1) & (start + n - 1 <= F.size("w"))
        return F.when(inside, F.struct(F.lit(n).alias("n"), F.array_join(F.slice("w", start, F.lit(n)), " ").alias("ngram")))

    grams = F.explode(F.array(*[gram(n, k) for n in orders for k in range(n)])).alias("gram")
    # an n-gram has one bucket, so its count needs no second shuffle
    counts = words.select("bucket", "half", grams).where("gram IS NOT NULL").groupBy("gram.n", "bucket", "gram.ngram")
    return counts.agg(F.count_if(F.col("half") == 0).alias("r0"), F.count_if(F.col("half") == 1).alias("r1")).drop("bucket")

"""Scoring running text with n-gram counts, backing off to shorter n-grams.

A token after a context scores the share of the context's occurrences that it
follows.  Where the n-gram has no count, the score of the n-gram without its
first word counts, times a penalty, down to the token's own share of all tokens.

Nearly every n-gram of a text is rare, so the n-grams are about as many as the
tokens, several times over.  To keep them small on the way, documents are put
together in batches.  A batch asks for each of its n-grams once, by hash; the
n-grams are dealt out to buckets, and each bucket answers with their counts in the
other half, in the order in which the batch asked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.session import new_run_dir, write_table

PENALTY = 0.4
#: Tokens after which a batch of documents is full; a longer document is a batch of its own.
BATCH_TOKENS = 1 << 19
#: Tokens of the corpus for each bucket of n-grams; a task holds a bucket in memory.
BUCKET_TOKENS = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _windows(words: np.ndarray, sizes: np.ndarray, order: int, buckets: int):
    """The different n-grams of a batch, by bucket, and where each token's windows are among them.

    Returns ``(hashes, counts, bounds, slots)``: ``bounds`` has the first n-gram
    of each bucket and the end, and ``slots[n - 1]`` the place of the n-gram that
    ends at each token, -1 where the document has too few tokens before it.  The
    bucket comes from a second hash, so n-grams that share both are equal.
    """
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    value, second = _mix(words), _mix(words ^ np.uint64(0x5851F42D4C957F2D))
    values, seconds, whole = [value], [second], [place >= 0]
    for n in range(2, order + 1):
        before = lambda x: np.concatenate([np.zeros(1, np.uint64), x[:-1]])
        value = _mix(before(value) * np.uint64(0x9E3779B97F4A7C15) + words)
        second = _mix(before(second) * np.uint64(0xD1342543DE82EF95) + words)
        values.append(value)
        seconds.append(second)
        whole.append(place >= n - 1)
    hashes, first, which, counts = np.unique(np.concatenate([v[w] for v, w in zip(values, whole)]), return_index=True, return_inverse=True, return_counts=True)
    bucket = (np.concatenate([s[w] for s, w in zip(seconds, whole)])[first] % np.uint64(buckets)).astype(np.int32)
    by_bucket = np.argsort(bucket, kind="stable")
    moved = np.empty(len(hashes), np.int64)
    moved[by_bucket] = np.arange(len(hashes))
    slots, done = [], 0
    for w in whole:
        slot = np.full(len(words), -1)
        slot[w] = moved[which[done : done + w.sum()]]
        slots.append(slot)
        done += w.sum()
    return hashes[by_bucket], counts[by_bucket], np.searchsorted(bucket[by_bucket], np.arange(buckets + 1)), slots


def _batches(tables):
    """Put documents of the same half together; each different word of a batch is stored once."""
    waiting: dict[int, list] = {0: [], 1: []}
    held, made = {0: 0, 1: 0}, 0
    names = ["batch", "half", "doc_ids", "sizes", "vocabulary", "places"]

    def full(half: int) -> pa.RecordBatch:
        nonlocal made
        ids, sizes, words = (pa.concat_arrays(x) if isinstance(x[0], pa.Array) else np.concatenate(x) for x in zip(*waiting[half]))
        vocabulary, places = np.unique(words, return_inverse=True)
        key = (TaskContext.get().partitionId() << 32) + made
        made += 1
        waiting[half], held[half] = [], 0
        one = pa.array([0, len(ids)], pa.int32())
        return pa.RecordBatch.from_arrays([
            pa.array([key], pa.int64()), pa.array([half], pa.int32()), pa.ListArray.from_arrays(one, ids), pa.ListArray.from_arrays(one, pa.array(sizes, pa.int32())),
            pa.array([vocabulary.tobytes()], pa.binary()), pa.array([places.astype("<u4").tobytes()], pa.binary()),
        ], names=names)

    for table in tables:
        halves = table.column("half").to_numpy(zero_copy_only=False)
        for half in (0, 1):
            own = table.filter(pa.array(halves == half))
            words = own.column("words")
            bounds = np.append(0, np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
            flat = words.flatten().to_numpy(zero_copy_only=False)
            first = 0
            while first < len(own):
                room = BATCH_TOKENS - held[half]
                end = int(np.searchsorted(bounds, bounds[first] + room, "right")) - 1
                if end <= first and held[half]:
                    yield full(half)
                    continue
                end = max(end, first + 1)
                waiting[half].append((own.column("doc_id").slice(first, end - first), np.diff(bounds[first : end + 1]), flat[bounds[first] : bounds[end]].view(np.uint64)))
                held[half] += int(bounds[end] - bounds[first])
                first = end
    for half in (0, 1):
        if waiting[half]:
            yield full(half)


def _half_tokens(batches: DataFrame) -> DataFrame:
    """``half, tokens`` of stored batches, from the sizes of their documents; the words are not read."""
    return batches.groupBy("half").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)).alias("tokens"))


def _words(vocabulary: bytes, places: bytes) -> np.ndarray:
    return np.frombuffer(vocabulary, "<u8")[np.frombuffer(places, "<u4")]


def _other_half(asked: pa.Table) -> pa.Table:
    """Answer each batch of one bucket with the counts of its n-grams in the other half."""
    hashes = [np.frombuffer(x.as_buffer(), "<u8") for x in asked.column("hashes")]
    sizes = np.array([len(x) for x in hashes])
    counts = np.concatenate([np.frombuffer(x.as_buffer(), "<i8") for x in asked.column("counts")])
    _, which = np.unique(np.concatenate(hashes), return_inverse=True)
    odd = np.repeat(asked.column("half").to_numpy() == 1, sizes)
    sums = [np.bincount(which, np.where(odd == other, counts, 0)).astype("<i8") for other in (False, True)]
    answer = np.where(odd, sums[0][which], sums[1][which])
    ends = np.cumsum(sizes)
    return pa.table({"batch": asked.column("batch"), "bucket": asked.column("bucket"), "counts": pa.array([answer[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary())})


def score_documents(documents: DataFrame, order: int = 3, penalty: float = PENALTY) -> DataFrame:
    """Score each document by the counts of the other half's documents.

    ``documents`` has ``doc_id``, ``half`` (0 or 1) and ``words``, the hashes of
    its tokens in order.  Returns ``doc_id, tokens, unknown_tokens,
    bits_per_token`` for documents with tokens.  A token that the other half
    lacks is unknown and has no score.
    """
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    known = documents.where(F.col("half").isNotNull() & (F.size("words") > 0)).select("doc_id", "half", "words")
    schema = f"batch long, half int, doc_ids array<{kind}>, sizes array<int>, vocabulary binary, places binary"
    batches = write_table(spark, known.mapInArrow(_batches, schema), new_run_dir(spark, "running-text") + "/batches", compression="zstd")
    totals = {r.half: r.tokens for r in _half_tokens(batches).collect()}
    buckets = 1 + sum(totals.values()) // BUCKET_TOKENS

    def ask(tables):
        for table in tables:
            for row in table.select(["batch", "half", "sizes", "vocabulary", "places"]).to_pylist():
                hashes, counts, bounds, _ = _windows(_words(row["vocabulary"], row["places"]), np.array(row["sizes"]), order, buckets)
                some = [k for k in range(buckets) if bounds[k] < bounds[k + 1]]
                cut = lambda x: pa.array([x[bounds[k] : bounds[k + 1]].tobytes() for k in some], pa.binary())
                yield pa.RecordBatch.from_arrays([
                    pa.array(some, pa.int32()), pa.array([row["batch"]] * len(some), pa.int64()), pa.array([row["half"]] * len(some), pa.int32()), cut(hashes), cut(counts.astype("<i8")),
                ], names=["bucket", "batch", "half", "hashes", "counts"])

    def score(batch: pa.Table, answers: pa.Table) -> pa.Table:
        row = batch.to_pylist()[0]
        sizes = np.array(row["sizes"])
        words = _words(row["vocabulary"], row["places"])
        slots = _windows(words, sizes, order, buckets)[3]
        answers = answers.sort_by("bucket").column("counts")
        counts = np.concatenate([np.frombuffer(x.as_buffer(), "<i8") for x in answers] + [np.zeros(1, np.int64)])  # the last one stands for no window
        result = counts[slots[0]] / max(1, totals.get(1 - row["half"], 0))
        for longer, shorter in zip(slots[1:], slots):
            found, context = counts[longer], counts[np.append(-1, shorter[:-1])]
            result = np.where(found > 0, found / np.maximum(context, 1), np.where(longer >= 0, penalty, 1.0) * result)
        has = result > 0
        starts = np.cumsum(sizes) - sizes
        bits = np.add.reduceat(-np.log2(np.where(has, result, 1.0)), starts)
        return pa.table({"doc_id": batch.column("doc_ids").combine_chunks().flatten(), "tokens": sizes.astype(np.int64), "known": np.add.reduceat(has.astype(np.int64), starts), "bits": bits})

    asked = batches.mapInArrow(ask, "bucket int, batch long, half int, hashes binary, counts binary")
    answers = asked.groupBy("bucket").applyInArrow(_other_half, "batch long, bucket int, counts binary")
    scored = batches.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(score, f"doc_id {kind}, tokens long, known long, bits double")
    return scored.groupBy("doc_id").agg(
        F.sum("tokens").alias("tokens"), (F.sum("tokens") - F.sum("known")).alias("unknown_tokens"), (F.sum("bits") / F.nullif(F.sum("known"), F.lit(0))).alias("bits_per_token")
    )

"""Near-duplicate documents by ProbMinHash.

A document is a set of five-word shingles, each weighted by how often it
occurs (on a logarithmic scale).  In ProbMinHash every shingle sends arrivals
to the registers of the signature, as a Poisson process whose rate is the
shingle's weight, and a register keeps its first arrival.  Two documents agree
in a register with their probability Jaccard similarity.  Once all registers
are taken, a shingle whose next arrival is later than every one of them stops,
which ends the work early.

Plain Jaccard similarity decides about a pair in the end, and a text that
repeats passages of the other has a low probability Jaccard with it.  Most
bands therefore come from a second signature, in which all shingles weigh the
same and registers agree with the plain similarity.

Documents that agree in all registers of a band are candidates.  Each bucket
of a band links its members to one leader, the member that meets most others,
so a large group costs one pair per member instead of all pairs.  Exact Jaccard
similarity of the shingles decides every pair.  Members of a bucket that are
still in different groups afterwards are compared directly, if a finer
signature, made for these documents only, agrees often enough.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.links import components
from twofold.llm.scratch import Scratch
from twofold.llm.textscan import byte_codes, chunks, mix64, shingles, words

WORDS = 5
SIMILARITY = 0.8
#: At similarity 0.8 a pair shares a band with probability 0.9999.
BANDS, BAND_ROWS = 24, 5
#: Bands of the weighted signature, beside those.
WEIGHTED_BANDS = 6
#: Share of registers in which a pair must agree to be compared outside its leader's pairs; 4 standard deviations below 0.8.
LEAST_AGREEMENT = 0.65
#: The same for the finer signature, whose share of agreeing registers strays less from the similarity.
FINE_REGISTERS, LEAST_FINE_AGREEMENT = 512, 0.725
#: Members of a bucket compared with each other in one task.
BLOCK = 512


def _document_shingles(data: np.ndarray, starts: np.ndarray):
    """``(row, hash)`` of all shingles; a text of one to four words is a single one."""
    rows = len(starts) - 1
    row, value, _, _ = words(data, starts, byte_codes())
    first, gram = shingles(row, value, WORDS)
    count = np.bincount(row, minlength=rows)
    short = np.flatnonzero((count > 0) & (count < WORDS))
    if len(short):
        at = np.cumsum(count) - count
        whole = np.zeros(len(short), np.uint64)
        for k in range(WORDS - 1):
            has = count[short] > k
            whole[has] = mix64(whole[has] * np.uint64(31) + value[at[short[has]] + k])
        return np.concatenate([row[first], short]), np.concatenate([gram, whole])
    return row[first], gram


def weighted_shingles(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, hash, weight)`` of the distinct shingles of a chunk's texts."""
    row, gram = _document_shingles(data, starts)
    order = np.lexsort((gram, row))
    row, gram = row[order], gram[order]
    opens = np.ones(len(row), bool)
    opens[1:] = (row[1:] != row[:-1]) | (gram[1:] != gram[:-1])
    at = np.flatnonzero(opens)
    return row[at], gram[at], 1 + np.log(np.diff(np.append(at, len(row))))


def signatures(row: np.ndarray, gram: np.ndarray, weight: np.ndarray, rows: int, registers: int = BANDS * BAND_ROWS) -> np.ndarray:
    """ProbMinHash signatures of ``rows`` sets of weighted elements.

    Two sets agree in a register with their probability Jaccard similarity,
    which is the plain one if all weights are equal.
    """
    first, owner = np.full(rows * registers, np.inf), np.zeros(rows * registers, np.uint64)
    clock, step = np.zeros(len(row)), 0
    while len(row):
        ahead = int(np.clip((1 << 15) // len(row), 1, 128))  # arrivals drawn at once
        draw = mix64(gram[:, None] + (np.arange(step + 1, step + 1 + ahead, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[None, :])
        step += ahead
        wait = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weight[:, None]
        time = clock[:, None] + np.cumsum(wait, 1)
        place = row[:, None] * registers + (mix64(draw) % np.uint64(registers)).astype(np.int64)
        flat, when = place.ravel(), time.ravel()
        np.minimum.at(first, flat, when)
        won = np.flatnonzero(first[flat] == when)
        owner[flat[won]] = np.repeat(gram, ahead)[won]
        clock = time[:, -1]
        active = clock < first.reshape(rows, registers).max(1)[row]
        row, gram, weight, clock = row[active], gram[active], weight[active], clock[active]
    return owner.reshape(rows, registers)


def band_keys(signature: np.ndarray, first: int = 0) -> np.ndarray:
    """One 64-bit key for each band of each signature; bands are numbered from ``first``."""
    parts = signature.reshape(len(signature), -1, BAND_ROWS)
    key = np.broadcast_to(mix64(np.arange(first + 1, first + parts.shape[1] + 1, dtype=np.uint64)), parts.shape[:2]).copy()
    for k in range(parts.shape[2]):
        key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return key


def _sign(batches):
    for batch in batches:
        digests, keys, registers, counts = [], [], [], []
        for _, _, data, starts in chunks(batch.column("text")):
            row, gram, weight = weighted_shingles(data, starts)
            count = np.bincount(row, minlength=len(starts) - 1)
            counts.append(count)
            signature = signatures(row, gram, np.ones(len(row)), len(count))
            weighted = signatures(row, gram, weight, len(count), WEIGHTED_BANDS * BAND_ROWS)
            bands, raw = np.hstack([band_keys(signature), band_keys(weighted, BANDS)]).view(np.int64), data.tobytes()
            short = signature.astype("<u2")
            for k, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                digests.append(hashlib.blake2b(raw[a:b], digest_size=16).digest() if count[k] else None)
                keys.append(bands[k] if count[k] else None)
                registers.append(short[k].tobytes() if count[k] else None)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(registers, pa.binary()), pa.array(np.concatenate([[], *counts]).astype(np.int64))], names=["doc_id", "digest", "bands", "registers", "shingles"])


def _sign_finely(batches):
    """The lowest byte of each register is enough: equal registers stay equal, and others rarely meet."""
    for batch in batches:
        fine = []
        for _, _, data, starts in chunks(batch.column("text")):
            row, gram, _ = weighted_shingles(data, starts)
            fine.extend(r.tobytes() for r in signatures(row, gram, np.ones(len(row)), len(starts) - 1, FINE_REGISTERS).astype(np.uint8))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fine, pa.binary())], names=["member", "fine"])


def _compare(batches):
    """Exact Jaccard similarity of the shingles of each pair of texts."""
    for batch in batches:
        left, right = (_shingle_sets(batch.column(c)) for c in ("a_text", "b_text"))
        similar = [bool(len(x) and len(y)) and _jaccard(x, y) >= SIMILARITY for x, y in zip(left, right)]
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(similar, pa.bool_())], names=["a", "b", "similar"])


def _jaccard(x: np.ndarray, y: np.ndarray) -> float:
    both = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
    return both / (len(x) + len(y) - both)


def _shingle_sets(column):
    for first, end, data, starts in chunks(column):
        row, gram = _document_shingles(data, starts)
        order = np.argsort(row, kind="stable")
        bounds = np.searchsorted(row[order], np.arange(end - first + 1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(gram[order[a:b]])


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "a_text", "b_text").mapInArrow(_compare, "a long, b long, similar boolean").where("similar").select("a", "b")


def _across_groups(left: DataFrame) -> DataFrame:
    """Likely pairs ``a, b`` of different components within each band's bucket.

    A bucket is cut into blocks, and every two blocks are compared in a task of
    their own, which returns only pairs whose signatures agree often enough.
    """
    sizes = left.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    placed = left.join(sizes, "band").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other", "blocks")
    return placed.groupBy("band", "low", "high").applyInArrow(_likely_pairs, "a long, b long").distinct()


def _likely_pairs(table: pa.Table) -> pa.Table:
    member, component = table["member"].to_numpy(), table["component"].to_numpy()
    own, low, high = table["own"].to_numpy(), table["low"][0].as_py(), table["high"][0].as_py()
    registers = np.frombuffer(b"".join(table["registers"].to_pylist()), "<u2").reshape(len(member), -1)
    x, y = np.flatnonzero(own == low), np.flatnonzero(own == high)
    agree = np.zeros((len(x), len(y)), np.uint8)
    for k in range(registers.shape[1]):
        agree += registers[x, k][:, None] == registers[y, k][None, :]
    # a pair is returned by the first plain band that it shares, and by no other
    for k in range(min(BANDS, table["place"][0].as_py())):
        rows = registers[:, k * BAND_ROWS : (k + 1) * BAND_ROWS]
        agree[(rows[x][:, None, :] == rows[y][None, :, :]).all(2)] = 0
    # sets of too different size cannot be similar enough
    size = table["shingles"].to_numpy()
    agree[np.minimum(size[x][:, None], size[y][None, :]) < SIMILARITY * np.maximum(size[x][:, None], size[y][None, :])] = 0
    apart = component[x][:, None] < component[y][None, :] if low == high else component[x][:, None] != component[y][None, :]
    i, j = np.nonzero((agree >= LEAST_AGREEMENT * registers.shape[1]) & apart)
    i, j = x[i], y[j]
    fine = np.frombuffer(b"".join(table["fine"].to_pylist()), np.uint8).reshape(len(member), -1)
    likely = np.zeros(len(i), bool)
    for k in range(0, len(i), BLOCK * 16):
        part = slice(k, k + BLOCK * 16)
        likely[part] = (fine[i[part]] == fine[j[part]]).mean(1) >= LEAST_FINE_AGREEMENT
    a, b = member[i[likely]], member[j[likely]]
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, group_id``: the smallest id among each document's near duplicates.

    A document without near duplicates, or without a word, is a group of its
    own.  Equal texts are one group.  ``doc_id`` is an integer that names one
    text; equal rows count once and a row with a null id gets no group.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    texts = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    signed = scratch.table(texts.mapInArrow(_sign, "doc_id long, digest binary, bands array<long>, registers binary, shingles long"), "signatures")
    # one document stands for all with the same text
    distinct = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"), F.first("registers").alias("registers"), F.first("shingles").alias("shingles"))
    distinct = scratch.table(distinct, "texts")
    members = distinct.select(F.posexplode("bands").alias("place", "band"), F.col("first").alias("member"))
    # the member that meets most others leads its buckets: the original, if the others are copies of it
    sized = scratch.table(members.join(members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band"), "collisions")
    meetings = sized.groupBy("member").agg(F.sum("size").alias("meetings"))
    buckets = sized.drop("size").join(meetings, "member")
    leader = buckets.groupBy("band").agg(F.min(F.struct(-F.col("meetings"), "member"))["member"].alias("leader"))
    buckets = scratch.table(buckets.drop("meetings").join(leader, "band"), "buckets")
    pairs = buckets.where("member <> leader").select(F.least("member", "leader").alias("a"), F.greatest("member", "leader").alias("b")).distinct()
    links = scratch.table(_verified(pairs, texts), "links")
    found = components(links, scratch)
    # buckets that still hold several groups: compare their members across groups
    placed = buckets.join(found.withColumnRenamed("id", "member"), "member", "left").select("band", "place", "member", F.coalesce("component", "member").alias("component"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    left = scratch.table(placed.join(mixed, "band"), "mixed")
    again = scratch.table(left.select(F.col("member").alias("doc_id")).distinct(), "compared-again")
    fine = scratch.table(texts.join(again, "doc_id", "left_semi").mapInArrow(_sign_finely, "member long, fine binary").dropDuplicates(["member"]), "fine")
    left = left.join(distinct.select(F.col("first").alias("member"), "registers", "shingles"), "member").join(fine, "member")
    across = scratch.table(_across_groups(left).join(pairs, ["a", "b"], "left_anti"), "across")
    more = scratch.table(_verified(across, texts), "links")
    if not more.isEmpty():
        found = components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more), scratch)
    groups = distinct.join(found.withColumnRenamed("id", "first"), "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    return signed.join(groups, "digest", "left").select("doc_id", F.coalesce("component", "doc_id").alias("group_id"))


def document_groups(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))

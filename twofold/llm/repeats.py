"""Removal of long passages that an earlier document already has.

A byte goes if some 50-byte string covering it also starts in a document with
a smaller id.  Such strings are found with suffix arrays, kept as an index of
levels: each new batch of documents gets its own suffix array, is scanned
against the levels there are, and levels of similar size are merged, so that
an entry is merged only a logarithmic number of times.

To spread the index over a cluster, every 50-byte string is assigned to its
anchor: the 20-byte gram in it with the smallest hash.  Equal strings have
equal anchors, so each shard of anchors is indexed on its own.  The steps are:

1. find the anchors that occur in at least two documents (only hashes travel);
2. cut the text around those anchors into slices and group them by shard;
3. build each shard's suffix arrays and look every slice up in them;
4. join the removed runs to their documents.

A batch of documents sends one copy of each slice, whatever number of its
documents share it.  What is decided within the batch goes to buckets of
documents instead, so a line found everywhere does not fill one shard.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.textscan import byte_codes, chunks, mix64, runs, span_starts

LENGTH = 50
GRAM = 20
#: Bytes of text for each shard of the index; a task holds a shard's slices in memory.
SHARD_BYTES = 6_000_000
#: Slice bytes that get a suffix array together.
BATCH_BYTES = 1_000_000
#: Slice bytes that a task sends on together.
PACK_BYTES = 4_000_000
_PLACE_BITS = 30


def slices(data: np.ndarray, starts: np.ndarray, length: int = LENGTH, gram: int = GRAM):
    """Anchors of a chunk: ``(row, hash, begin, end)`` of the text each one answers for.

    ``[begin, end)`` holds all strings of ``length`` bytes with that anchor;
    neighbouring slices overlap, and together they hold every such string.
    """
    none = np.zeros(0, np.int64)
    windows = len(data) - length + 1
    if windows <= 0:
        return none, none.astype(np.uint64), none, none
    value = span_starts(data, gram, byte_codes(b""))
    least = (value >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(len(value), dtype=np.uint64)
    reach, span = length - gram + 1, 1
    while span * 2 <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < reach:
        least = np.minimum(least[: span - reach], least[reach - span :])
    anchor = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    inside = np.ones(windows, bool)
    for edge in starts[1:-1]:
        inside[max(0, edge - length + 1) : edge] = False
    at = np.flatnonzero(inside)
    if not len(at):
        return none, none.astype(np.uint64), none, none
    own = anchor[at]
    new = np.ones(len(at), bool)
    new[1:] = (own[1:] != own[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    begin, end = at[first], at[last] + length
    return np.searchsorted(starts, begin, "right") - 1, value[own[first]], begin, end


def _groups(key: np.ndarray):
    """Each value of ``key`` with the places that hold it."""
    order = np.argsort(key, kind="stable")
    present, first = np.unique(key[order], return_index=True)
    return zip(present.tolist(), np.split(order, first[1:]))


def _bucket(doc: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket in which a document's findings are gathered."""
    return (mix64(doc) % np.uint64(buckets)).astype(np.int64)


_ANCHORS = "home int, docs binary, anchors binary, common binary"


def _shared_anchors(shards: int):
    """Step 1a: per batch, the anchors of its documents, by home.

    Homes below ``shards`` are the shards.  They get the anchors that one
    document of the batch has, and one copy of each that several have.  Those
    several documents need no search: their anchors go to the homes after
    the shards, which are buckets of documents.
    """

    def collect(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            rows, hashes = [], []
            for first, _, data, starts in chunks(batch.column("text")):
                row, value, _, _ = slices(data, starts)
                rows.append(ids[first + row])
                hashes.append(value)
            doc, value = np.concatenate(rows or [np.zeros(0, np.int64)]), np.concatenate(hashes or [np.zeros(0, np.uint64)])
            order = np.lexsort((doc, value))
            doc, value = doc[order], value[order]
            fresh = np.ones(len(doc), bool)
            fresh[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
            doc, value = doc[fresh], value[fresh]
            opens = np.ones(len(doc), bool)
            opens[1:] = value[1:] != value[:-1]
            count = np.diff(np.append(np.flatnonzero(opens), len(doc)))
            several = np.repeat(count > 1, count)
            shard = ((value >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)
            short, doc = value.astype(np.uint32), doc.astype("<i8")
            out = []
            for k, own in _groups(shard):
                one, common = own[~several[own]], own[several[own] & opens[own]]
                out.append((k, doc[one].tobytes(), short[one].tobytes(), short[common].tobytes()))
            decided = np.flatnonzero(several)
            for k, own in _groups(_bucket(doc[decided], shards)):
                out.append((shards + k, doc[decided[own]].tobytes(), short[decided[own]].tobytes(), b""))
            yield _packed(out, _ANCHORS)

    return collect


def _packed(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows of an integer and packed arrays."""
    names = [c.split(" ")[0] for c in schema.split(", ")]
    kinds = [pa.int32(), *[pa.binary()] * (len(names) - 1)]
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [[]] * len(names), kinds)], names=names)


def _joined(column, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _repeated_anchors(shards: int):
    """Step 1b: which anchors of a shard occur in two documents, with those documents, by bucket."""

    def find(table: pa.Table) -> pa.Table:
        docs, anchors = _joined(table["docs"], "<i8"), _joined(table["anchors"], np.uint32)
        if table["home"][0].as_py() < shards:
            common = np.unique(_joined(table["common"], np.uint32))
            value, which, count = np.unique(anchors, return_inverse=True, return_counts=True)
            found = ((count > 1) | np.isin(value, common))[which]
            docs, anchors = docs[found], anchors[found]
        rows = [(k, docs[own].tobytes(), anchors[own].tobytes()) for k, own in _groups(_bucket(docs, shards))]
        return pa.Table.from_batches([_packed(rows, "bucket int, docs binary, anchors binary")])

    return find


def _document_anchors(table: pa.Table) -> pa.Table:
    """Step 1c: a bucket's documents, each with all of its repeated anchors."""
    docs, anchors = _joined(table["docs"], "<i8"), _joined(table["anchors"], np.uint32)
    rows = [(doc, anchors[own].tobytes()) for doc, own in _groups(docs)]
    return pa.table([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], names=["doc_id", "_anchors"])


def _distinct(doc: list, text: list):
    """Keep one document's copies of each distinct slice, that of the smallest id.

    The other documents repeat the slice as a whole.  Returns the kept
    indices and the repeating ones.
    """
    least: dict[bytes, int] = {}
    for d, t in zip(doc, text):
        if least.get(t, d) >= d:
            least[t] = d
    kept, repeated = [], []
    for k, (d, t) in enumerate(zip(doc, text)):
        (kept if least[t] == d else repeated).append(k)
    return kept, repeated


_SLICES = "home int, docs binary, begins binary, sizes binary, text binary"


def _cut_slices(shards: int):
    """Step 2: slices around shared anchors, packed by home.

    A slice that a smaller id of the batch has as well is a repeat already: it
    goes without its text to the bucket of its document, not to a shard.
    """

    def cut(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            flags = [np.unique(np.frombuffer(f, np.uint32)) if f else None for f in batch.column("_anchors").to_pylist()]
            doc, begin, text, home = [], [], [], []
            for first, end, data, starts in chunks(batch.column("text")):
                if all(flags[r] is None for r in range(first, end)):
                    continue
                row, value, a, b = slices(data, starts)
                bounds = np.searchsorted(row, np.arange(end - first + 1))
                keep = np.zeros(len(row), bool)
                short = value.astype(np.uint32)
                for r in range(end - first):
                    if flags[first + r] is not None:
                        own = slice(bounds[r], bounds[r + 1])
                        keep[own] = np.isin(short[own], flags[first + r])
                row, value, a, b = row[keep], value[keep], a[keep], b[keep]
                raw = data.tobytes()
                doc += [ids[first + r] for r in row.tolist()]
                begin += (a - starts[row]).tolist()
                text += [raw[x:y] for x, y in zip(a.tolist(), b.tolist())]
                home.append((value >> np.uint64(32)) % np.uint64(shards))
            if not doc:
                continue
            home = np.concatenate(home).astype(np.int64)
            docs, begins, sizes = np.array(doc, "<i8"), np.array(begin, "<i8"), np.array([len(t) for t in text], "<i4")
            gone = np.array(_distinct(doc, text)[1], np.int64)
            home[gone] = shards + _bucket(docs[gone], shards)
            out, packed = [], 0
            for k, own in _groups(home):
                held = b"".join([text[i] for i in own.tolist()]) if k < shards else b""
                out.append((k, docs[own].tobytes(), begins[own].tobytes(), sizes[own].tobytes(), held))
                packed += len(held)
                if packed > PACK_BYTES:
                    yield _packed(out, _SLICES)
                    out, packed = [], 0
            if out:
                yield _packed(out, _SLICES)
            del text, out

    return cut


class SuffixLevels:
    """Sorted strings of a fixed length in levels of geometrically growing size.

    An entry is a suffix cut to the length that counts as a repeat.
    """

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, strings: np.ndarray) -> np.ndarray:
        """Add sorted distinct strings; returns which of them were there before."""
        known = np.zeros(len(strings), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, strings), len(level) - 1)
            known |= level[at] == strings
        if not known.all():
            self.levels.append(strings[~known])
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            merged = np.concatenate([self.levels.pop(), self.levels.pop()])
            merged.sort(kind="stable")
            self.levels.append(merged)
        return known


def _suffix_array(data: np.ndarray, begin: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``begin``, cut to ``length`` bytes, and their sorted order."""
    windows = np.lib.stride_tricks.sliding_window_view(data, length)[begin]
    strings = np.ascontiguousarray(windows).view(f"S{length}").ravel()  # all are full length, so a zero byte at the end is no padding
    return strings, np.argsort(strings, kind="stable")


def _runs_table(doc: list[np.ndarray], begin: list[np.ndarray], size: list[np.ndarray]) -> pa.Table:
    return pa.table([pa.array(np.concatenate(c).astype(np.int64)) for c in (doc, begin, size)], names=["doc_id", "begin", "size"])


def _repeated_runs(shards: int):
    """Step 3: the runs of each document that an earlier document has."""

    def find(table: pa.Table) -> pa.Table:
        docs, begins, sizes = _joined(table["docs"], "<i8"), _joined(table["begins"], "<i8"), _joined(table["sizes"], "<i4").astype(np.int64)
        if table["home"][0].as_py() >= shards:
            return _runs_table([docs], [begins], [sizes])
        return _scan_shard(docs, begins, sizes, b"".join(table["text"].to_pylist()))

    return find


def _scan_shard(docs: np.ndarray, begins: np.ndarray, sizes: np.ndarray, raw: bytes) -> pa.Table:
    """Look up the slices of a shard, whose texts follow each other in ``raw``, in the order of their documents."""
    at = np.cumsum(sizes) - sizes
    text = [raw[a:b] for a, b in zip(at.tolist(), (at + sizes).tolist())]
    kept, gone = (np.array(x, np.int64) for x in _distinct(docs.tolist(), text))
    out_doc, out_begin, out_size = [docs[gone]], [begins[gone]], [sizes[gone]]
    kept = kept[np.argsort(docs[kept], kind="stable")]
    data, index = np.frombuffer(raw, np.uint8), SuffixLevels()
    batch = np.cumsum(sizes[kept]) // BATCH_BYTES
    batch = batch[np.searchsorted(docs[kept], docs[kept])]  # a document is in one batch, or it would meet itself
    for low, high in zip(*(lambda b: (b[:-1], b[1:]))(np.searchsorted(batch, np.arange(batch[-1] + 2))) if len(kept) else ([], [])):
        own = kept[low:high]
        if not len(own):
            continue
        count = sizes[own] - LENGTH + 1
        owner = np.repeat(own, count)
        begin = runs(at[own], count)
        strings, order = _suffix_array(data, begin, LENGTH)
        ranked = strings[order]
        opens = np.append(True, ranked[1:] != ranked[:-1])
        group = np.cumsum(opens) - 1
        earliest = docs[owner[order[opens]]]  # the order is stable and documents come by id
        known = index.add(ranked[opens])
        repeated = np.zeros(len(begin), bool)
        repeated[order] = known[group] | (docs[owner[order]] > earliest[group])
        hit = np.flatnonzero(repeated)
        if len(hit):
            place = begins[owner[hit]] + begin[hit] - at[owner[hit]]
            new = np.append(True, (owner[hit][1:] != owner[hit][:-1]) | (place[1:] != place[:-1] + 1))
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(hit)) - 1
            out_doc.append(docs[owner[hit[first]]])
            out_begin.append(place[first])
            out_size.append(place[last] + LENGTH - place[first])
    # documents with a null id never come here, and a run may be found from several anchors
    return _runs_table(out_doc, out_begin, out_size)


def _union(begins: list[int], sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Maximal removed runs from overlapping ones."""
    begin = np.array(begins, np.int64)
    end = begin + np.array(sizes, np.int64)
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order])
    opens = np.append(True, begin[1:] > end[:-1])
    return begin[opens], end[np.append(np.flatnonzero(opens)[1:], len(begin)) - 1]


def _finish(values, names, kinds):
    def finish(batches):
        for batch in batches:
            begins, sizes = batch.column("_begins").to_pylist(), batch.column("_sizes").to_pylist()
            rows = []
            for first, end, data, starts in chunks(batch.column("text")):
                raw = data.tobytes()
                for k, a, b in zip(range(first, end), starts[:-1].tolist(), starts[1:].tolist()):
                    spans = list(zip(*(x.tolist() for x in _union(begins[k], sizes[k])))) if begins[k] else []
                    text, done, parts = raw[a:b], 0, []
                    for x, y in spans:
                        parts.append(text[done:x])
                        done = y
                    rows.append(values(b - a, spans, b"".join([*parts, text[done:]])))
            kept = batch.drop_columns(["_begins", "_sizes"])
            columns = [pa.array(list(c), kind) for c, kind in zip(zip(*rows) if rows else [[]] * len(names), kinds)]
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], names=[*kept.schema.names, *names])

    return finish


def _digest(size: int, spans: list, kept: bytes):
    return size, sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest()


def _text(size: int, spans: list, kept: bytes):
    return [{"begin": a, "end": b} for a, b in spans], kept.decode("utf-8", "ignore")


def _removed(documents: DataFrame, values, added: dict[str, tuple[str, pa.DataType]]) -> DataFrame:
    documents = documents.drop(*added)
    keyed = documents.where(F.col("doc_id").isNotNull())
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-int(total) // SHARD_BYTES))
    found = keyed.select("doc_id", "text").mapInArrow(_shared_anchors(shards), _ANCHORS)
    shared = found.groupBy("home").applyInArrow(_repeated_anchors(shards), "bucket int, docs binary, anchors binary")
    flags = shared.groupBy("bucket").applyInArrow(_document_anchors, "doc_id long, _anchors binary")
    # both joins take the same columns of the documents, so that one shuffle of the texts serves both
    packed = keyed.join(flags.hint("merge"), "doc_id").mapInArrow(_cut_slices(shards), _SLICES)
    gone = packed.groupBy("home").applyInArrow(_repeated_runs(shards), "doc_id long, begin long, size long")
    spans = gone.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "size")).alias("_runs"))
    spans = spans.select("doc_id", F.col("_runs.begin").alias("_begins"), F.col("_runs.size").alias("_sizes"))
    schema = documents.select("*", *[F.lit(None).cast(kind).alias(name) for name, (kind, _) in added.items()]).schema
    joined = keyed.join(spans.hint("merge"), "doc_id", "left").select(*documents.columns, "_begins", "_sizes")
    nameless = documents.where(F.col("doc_id").isNull()).select("*", *[F.lit(None).cast("array<long>").alias(c) for c in ("_begins", "_sizes")])
    return joined.unionByName(nameless).mapInArrow(_finish(values, list(added), [kind for _, kind in added.values()]), schema)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by what no earlier document has, and add the removed ``spans``.

    ``spans`` holds byte offsets into the text that came in; a character cut
    in half by a span goes as a whole.  A null text becomes the empty text.
    ``doc_id`` must be a long integer that names one text: equal rows count as one
    document.  A row with a null id loses nothing and takes nothing from others.
    """
    span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    added = {"spans": ("array<struct<begin: long, end: long>>", span), "_kept_text": ("string", pa.string())}
    out = _removed(documents, _text, added)
    return out.select(*[F.col("_kept_text").alias("text") if c == "text" else c for c in documents.columns if c != "spans"], "spans")


def repeat_digests(documents: DataFrame) -> DataFrame:
    """What ``remove_repeats`` would take from each text, in numbers, with a digest of the rest."""
    added = {"n_bytes": ("long", pa.int64()), "n_removed": ("long", pa.int64()), "n_spans": ("long", pa.int64()), "kept_sha256": ("string", pa.string())}
    return _removed(documents.select("doc_id", "text"), _digest, added).drop("text")


def document_repeats(spark, tables_dir: str) -> DataFrame:
    """Bytes of every document that an earlier document already has in a run of 50 or more."""
    return repeat_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))

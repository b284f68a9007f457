"""Byte-level BPE encoding and decoding with forced boundaries.

A merge can never join two bytes that stand side by side in no vocabulary
token.  Where such a pair of bytes is also a place at which the tokenizer's
own word pattern always starts anew, the text can be cut for certain: the
fragments on both sides are encoded independently and their ids concatenated.
Texts repeat the same short fragments over and over, so bytes are merged only
once for each distinct fragment of a megabyte of text.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.textscan import SPACES, byte_codes, chunks, runs, span_hashes

#: How the tokenizer splits text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longest word, in bytes, that is merged together with others.
LONGEST_WORD = 64
#: Bytes of text whose distinct fragments are merged together.
TEXT_BYTES = 1 << 20
_NEVER = (1 << 30) - 1


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def _accented(data: np.ndarray) -> np.ndarray:
    """Where the letters U+00C0 to U+00FF begin (all but the two signs among them)."""
    lead = np.flatnonzero(data[:-1] == 0xC3)
    return lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]


class BytePairTokenizer:
    """A vocabulary with its merges, read from a tokenizer definition in JSON."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        symbols = byte_symbols()
        as_bytes = lambda token: bytes(symbols[c] for c in token)
        self.ids = {as_bytes(token): k for token, k in spec["model"]["vocab"].items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): k for k, (a, b) in enumerate(pairs)}
        self.special = {t["content"].encode(): t["id"] for t in spec.get("added_tokens", [])}
        self.texts = {k: token for token, k in self.ids.items()} | {k: token for token, k in self.special.items()}
        self._special_pattern = regex.compile(b"(" + b"|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + b")") if self.special else None
        self._word = regex.compile(WORD_PATTERN)
        self.cuts = self._forced_cuts()
        self._codes = byte_codes(b"")
        self._kinds = np.full(256, 8, np.uint8)  # letter 1, digit 2, other ASCII sign 4, anything that needs the pattern 8
        for b in range(33, 127):
            self._kinds[b] = 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 4
        self._byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        joins = sorted((self.ids[a] << 32 | self.ids[b], k) for (a, b), k in self.ranks.items())
        self._pairs, self._ranks = np.array(joins, np.int64).reshape(-1, 2).T.copy()
        self._joined = np.array([self.ids[a + b] for a, b in self.ranks], np.int64)
        self._byte_ranks = self._pair_ranks(np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)).reshape(256, 256)
        texts = [self.texts[k] for k in range(max(self.texts) + 1)]
        self._token_sizes = np.array([len(t) for t in texts])
        self._token_starts = np.cumsum(self._token_sizes) - self._token_sizes
        self._token_bytes = np.frombuffer(b"".join(texts), np.uint8)

    def _forced_cuts(self) -> np.ndarray:
        """For each pair of bytes, whether text is certainly cut between them.

        The left byte is ASCII and no white space; the right byte is white
        space, or an ASCII byte that ends a run of letters or digits.  There
        the word pattern starts anew whatever came before.  An accented Latin
        letter counts as a letter on the left, in a table of its own.
        """
        together = np.zeros((256, 256), bool)
        for token in self.ids:
            together[list(token[:-1]), list(token[1:])] = True
        space = np.zeros(256, bool)
        space[list(SPACES)] = True
        kind = np.zeros(256, np.int8)  # 1 letter, 2 digit, 0 anything else
        kind[[b for b in range(128) if chr(b).isalpha()]] = 1
        kind[[b for b in range(128) if chr(b).isdigit()]] = 2
        ascii_ = np.arange(256) < 128
        control = (np.arange(256) < 32) & ~space  # some count as white space in one library and not in another
        left = ascii_ & ~space & ~control
        anew = left[:, None] & (space[None, :] | ((kind[:, None] != 0) & ascii_[None, :] & (kind[:, None] != kind[None, :])))
        ends_letters = ascii_ & (kind != 1) & ~control
        self._after_accented = ends_letters[None, :] & ~together
        return anew & ~together

    def merge_words(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words given one after another, and how many each word has.

        Each round joins, in every word, its leftmost pair of lowest rank;
        words in which no pair can be joined are done and leave the arrays.
        """
        number = np.arange(len(sizes))
        starts = np.cumsum(sizes) - sizes
        symbol = self._byte_ids[data]
        rank = np.full(len(data), _NEVER)
        rank[:-1] = self._byte_ranks[data[:-1], data[1:]]
        rank[starts[1:] - 1] = _NEVER
        counts, places, symbols = np.zeros(len(sizes), np.int64), [], []
        while len(number):
            best = np.minimum.reduceat((rank << 32) | np.arange(len(rank)), starts)
            lengths = np.diff(np.append(starts, len(symbol)))
            open_ = best >> 32 != _NEVER
            keep = np.repeat(open_, lengths)
            if not open_.all():
                counts[number[~open_]] = lengths[~open_]
                places.append(number[~open_])
                symbols.append(symbol[~keep])
            at = (best & 0xFFFFFFFF)[open_]
            symbol[at] = self._joined[rank[at]]
            ends = np.zeros(len(symbol), bool)
            ends[starts + lengths - 1] = True
            ends[at] |= ends[at + 1]
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            symbol, rank, ends = symbol[keep], rank[keep], ends[keep]
            lengths = lengths[open_] - 1
            number, starts = number[open_], np.cumsum(lengths) - lengths
            for first in (place[at], place[at] - 1):
                first = first[first >= 0]
                within = ~ends[first]
                rank[first[~within]] = _NEVER
                first = first[within]
                rank[first] = self._pair_ranks(symbol[first], symbol[first + 1])
        if not places:
            return np.zeros(0, "<u4"), counts
        order = np.concatenate(places)
        found = np.zeros(len(sizes), np.int64)
        found[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(symbols).astype("<u4")[runs(found, counts)], counts

    def _pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pair = (a.astype(np.int64) << 32) | b
        at = np.searchsorted(self._pairs, pair)
        at[at == len(self._pairs)] = 0
        return np.where(self._pairs[at] == pair, self._ranks[at], _NEVER)

    def merge_long(self, word: bytes) -> np.ndarray:
        """Ids of one long word, whose pairs wait in a heap by rank and place."""
        parts: list[bytes | None] = [word[k : k + 1] for k in range(len(word))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple] = []

        def offer(k: int) -> None:
            if k >= 0 and after[k] < len(parts):
                rank = self.ranks.get((parts[k], parts[after[k]]))
                if rank is not None:
                    heapq.heappush(heap, (rank, k, parts[k], parts[after[k]]))

        for k in range(len(parts) - 1):
            offer(k)
        while heap:
            _, k, a, b = heapq.heappop(heap)
            follower = after[k]
            if parts[k] != a or follower >= len(parts) or parts[follower] != b:
                continue
            parts[k], parts[follower] = a + b, None
            after[k] = after[follower]
            if after[k] < len(parts):
                before[after[k]] = k
            offer(before[k])
            offer(k)
        return np.array([self.ids[p] for p in parts if p is not None], "<u4")

    def _words(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split fragments into words: ``(bytes, word sizes, words per fragment)``.

        A fragment of one kind of character, after at most one space, is a
        word as it stands; the word pattern splits the others.
        """
        starts = np.cumsum(sizes) - sizes
        kind = self._kinds[data]
        accented = _accented(data)
        kind[accented] = kind[accented + 1] = 1
        kind[starts[(data[starts] == 32) & (sizes > 1)]] = 0
        seen = np.bitwise_or.reduceat(kind, starts)
        mixed = np.flatnonzero(~np.isin(seen, (1, 2, 4)))
        words = np.ones(len(sizes), np.int64)
        raw, parts, lengths, done = data.tobytes(), [], [], 0
        for k in mixed.tolist():
            split = [len(w.encode("utf-8")) for w in self._word.findall(raw[starts[k] : starts[k] + sizes[k]].decode("utf-8"))]
            lengths += [sizes[done:k], np.array(split, np.int64)]
            words[k] = len(split)
            done = k + 1
        return data, np.concatenate([*lengths, sizes[done:]]), words

    def _encode_plain(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, "<u4"), np.zeros(len(starts), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = self.cuts[data[:-1], data[1:]]
        tail = _accented(data) + 1
        tail = tail[tail + 1 < len(data)]
        cut[tail + 1] = self._after_accented[data[tail], data[tail + 1]]
        cut[starts] = True
        at = np.flatnonzero(cut)
        begin, end = at[:-1], at[1:]
        _, chosen, which = np.unique(span_hashes(data, begin, end, self._codes), return_index=True, return_inverse=True)
        sizes = (end - begin)[chosen]
        text, lengths, words = self._words(data[runs(begin[chosen], sizes)], sizes)
        long_ = np.flatnonzero(lengths > LONGEST_WORD)
        if len(long_):
            offsets = np.cumsum(lengths) - lengths
            merged = [self.merge_long(text[offsets[k] : offsets[k] + lengths[k]].tobytes()) for k in long_.tolist()]
            short = lengths <= LONGEST_WORD
            ids, some = self.merge_words(text[np.repeat(short, lengths)], lengths[short])
            counts = np.zeros(len(lengths), np.int64)
            counts[short], counts[long_] = some, [len(m) for m in merged]
            everything = np.zeros(counts.sum(), "<u4")
            is_short = np.repeat(short, counts)
            everything[is_short], everything[~is_short] = ids, np.concatenate(merged)
            ids = everything
        else:
            ids, counts = self.merge_words(text, lengths)
        first_word = np.cumsum(words) - words
        total = np.append(0, np.cumsum(counts))
        from_, count = total[first_word], total[first_word + words] - total[first_word]
        length = count[which]
        bounds = np.append(0, np.cumsum(length))[np.searchsorted(at, starts)]
        return ids[runs(from_[which], length)], bounds

    def encode_texts(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts of a chunk one after another, and where each text's begin.

        ``data`` holds the texts in UTF-8 and ``starts`` their bounds.
        """
        raw = data.tobytes()
        if self._special_pattern is None or not self._special_pattern.search(raw):
            return self._encode_plain(data, starts)
        # a special token stands for itself, and the text on each side of it is encoded alone
        parts, special, rows = [], [], [0]
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            for k, part in enumerate(self._special_pattern.split(raw[a:b])):
                parts.append(b"" if k % 2 else part)
                special.append([self.special[part]] if k % 2 else [])
            rows.append(len(parts))
        ids, bounds = self._encode_plain(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
        pieces = [own or ids[a:b] for own, a, b in zip(special, bounds[:-1].tolist(), bounds[1:].tolist())]
        return np.concatenate(pieces).astype("<u4"), np.append(0, np.cumsum([len(p) for p in pieces]))[rows]

    def decode_texts(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The texts in UTF-8; bytes that form no character become U+FFFD."""
        sizes = self._token_sizes[ids]
        raw = self._token_bytes[runs(self._token_starts[ids], sizes)].tobytes()
        at = np.append(0, np.cumsum(sizes))[bounds].tolist()
        return [raw[a:b].decode("utf-8", "replace").encode("utf-8") for a, b in zip(at, at[1:])]

    def encode(self, text: str) -> list[int]:
        data = np.frombuffer(text.encode("utf-8"), np.uint8)
        return self.encode_texts(data, np.array([0, len(data)]))[0].tolist()

    def decode(self, ids: list[int]) -> str:
        return self.decode_texts(np.array(ids, np.int64), np.array([0, len(ids)]))[0].decode("utf-8")


def read_definition(path: str) -> str:
    """The tokenizer definition at a local path or a storage URI."""
    if "://" in path:
        store, inner = pafs.FileSystem.from_uri(path)
        with store.open_input_stream(inner) as f:
            return f.read().decode("utf-8")
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``ids`` (array of token ids) and ``decoded`` (their text) to every row.

    The whole ``text`` is encoded; a null text is encoded as the empty text
    and gives no ids.  Other columns pass through; columns already named
    ``ids`` or ``decoded`` are replaced.
    """
    return _tokenized(documents, vocabulary, "ids array<int>, decoded string", _texts)


def token_digests(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add the number of tokens and digests of the ids and of the decoded text.

    The same encoding as ``encode_documents``, for comparing corpora without
    storing their ids.
    """
    return _tokenized(documents, vocabulary, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)


def _texts(ids: np.ndarray, decoded: bytes):
    return ids.astype(np.int32), decoded.decode("utf-8")


def _digests(ids: np.ndarray, decoded: bytes):
    return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()


def _tokenized(documents: DataFrame, vocabulary: str | None, added: str, values) -> DataFrame:
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(vocabulary or default_vocabulary()))
    names = [c.split(" ")[0] for c in added.split(", ")]
    kinds = [c.split(" ")[1] for c in added.split(", ")]
    documents = documents.drop(*names)
    schema = documents.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in zip(names, kinds)]).schema
    arrow = {"array<int>": pa.list_(pa.int32()), "string": pa.string(), "long": pa.int64()}

    def encode(batches):
        tokenizer = BytePairTokenizer(definition.value)
        for batch in batches:
            for first, end, data, starts in chunks(batch.column("text"), TEXT_BYTES):
                ids, bounds = tokenizer.encode_texts(data, starts)
                decoded = tokenizer.decode_texts(ids, bounds)
                rows = [values(ids[a:b], text) for a, b, text in zip(bounds[:-1].tolist(), bounds[1:].tolist(), decoded)]
                columns = [pa.array(list(c), arrow[kind]) for c, kind in zip(zip(*rows), kinds)]
                kept = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*kept.columns, *columns], names=[*kept.schema.names, *names])

    return documents.mapInArrow(encode, schema)


def document_tokens(spark, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return token_digests(documents).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")

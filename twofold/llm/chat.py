"""Chat conversations as training text, with a loss mask that fits the tokens.

A conversation is rendered whole, with control strings around every role and
text, and encoded once.  Every token knows the bytes it covers; a binary search
among the sorted spans of the learned turns tells which tokens the loss sees.
Control strings are tokens of their own, so no token reaches across the edge of
a turn.
"""

from __future__ import annotations

import hashlib
import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.scratch import Scratch
from twofold.llm.tokens import BytePairTokenizer, default_vocabulary, read_definition

TURN, SAYS, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLES = ("assistant",)
#: Characters of a conversation after which it goes on in another row.
PART_CHARS = 1 << 20
#: Characters that are encoded together.
CHUNK_CHARS = 1 << 21
FORMATTED = "part long, is_open boolean, n_turns long, text string, ids array<int>, loss array<boolean>"
_TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*?){re.escape(END)}", re.DOTALL)
_OPENING, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<(\\*)\\\|")


def escape(text: str) -> str:
    """The text with a backslash more in each ``<|``, so that it holds no control string."""
    return _OPENING.sub(r"<\1\\|", text) if "|" in text else text


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"<\1|", text) if "|" in text else text


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return [(unescape(role), unescape(said)) for role, said in _TURNS.findall(text)]


def chat_definition(definition: str) -> str:
    """A tokenizer definition that also has the control strings, with the next free ids."""
    spec = json.loads(definition)
    added = spec.setdefault("added_tokens", [])
    free = max([*spec["model"]["vocab"].values(), *(t["id"] for t in added)]) + 1
    added.extend({"id": free + k, "content": mark} for k, mark in enumerate((TURN, SAYS, END)))
    return json.dumps(spec)


def tokens_in_spans(begin: np.ndarray, end: np.ndarray, span_begin: np.ndarray, span_end: np.ndarray) -> np.ndarray:
    """Which of the tokens ``[begin, end)`` overlap one of the sorted spans; empty spans overlap none."""
    filled = span_begin < span_end
    span_begin, span_end = span_begin[filled], span_end[filled]
    if not len(span_end):
        return np.zeros(len(begin), bool)
    ahead = np.searchsorted(span_end, begin, "right")
    found = np.minimum(ahead, len(span_end) - 1)
    return (ahead < len(span_end)) & (span_begin[found] < end)


def _parts(batches):
    """Turns of one conversation after another: ``(conv_id, is_open, turns)``.

    The rows come in order.  A part is open where the conversation may go on in
    another part, of this task or of one beside it.
    """
    current, turns, size, is_open = None, [], 0, True
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if turns and (row[0] != current or size > PART_CHARS):
                cut = row[0] == current
                yield current, is_open or cut, turns
                turns, size, is_open = [], 0, cut
            current = row[0]
            turns.append(row[1:])
            size += len(row[1]) + len(row[2])
    if turns:
        yield current, True, turns


def _encoded(parts: list, tokenizer: BytePairTokenizer, sizes: np.ndarray, learned: frozenset, first: int, kind: pa.DataType) -> pa.RecordBatch:
    texts, spans, at, starts = [], [], 0, [0]
    for _, _, turns in parts:
        for role, said in turns:
            head, body = (TURN + escape(role) + SAYS).encode(), escape(said).encode()
            if role in learned:
                spans.append((at + len(head), at + len(head) + len(body)))
            texts += [head, body, END.encode()]
            at += len(head) + len(body) + len(END)
        starts.append(at)
    data = b"".join(texts)
    ids, bounds = tokenizer.encode_texts(np.frombuffer(data, np.uint8), np.array(starts))
    end = np.cumsum(sizes[ids])
    spans = np.array(spans, np.int64).reshape(-1, 2)
    loss = tokens_in_spans(np.append(0, end[:-1]), end, spans[:, 0], spans[:, 1])
    bounds = pa.array(bounds, pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.array([p[0] for p in parts], kind),
        pa.array(range(first, first + len(parts)), pa.int64()),
        pa.array([p[1] for p in parts]),
        pa.array([len(p[2]) for p in parts], pa.int64()),
        pa.array([data[a:b].decode() for a, b in zip(starts, starts[1:])], pa.string()),
        pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int32))),
        pa.ListArray.from_arrays(bounds, pa.array(loss)),
    ], names=["conv_id", "part", "is_open", "n_turns", "text", "ids", "loss"])


def format_conversations(conversations: DataFrame, vocabulary: str | None = None, learned=LEARNED_ROLES) -> DataFrame:
    """Render and encode conversations given as rows ``conv_id, turn, role, text``.

    Returns ``conv_id, part, is_open, n_turns, text, ids, loss``; ``loss`` tells
    for each token whether it is learned, which holds for the texts of the
    ``learned`` roles.  Almost every conversation is one row.  A very long one
    takes several, in the order of ``part``, each beginning with a turn, so no
    task holds it whole.  ``is_open`` marks rows whose conversation may have others.

    Turns come by ``turn``, null first, then by role and text; a repeated row is
    a turn of its own.  A null role or text is empty.  Rows without a ``conv_id``
    form one conversation.  Other columns are ignored, and an empty table gives
    no rows.
    """
    definition = conversations.sparkSession.sparkContext.broadcast(chat_definition(read_definition(vocabulary or default_vocabulary())))
    learned = frozenset(learned)
    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = conversations.select("conv_id", "turn", empty("role"), empty("text"))
    rows = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")

    def render(batches):
        from pyspark import TaskContext

        tokenizer = BytePairTokenizer(definition.value)
        sizes = np.array([len(tokenizer.texts[k]) for k in range(max(tokenizer.texts) + 1)])
        waiting, size, part, kind = [], 0, TaskContext.get().partitionId() << 32, None

        def typed():
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("conv_id").type
                yield batch.select(["conv_id", "role", "text"])

        for piece in _parts(typed()):
            waiting.append(piece)
            size += sum(len(role) + len(said) for role, said in piece[2])
            if size > CHUNK_CHARS:
                yield _encoded(waiting, tokenizer, sizes, learned, part, kind)
                waiting, size, part = [], 0, part + len(waiting)
        if waiting:
            yield _encoded(waiting, tokenizer, sizes, learned, part, kind)

    id_type = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(render, f"conv_id {id_type}, {FORMATTED}")


def learned_texts(ids: np.ndarray, loss: np.ndarray, tokenizer: BytePairTokenizer) -> list[str]:
    """What the tokens under the mask say, one text for each unbroken run of them."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], loss, [False]]).astype(np.int8)))
    lengths = edges[1::2] - edges[::2]
    return [unescape(t.decode()) for t in tokenizer.decode_texts(ids[loss], np.append(0, np.cumsum(lengths)))]


def conversation_digests(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Read formatted conversations back, for comparison with their source.

    Returns per conversation its turns, a digest of role and text of all turns,
    the characters and a digest of the texts under the loss mask, and the length
    of the formatted text.
    """
    spark = formatted.sparkSession
    definition = spark.sparkContext.broadcast(chat_definition(read_definition(vocabulary or default_vocabulary())))
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    names = ["turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    totals = f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def read_back(batches):
        tokenizer = BytePairTokenizer(definition.value)
        for batch in batches:
            column = lambda name: batch.column(batch.schema.get_field_index(name))
            rows = {name: [] for name in (*names, "turns", "loss")}
            for text, ids, loss, is_open in zip(column("text"), column("ids"), column("loss"), column("is_open").to_pylist()):
                text = text.as_py()
                turns = "".join(f"{role}\n{said}\n" for role, said in read_turns(text)).encode()
                said = "".join(learned_texts(ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False), tokenizer))
                rows["loss_chars"].append(len(said))
                rows["formatted_chars"].append(len(text))
                for name, value in (("turns", turns), ("loss", said.encode())):
                    rows[f"{name}_sha256"].append(None if is_open else hashlib.sha256(value).hexdigest())
                    rows[name].append(value if is_open else None)
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [*(column(c) for c in ("conv_id", "part", "is_open", "n_turns")), *(pa.array(v, k) for v, k in zip(rows.values(), kinds))],
                names=["conv_id", "part", "is_open", "n_turns", *rows])

    def join_parts(batches):
        """Digest conversations whose parts come one after another, keeping one part at a time."""
        current, sums, done, kind = None, None, [], None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv, n_turns, turns, loss, loss_chars, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if sums is None or conv != current:
                    if sums:
                        done.append((current, sums))
                    current, sums = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                sums[0] += n_turns
                sums[1].update(turns)
                sums[2] += loss_chars
                sums[3].update(loss)
                sums[4] += chars
        if sums:
            done.append((current, sums))
            columns = zip(*((c, s[0], s[1].hexdigest(), s[2], s[3].hexdigest(), s[4]) for c, s in done))
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["conv_id", "n_turns", *names])

    read = formatted.mapInArrow(read_back, f"conv_id {id_type}, part long, is_open boolean, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, turns binary, loss binary")
    read = Scratch(spark, "conversations").table(read, "read-back")
    parts = read.where("is_open").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    joined = parts.select("conv_id", "n_turns", "turns", "loss", "loss_chars", "formatted_chars").mapInArrow(join_parts, totals)
    return read.where("not is_open").select("conv_id", "n_turns", *names).unionByName(joined)

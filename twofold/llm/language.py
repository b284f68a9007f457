"""Language identification with a string kernel.

Two texts are as similar as the byte n-grams of several lengths that both
contain (a blended-spectrum presence kernel, scaled to 1 for equal texts).
The kernel is approximated from a few landmark texts (Nystroem features), and
one ridge regression per language, one against the rest, separates them.
Scoring a block of texts is two matrix products: texts by n-grams with
n-grams by landmarks, then landmarks by languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twofold.llm.textscan import chunks, letter_codes, mix64

UNDETERMINED = "und"
ORDERS = (1, 2, 3, 4)
FEATURE_BITS = 13
#: Labelled texts per language that a model is fitted on, and how many of them are landmarks.
TEXTS_PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 32
_ROWS = 256


@dataclass
class LanguageModel:
    """Landmark n-grams and the kernel weights of each language."""

    languages: list[str]
    landmarks: np.ndarray  # landmarks x n-gram features, presence divided by the landmark's norm
    weights: np.ndarray  # landmarks x languages
    bias: np.ndarray

    def margins(self, presence: np.ndarray) -> np.ndarray:
        norm = np.sqrt(np.maximum(presence.sum(1, keepdims=True), 1))
        return (presence @ self.landmarks.T) / norm @ self.weights + self.bias


def presence_blocks(column: pa.Array):
    """Yield ``(first row, presence matrix, has letters)`` over a text column.

    N-grams run over letters in lower case; anything else counts as a single
    gap between words.  No n-gram crosses two texts.
    """
    codes = letter_codes()
    gap = np.uint64(0x5851F42D4C957F2D)
    for first, end, data, starts in chunks(column):
        coded = codes[data]
        letters = coded != 0
        coded[~letters] = gap
        keep = letters.copy()
        keep[1:] |= letters[:-1]  # the first byte of each gap stays
        edges = starts[:-1][starts[:-1] < len(data)]
        keep[edges] = letters[edges]
        row = np.repeat(np.arange(end - first, dtype=np.int32), np.diff(starts))[keep]
        coded = coded[keep]
        lettered = np.zeros(end - first, bool)
        lettered[np.repeat(np.arange(end - first), np.diff(starts))[letters]] = True
        grams = []
        joined = np.zeros(len(coded), np.uint64)
        for size in range(1, max(ORDERS) + 1):
            count = len(coded) - size + 1
            if count <= 0:
                break
            joined = joined[:count] * np.uint64(0x9E3779B97F4A7C15) + coded[size - 1 :]
            if size in ORDERS:
                whole = row[:count] == row[size - 1 :]
                slot = (mix64(joined) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
                grams.append((row[:count][whole], slot[whole]))
        for low in range(0, end - first, _ROWS):
            high = min(low + _ROWS, end - first)
            present = np.zeros((high - low, 1 << FEATURE_BITS), np.float32)
            for rows, slots in grams:
                a, b = np.searchsorted(rows, [low, high])
                present[rows[a:b] - low, slots[a:b]] = 1
            yield first + low, present, lettered[low:high]


def fit(present: np.ndarray, languages: list[str], landmarks: int = LANDMARKS_PER_LANGUAGE, penalty: float = 1e-2) -> LanguageModel:
    """Fit on the n-gram presence of labelled texts; the first ``landmarks`` texts of each language are its landmarks.

    With no labelled text the model knows no language and every text is undetermined.
    """
    names = sorted(set(languages))
    if not names:
        none = np.zeros((0, 1 << FEATURE_BITS), np.float32)
        return LanguageModel([], none, np.zeros((0, 0), np.float32), np.zeros(0, np.float32))
    label = np.array([names.index(x) for x in languages])
    present = present / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))
    chosen = np.concatenate([np.flatnonzero(label == k)[:landmarks] for k in range(len(names))])
    marks = present[chosen]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    useful = values > 1e-6 * values.max()
    root = vectors[:, useful] / np.sqrt(values[useful])
    features = (present @ marks.T) @ root
    targets = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    # each language weighs the same, however many texts it has
    share = (1.0 / np.bincount(label, minlength=len(names)))[label][:, None]
    share = share / share.sum()
    middle, level = (share * features).sum(0), (share * targets).sum(0)
    centred = features - middle
    gram = (centred * share).T @ centred
    solved = np.linalg.solve(gram + penalty * np.trace(gram) / len(gram) * np.eye(len(gram)) + 1e-9 * np.eye(len(gram)), (centred * share).T @ (targets - level))
    return LanguageModel(names, marks, (root @ solved).astype(np.float32), (level - middle @ solved).astype(np.float32))


def detect(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Index of each text's language (-1: undetermined) and a score from 0 to 1."""
    best, score = np.full(len(column), -1), np.zeros(len(column))
    if not model.languages:
        return best, score
    for first, present, lettered in presence_blocks(column):
        margins = model.margins(present)
        top = margins.argmax(1)
        value = np.clip((margins[np.arange(len(top)), top] + 1) / 2, 0, 1)
        best[first : first + len(top)] = np.where(lettered, top, -1)
        score[first : first + len(top)] = np.where(lettered, value, 0)
    return best, score


def labelled_sample(documents: DataFrame, label: str, per_label: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """A repeatable sample of at most ``per_label`` distinct texts for each value of ``label``.

    Texts are drawn by a hash of their content, and copies count once.  A
    first pass estimates how many texts each label has, so the second one
    sorts about twice the wanted rows and no more.
    """
    rows = documents.where(F.col(label).isNotNull() & (F.col("text") != "")).select("text", label)
    counts = {r[0]: r[1] for r in rows.groupBy(label).agg(F.approx_count_distinct("text")).collect()}
    draw = F.xxhash64("text")
    chance = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, (2 * per_label + 50) / max(1, n)))])
    drawn = rows.where(F.pmod(draw, F.lit(1 << 20)) < chance[F.col(label)] * (1 << 20)) if counts else rows.limit(0)
    order = Window.partitionBy(label).orderBy(draw, "text")
    return drawn.distinct().withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_label)


def _packed_presence(batches):
    """One bit for each n-gram feature, so that a text of any length takes 1 KB."""
    for batch in batches:
        packed = [row.tobytes() for _, present, _ in presence_blocks(batch.column("text")) for row in np.packbits(present > 0, axis=1)]
        yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("rank"), pa.array(packed, pa.binary())], names=["label", "rank", "present"])


def train(documents: DataFrame, label: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on a bounded sample of the labelled rows of a table."""
    sample = labelled_sample(documents, label, per_language).select(F.col(label).alias("label"), F.col("_rank").alias("rank"), "text")
    rows = sorted(tuple(r) for r in sample.mapInArrow(_packed_presence, "label string, rank int, present binary").collect())
    packed = np.frombuffer(b"".join(r[2] for r in rows), np.uint8).reshape(len(rows), (1 << FEATURE_BITS) // 8)
    return fit(np.unpackbits(packed, axis=1).astype(np.float32), [r[0] for r in rows])


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` for the whole ``text`` of every row.

    A null text and a text without a letter (of any script) are ``und`` with
    score 0, and so is every text if the model has no language.  All other
    columns pass through; columns already named ``lang_pred`` or
    ``score`` are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    schema = documents.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    names = [*model.languages, UNDETERMINED]

    def label(batches):
        for batch in batches:
            best, score = detect(model, batch.column("text"))
            columns = [*batch.columns, pa.array([names[k] for k in best], pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "lang_pred", "score"])

    lettered = has_letter(F.col("text"))
    labelled = documents.mapInArrow(label, schema)
    return labelled.withColumn("lang_pred", F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED)).withColumn("score", F.when(lettered, F.col("score")).otherwise(0.0))


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with a third of them held out of the training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(documents.where(~held_out).select("text", "lang"))
    return with_language(documents.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score")

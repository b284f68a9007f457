"""Toxicity scores from a small convolutional text classifier.

Every word has a hashed embedding; filters one, two and three words wide slide
over the text, and each filter's strongest response anywhere in the text feeds
a logistic output.  The network is trained in numpy on a bounded sample of
labelled texts.  All other labelled texts then set a threshold for each language,
as the language kernel reads it from the text, which is moved to a score of 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twofold.llm import language
from twofold.llm.textscan import chunks, letter_codes, words

WIDTHS = (1, 2, 3)
FILTERS = 12
DIMENSIONS = 16
VOCABULARY_BITS = 16
#: Labelled texts of each label that the network learns from.
TEXTS_PER_LABEL = 2000
#: Characters of each label after which no more texts are added to them.
CHARACTERS_PER_LABEL = 32_000_000
#: Fewest calibration texts of either label for a language to get its own threshold.
FEWEST_FOR_LANGUAGE = 15
#: Logits closer than this count as equal when thresholds are set.
LOGIT_STEP = 1 / 256
#: What a false alarm costs next to a missed toxic text; most texts are clean, so alarms would outnumber finds.
ALARM_COST = 3.0


def word_slots(column: pa.Array):
    """Yield ``(first row, slots, starts)``: two embedding slots for each word.

    Words are runs of letters in lower case.  Padding (slot 0) follows each
    text, so that no filter sees two texts and a text without words has a row.
    """
    pad = max(WIDTHS)
    codes = letter_codes()
    for first, end, data, bounds in chunks(column):
        row, value, _, _ = words(data, bounds, codes)
        count = np.bincount(row, minlength=end - first)
        starts = np.cumsum(count + pad) - (count + pad)
        slots = np.zeros((2, int((count + pad).sum())), np.int32)
        place = np.arange(len(row)) + pad * row
        mask = np.uint64((1 << VOCABULARY_BITS) - 1)
        for k, shift in enumerate((8, 36)):
            slots[k, place] = np.maximum((value >> np.uint64(shift)) & mask, np.uint64(1))
        yield first, slots, starts


@dataclass
class ToxicityModel:
    embedding: np.ndarray  # slots x dimensions
    filters: list[np.ndarray]  # for each width: width x dimensions x filters
    bias: np.ndarray
    output: np.ndarray
    level: float = 0.0
    languages: language.LanguageModel | None = None
    thresholds: dict[str, float] = field(default_factory=dict)  # logits; "" holds for any other language

    def projections(self) -> np.ndarray:
        """What each slot adds to every filter at every place of its window."""
        return np.hstack([self.embedding @ f[k] for f in self.filters for k in range(len(f))]).astype(np.float32)

    def logits(self, column: pa.Array, projected: np.ndarray | None = None) -> np.ndarray:
        projected = self.projections() if projected is None else projected
        out = np.zeros(len(column))
        for first, slots, starts in word_slots(column):
            pooled = np.hstack([np.maximum.reduceat(r, starts) for r in responses(projected, slots)])
            out[first : first + len(starts)] = np.maximum(pooled + self.bias, 0) @ self.output + self.level
        return out

    def scores(self, column: pa.Array, projected: np.ndarray | None = None) -> np.ndarray:
        """From 0 to 1; 0.5 is the threshold of the text's language."""
        threshold = np.full(len(column), self.thresholds.get("", 0.0))
        if self.languages and len(self.thresholds) > 1:
            own = np.array([self.thresholds.get(k, threshold[0] if len(threshold) else 0.0) for k in self.languages.languages] + [self.thresholds.get("", 0.0)])
            threshold = own[language.detect(self.languages, column)[0]]
        return 1 / (1 + np.exp(-np.clip(self.logits(column, projected) - threshold, -30, 30)))


def responses(projected: np.ndarray, slots: np.ndarray):
    """Responses of the filters of each width at every word."""
    at = projected[slots[0]] + projected[slots[1]]
    column = 0
    for width in WIDTHS:
        found = at[:, column : column + FILTERS].copy()
        for k in range(1, width):
            found[:-k] += at[k:, column + k * FILTERS : column + (k + 1) * FILTERS]
        column += width * FILTERS
        yield found


def fit(texts: list[str], toxic: list[int], epochs: int = 12, rate: float = 0.05, batch: int = 32, seed: int = 5) -> ToxicityModel:
    """Train with AdaGrad; only the winning window of each filter gets a gradient."""
    rng = np.random.default_rng(seed)
    scale = 0.1
    model = ToxicityModel(
        rng.normal(0, scale, (1 << VOCABULARY_BITS, DIMENSIONS)),
        [rng.normal(0, 1 / np.sqrt(w * DIMENSIONS), (w, DIMENSIONS, FILTERS)) for w in WIDTHS],
        np.zeros(FILTERS * len(WIDTHS)),
        rng.normal(0, 0.3, FILTERS * len(WIDTHS)),
    )
    model.embedding[0] = 0
    if len(set(toxic)) < 2:
        model.output[:] = 0
        model.level = 5.0 if toxic and toxic[0] else -5.0
        return model
    read = [(slots[:, a:b]) for _, slots, starts in word_slots(pa.array(texts, pa.string())) for a, b in zip(starts, np.append(starts[1:], slots.shape[1]))]
    label = np.array(toxic, float)
    weight = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    seen = {"e": np.full(len(model.embedding), 1e-3), "b": np.full(len(model.bias), 1e-3), "o": np.full(len(model.output), 1e-3), "f": [np.full(f.shape, 1e-3) for f in model.filters]}
    level_seen = 1e-3
    for _ in range(epochs):
        order = rng.permutation(len(read))
        for low in range(0, len(order), batch):
            rows = order[low : low + batch]
            slots = np.concatenate([read[k] for k in rows], 1)
            sizes = np.array([read[k].shape[1] for k in rows])
            starts = np.cumsum(sizes) - sizes
            vectors = model.embedding[slots[0]] + model.embedding[slots[1]]
            winners, pooled = [], []
            for width, f in zip(WIDTHS, model.filters):
                found = vectors @ f[0]
                for k in range(1, width):
                    found[:-k] += vectors[k:] @ f[k]
                best = np.stack([a + found[a : a + n].argmax(0) for a, n in zip(starts, sizes)])
                winners.append(best)
                pooled.append(np.take_along_axis(found, best, 0))
            hidden = np.maximum(np.hstack(pooled) + model.bias, 0)
            logit = hidden @ model.output + model.level
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label[rows]) * weight[rows] / len(rows)
            back = error[:, None] * model.output * (hidden > 0)
            grad = hidden.T @ error + 1e-4 * model.output
            seen["o"] += grad**2
            model.output -= rate * grad / np.sqrt(seen["o"])
            level_seen += error.sum() ** 2
            model.level -= rate * error.sum() / np.sqrt(level_seen)
            grad = back.sum(0)
            seen["b"] += grad**2
            model.bias -= rate * grad / np.sqrt(seen["b"])
            touched, moves = [], []
            for n, (width, f, best) in enumerate(zip(WIDTHS, model.filters, winners)):
                own = back[:, n * FILTERS : (n + 1) * FILTERS]
                for k in range(width):
                    place = np.minimum(best + k, len(vectors) - 1)
                    grad = np.einsum("df,dfe->ef", own, vectors[place])
                    moved = own[:, :, None] * f[k].T[None]
                    seen["f"][n][k] += grad**2
                    f[k] -= rate * grad / np.sqrt(seen["f"][n][k])
                    for s in slots:
                        touched.append(s[place].ravel())
                        moves.append(moved.reshape(-1, DIMENSIONS))
            unique, which = np.unique(np.concatenate(touched), return_inverse=True)
            grad = np.zeros((len(unique), DIMENSIONS))
            np.add.at(grad, which, np.concatenate(moves))
            seen["e"][unique] += (grad**2).mean(1)
            model.embedding[unique] -= rate * grad / np.sqrt(seen["e"][unique])[:, None]
            model.embedding[0] = 0
    return model


def best_threshold(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The logit that separates the labels best; the share of false alarms weighs ``ALARM_COST`` times that of misses.

    ``toxic`` and ``clean`` count the texts at each of the different ``logits``.
    """
    order = np.argsort(-logits)
    hits = np.append(0, np.cumsum(toxic[order])) / max(1, toxic.sum())
    alarms = np.append(0, np.cumsum(clean[order])) / max(1, clean.sum())
    value = hits - ALARM_COST * alarms
    best = np.flatnonzero(value >= value.max() - 1e-12)
    ranked = np.concatenate([[logits.max() + 1], logits[order], [logits.min() - 1]])
    return float(np.mean([(ranked[k] + ranked[k + 1]) / 2 for k in best]))


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
    """Fit on the labelled documents: a sample teaches the network, and all others set its thresholds.

    ``labels`` has ``doc_id`` and the label; a bounded sample of it is drawn
    first, so only the sampled documents' texts are gathered, whatever their
    length.  A fifth of the sample is kept for the thresholds too, so that small
    tables have some.  Rows with a null label or text are not used.
    """
    draw = F.xxhash64(F.col("doc_id"))
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("_toxic"))
    counts = {r[0]: r[1] for r in known.groupBy("_toxic").count().collect()}
    chance = F.create_map(*[F.lit(x) for k in (0, 1) for x in (k, min(1.0, (2 * per_label + 100) / max(1, counts.get(k, 0))))])
    drawn = known.where(F.pmod(draw, F.lit(1 << 20)) < chance[F.col("_toxic")] * (1 << 20))
    ranked = drawn.withColumn("_rank", F.row_number().over(Window.partitionBy("_toxic").orderBy(draw, "doc_id"))).where(F.col("_rank") <= per_label)
    texts = documents.where("text <> ''").select("doc_id", "text").join(F.broadcast(ranked), "doc_id")
    before = F.sum(F.length("text")).over(Window.partitionBy("_toxic").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1))
    sample = texts.withColumn("_before", F.coalesce(before, F.lit(0))).where(F.col("_before") < CHARACTERS_PER_LABEL).select("_rank", "_toxic", "text").collect()
    sample.sort()
    taught = [r for r in sample if r[0] % 5]
    model = fit([r[2] for r in taught], [r[1] for r in taught])
    model.languages = language.train(documents)
    last = F.create_map(*[F.lit(x) for k in (0, 1) for x in (k, max((r[0] for r in taught if r[1] == k), default=0))])
    learned = ranked.where((F.col("_rank") % 5 != 0) & (F.col("_rank") <= last[F.col("_toxic")])).select("doc_id", "_toxic")
    others = known.join(F.broadcast(learned), ["doc_id", "_toxic"], "left_anti")
    calibrate(model, documents.where("text <> ''"), others.select("doc_id", F.col("_toxic").alias("toxic")))
    return model


def logit_counts(model: ToxicityModel, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` labels of texts by ``language`` and ``step``, their logit in steps of ``LOGIT_STEP``.

    Every text is read where it lies, labelled or not, and only its id,
    language and step go to its label: texts are never shuffled.
    """
    read = documents.select("doc_id", "text")
    schema = read.select("doc_id", F.lit(0).alias("language"), F.lit(0).alias("step")).schema

    def place(batches):
        projected = model.projections()
        for batch in batches:
            text = batch.column("text")
            steps = np.round(np.clip(model.logits(text, projected), -30, 30) / LOGIT_STEP).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(language.detect(model.languages, text)[0], pa.int32()), pa.array(steps)], names=schema.names)

    placed = read.mapInArrow(place, schema).join(labels.select("doc_id", "toxic"), "doc_id")
    return placed.groupBy("language", "step").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))


def calibrate(model: ToxicityModel, documents: DataFrame, labels: DataFrame) -> None:
    """Set the threshold of each language, and of all texts together for the others, from every labelled text."""
    rows = np.array([tuple(r) for r in logit_counts(model, documents, labels).collect()], np.int64).reshape(-1, 4)
    for k, name in [(None, ""), *enumerate(model.languages.languages)]:
        own = rows if k is None else rows[rows[:, 0] == k]
        if own[:, 2:].sum(0).min() >= (1 if k is None else FEWEST_FOR_LANGUAGE):
            steps, which = np.unique(own[:, 1], return_inverse=True)
            model.thresholds[name] = best_threshold(steps * LOGIT_STEP, *[np.bincount(which, own[:, c]) for c in (2, 3)])


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) for each whole text.

    Null and empty texts get the score of a text without words.  Other
    columns pass through; columns with these two names are replaced.
    """
    documents = documents.drop("score", "predicted")
    schema = documents.select("*", F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema

    def score(batches):
        projected = model.projections()
        for batch in batches:
            found = model.scores(batch.column("text"), projected)
            columns = [*batch.columns, pa.array(found, pa.float64()), pa.array((found >= 0.5).astype(np.int32), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "score", "predicted"])

    return documents.mapInArrow(score, schema)


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with a fifth of the labelled ones held out of the training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(documents.where(~held_out).select("doc_id", "text", "lang"), labels.where(~held_out))
    return with_toxicity(documents.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "score", "predicted")

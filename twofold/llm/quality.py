"""Quality rules with robust multivariate outliers.

Two fixed rules reject very short and very repetitive texts.  The others are
judged by how their statistics sit together: for each language and source a
minimum-covariance-determinant (MCD) estimate describes the bulk of the texts,
and a text too far from it by Mahalanobis distance is rejected.

The estimate covers all rows.  Starting from medians, each round keeps the half
of a group's texts nearest to the current centre and refits centre and
covariance to them (a C-step, which never raises the determinant).  A round is
two aggregations with partial sums, so a group holding most texts is never
gathered in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twofold.llm.scratch import Scratch
from twofold.llm.textscan import byte_codes, chunks, shingles, span_hashes, words
from twofold.operators.lookup import lookup_join

SYMBOLS = b"[#*$%&|<>]"[1:-1]
WINDOW = 5
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Transformed statistics that the outlier test looks at.
FEATURES = ("_length", "_word_size", "_symbols", "_lines", "_repeats")
#: Smallest spread of each feature that counts as variation, so that a feature that hardly varies cannot reject on its own.
LEAST_SPREAD = (0.5, 0.08, 0.12, 0.12, 0.12)
#: Squared distance beyond which a text is an outlier; normal data passes it once in about 27,000 texts. Menus and link lists ("word | word | word") mostly lie between 30 and 55.
CUTOFF = 28.0
C_STEPS = 4
#: Texts of a group that weigh as much as the estimate of the whole table.
PRIOR_TEXTS = 60
#: Most groups whose estimates (about 250 bytes each) are broadcast; beyond, only those of large groups are.
MOST_BROADCAST_GROUPS = 50_000


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add the counts of ``STATISTICS`` for each whole text (all 0 for a null text).

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts
    lines with a word that equal an earlier line of the text, and
    ``n_repeat_words`` the words inside five-word windows that occur at least
    twice in it.
    """
    documents = documents.drop(*STATISTICS)
    schema = documents.select("*", *[F.lit(0).cast("long").alias(c) for c in STATISTICS]).schema

    def count(batches):
        for batch in batches:
            found = np.zeros((len(STATISTICS), len(batch)), np.int64)
            for first, end, data, starts in chunks(batch.column("text")):
                found[:, first:end] = _counts(data, starts)
            columns = [*batch.columns, *[pa.array(f) for f in found]]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *STATISTICS])

    return documents.mapInArrow(count, schema)


def _counts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    rows = len(starts) - 1
    out = np.zeros((len(STATISTICS), rows), np.int64)
    row, value, begin, end = words(data, starts, byte_codes())
    if not len(row):
        return out
    out[0] = np.bincount(row, minlength=rows)
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    out[1] = np.bincount(row, characters[end] - characters[begin], minlength=rows)
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True
    out[2] = np.diff(np.append(0, np.cumsum(is_symbol[data]))[starts])
    out[3] = _repeated_lines(data, starts, begin, rows)
    first, gram = shingles(row, value, WINDOW)
    if len(first):
        order = np.lexsort((gram, row[first]))
        same = (gram[order][1:] == gram[order][:-1]) & (row[first][order][1:] == row[first][order][:-1])
        repeated = np.zeros(len(order), bool)
        repeated[order[1:]] |= same
        repeated[order[:-1]] |= same
        cover = np.zeros(len(row) + 1, np.int64)
        np.add.at(cover, first[repeated], 1)
        np.add.at(cover, first[repeated] + WINDOW, -1)
        out[4] = np.bincount(row[np.cumsum(cover)[:-1] > 0], minlength=rows)
    return out


def _repeated_lines(data: np.ndarray, starts: np.ndarray, word_begin: np.ndarray, rows: int) -> np.ndarray:
    breaks = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate([starts[:-1], breaks + 1]))
    begin = begin[begin < len(data)]
    end = np.append(begin[1:], len(data))
    end = end - (data[end - 1] == 10)  # without the line break
    holds = np.searchsorted(word_begin, end) > np.searchsorted(word_begin, begin)
    begin, end = begin[holds], end[holds]
    row = np.searchsorted(starts, begin, "right") - 1
    value = span_hashes(data, begin, end, byte_codes(b""))
    order = np.lexsort((value, row))
    again = (value[order][1:] == value[order][:-1]) & (row[order][1:] == row[order][:-1])
    return np.bincount(row[order][1:][again], minlength=rows)


def features() -> list[Column]:
    """The statistics on scales on which ordinary texts are about normal."""
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    lines = F.col("n_dup_lines") / (F.lit(1.0) + n / 10)
    values = (F.log1p(n), F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n), F.sqrt(F.col("n_symbols") / n), F.sqrt(lines), F.sqrt(F.col("n_repeat_words") / n))
    return [v.alias(name) for v, name in zip(values, FEATURES)]


def _distance() -> Column:
    """Squared Mahalanobis distance from the group's centre."""
    off = [F.col(f) - F.col("_centre")[k] for k, f in enumerate(FEATURES)]
    size = len(FEATURES)
    terms = [F.col("_inverse")[i * size + j] * off[i] * off[j] * (1 if i == j else 2) for i in range(size) for j in range(i, size)]
    return sum(terms[1:], terms[0])


_MODEL = "_group string, _n long, _centre array<double>, _inverse array<double>"


def _invert(batches):
    """Centre and inverse covariance of each group from its moments."""
    size = len(FEATURES)
    floor = np.diag(np.square(LEAST_SPREAD))
    for frame in batches:
        rows = []
        for r in frame.itertuples(index=False):
            centre = np.array(r.means, float)
            cross = np.zeros((size, size))
            cross[np.triu_indices(size)] = r.products
            cross = np.triu(cross) + np.triu(cross, 1).T
            spread = (cross - np.outer(centre, centre)) * r.scale + floor
            rows.append((r.group, r.n, centre, np.linalg.inv(spread).ravel()))
        yield pd.DataFrame(rows, columns=["_group", "_n", "_centre", "_inverse"])


def _refit(chosen: DataFrame, scale: float) -> DataFrame:
    means = F.array(*[F.avg(f) for f in FEATURES]).alias("means")
    products = F.array(*[F.avg(F.col(a) * F.col(b)) for i, a in enumerate(FEATURES) for b in FEATURES[i:]]).alias("products")
    moments = chosen.groupBy(F.col("_group").alias("group")).agg(F.count("*").alias("n"), means, products).withColumn("scale", F.lit(scale))
    return moments.mapInPandas(_invert, _MODEL)


#: Covariance of the nearest half of five-dimensional normal data, scaled back to that of all of it.
HALF_SCALE = 2.1


def _with_estimates(rows: DataFrame, model: DataFrame, how: str = "inner") -> DataFrame:
    """Attach each group's estimate to its rows, without bringing a large group into one task."""
    return lookup_join(rows, model.withColumn("_weight", F.col("_n")), ["_group"], "_weight", model.count(), how, max_broadcast_rows=MOST_BROADCAST_GROUPS)


def mcd_estimates(rows: DataFrame, scratch: Scratch, steps: int = C_STEPS) -> DataFrame:
    """One MCD centre and inverse covariance for each ``_group`` of rows with ``FEATURES``."""
    medians = rows.groupBy("_group").agg(F.count("*").alias("_n"), F.array(*[F.percentile_approx(f, 0.5, 1000) for f in FEATURES]).alias("_centre"))
    start = F.array(*[F.lit(1.0 / s**2 if i == j else 0.0) for i, s in enumerate(LEAST_SPREAD) for j in range(len(FEATURES))])
    model = scratch.table(medians.withColumn("_inverse", start).select("_group", "_n", "_centre", "_inverse"), "centres")
    for _ in range(steps):
        far = _with_estimates(rows, model).select("_group", _distance().alias("_far"))
        half = far.groupBy("_group").agg(F.percentile_approx("_far", 0.5, 1000).alias("_half"))
        bounded = scratch.table(model.join(half, "_group"), "halves")
        model = scratch.table(_refit(_with_estimates(rows, bounded).where(_distance() <= F.col("_half")), HALF_SCALE), "centres")
    return model


def shrink(model: DataFrame, prior: float = PRIOR_TEXTS) -> DataFrame:
    """Draw each group's centre and covariance towards the whole table's, the more the fewer texts it has.

    The estimate of a group of n texts has the weight ``n / (n + prior)``.
    """
    size = len(FEATURES)
    whole = model.where(F.col("_group") == "").first()
    if whole is None:
        return model
    centre, spread = np.array(whole["_centre"]), np.linalg.inv(np.array(whole["_inverse"]).reshape(size, size))

    def blend(batches):
        for frame in batches:
            rows = []
            for r in frame.itertuples(index=False, name=None):
                own = 2 * r[1] / (2 * r[1] + prior)  # an estimate rests on half of the texts
                mixed = own * np.linalg.inv(np.array(r[3]).reshape(size, size)) + (1 - own) * spread
                rows.append((r[0], r[1], own * np.array(r[2]) + (1 - own) * centre, np.linalg.inv(mixed).ravel()))
            yield pd.DataFrame(rows, columns=["_group", "_n", "_centre", "_inverse"])

    return model.select("_group", "_n", "_centre", "_inverse").mapInPandas(blend, _MODEL)


def quality_verdicts(documents: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Statistics and verdict for every row of ``doc_id, text, lang, source``.

    ``base_failed`` marks texts with under ten words or with more than a fifth
    of their words in repeated windows; the outlier test judges the rest, from
    estimates that leave the failed ones out.  A null language or source forms
    a group of its own.  The smaller a group, the more its estimate leans on the
    whole table's.
    """
    scratch = Scratch(documents.sparkSession, "quality")
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    key = F.to_json(F.struct("lang", "source"))
    counted = text_statistics(documents.select("doc_id", "text", key.alias("_group"))).drop("text")
    stored = scratch.table(counted.withColumn("base_failed", failed), "statistics")
    rows = stored.select("*", *features())
    sound = rows.where(~F.col("base_failed")).select("_group", *FEATURES)
    # "" is the whole table
    both = sound.select(F.explode(F.array(F.lit(""), F.col("_group"))).alias("_group"), *FEATURES)
    model = scratch.table(shrink(mcd_estimates(both, scratch)), "estimates")
    judged = _with_estimates(rows, model, "left")
    kept = ~F.col("base_failed") & F.coalesce(_distance() <= cutoff, F.lit(True))
    return judged.select("doc_id", *STATISTICS, "base_failed", kept.alias("kept"), _distance().alias("distance"))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality verdict of every document."""
    return quality_verdicts(spark.read.parquet(f"{tables_dir}/documents.parquet"))

"""Smoothed models: sums, a published example, plain numpy and the jobs' SQL.  Words are made up for the tests."""
import glob
import os
import random
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows, duck_rows
from pyspark.sql import functions as F
from twofold.operators import backoff
from twofold.operators import smoothing as sm
from twofold.plans import smoothing

# Gale and Sampson's counts of prosodic patterns: count value and how many patterns have it.
PROSODY = {
    1: 120, 2: 40, 3: 24, 4: 13, 5: 15, 6: 5, 7: 11, 8: 2, 9: 2, 10: 1, 12: 3, 14: 2, 15: 1, 16: 1, 17: 3, 19: 1, 20: 3, 21: 2, 23: 3, 24: 3, 25: 3,
    26: 2, 27: 2, 28: 1, 31: 2, 32: 2, 33: 1, 34: 2, 36: 2, 41: 3, 43: 1, 45: 3, 46: 1, 47: 1, 50: 1, 71: 1, 84: 1, 101: 1, 105: 1, 121: 1, 124: 1,
    146: 1, 162: 1, 193: 1, 199: 1, 224: 1, 226: 1, 254: 1, 257: 1, 339: 1, 421: 1, 456: 1, 481: 1, 483: 1, 1140: 1, 1256: 1, 1322: 1, 1530: 1,
    2131: 1, 2395: 1, 6925: 1, 7846: 1,
}


@pytest.fixture(scope="module")
def triples(spark):
    rng = random.Random(3)
    counts = {(rng.choice("abcd"), rng.choice("abcde"), rng.choice("abcdefgh")): (rng.randint(0, 4), rng.randint(0, 3)) for _ in range(160)}
    return spark.createDataFrame([(*k, *v) for k, v in counts.items() if sum(v)], "x string, y string, z string, r0 long, r1 long")


def test_kneser_ney_contexts_sum_to_one(spark, triples):
    rows = sm.kneser_ney(triples.withColumn("count", F.col("r0") + F.col("r1")).drop("r0", "r1")).collect()
    p = {r.ngram: r.probability for r in rows}
    backoff = {r.ngram.rsplit(" ", 1)[0]: r.backoff for r in rows if r.n > 1}
    words = [r.ngram for r in rows if r.n == 1]
    after = lambda gram: p[gram] if gram in p else backoff.get(gram.rsplit(" ", 1)[0], 1.0) * after(gram.split(" ", 1)[1])
    assert abs(sum(p[w] for w in words) - 1) < 1e-12
    for context in backoff:
        assert abs(sum(after(f"{context} {w}") for w in words) - 1) < 1e-12


def test_pruned_contexts_still_sum_to_one(spark, triples):
    words, pairs, trigrams = sm.kneser_ney_tables(triples.withColumn("count", F.col("r0") + F.col("r1")).drop("r0", "r1"))
    one = {r.z: r.probability for r in words.collect()}
    pair_rows = pairs.collect()
    two, after = {(r.y, r.z): r.probability for r in pair_rows}, {r.y: r.backoff for r in pair_rows}
    whole = {(r.x, r.y, r.z): r for r in trigrams.collect()}
    pair = lambda y, z: two.get((y, z), after[y] * one[z])
    kept = sm.prune(trigrams, 0.002).collect()
    assert 0 < len(kept) < len(whole) and min(r.loss for r in kept) >= 0.002
    left = {(r.x, r.y, r.z): r.probability for r in kept}
    for (x, y), weight in {(r.x, r.y): r.backoff for r in kept}.items():
        new = {z: left.get((x, y, z), weight * pair(y, z)) for z in one}
        assert abs(sum(new.values()) - 1) < 1e-9
    # the stated loss is what removing that trigram alone costs
    total = sum(r["count"] for r in whole.values())
    for r in kept[:20]:
        old = {z: whole[r.x, r.y, z].probability if (r.x, r.y, z) in whole else whole[r.x, r.y, r.z].backoff * pair(r.y, z) for z in one}
        stay = [z for z in one if (r.x, r.y, z) in whole and z != r.z]
        weight = (1 - sum(old[z] for z in stay)) / (1 - sum(pair(r.y, z) for z in stay))
        new = {z: old[z] if z in stay else weight * pair(r.y, z) for z in one}
        cost = sum(p * np.log2(p / new[z]) for z, p in old.items() if p > 0)
        assert abs(r.loss - r.context_count / total * cost) < 1e-9


def test_only_three_whole_words_enter(spark):
    grams = ["a b c", "a b", "a b c d", " a b", "a  b c", "a b ", "a b\tc d", "a b c\n"]
    found = sm.word_triples(spark.createDataFrame([(g, 1, 0) for g in grams], "ngram string, r0 long, r1 long")).collect()
    assert [tuple(r)[:3] for r in found] == [("a", "b", "c"), ("a", "b\tc", "d"), ("a", "b", "c\n")]


def test_good_turing_gives_the_published_example(spark):
    found = {r.r: r for r in sm.good_turing_classes(spark.createDataFrame(list(PROSODY.items()), "r long, n long")).collect()}
    # the published line has the slope -1.389 in logarithms and serves every count
    for r in (1, 2, 50, 7846):
        assert abs(found[r].adjusted - (r + 1) * ((r + 1) / r) ** -1.389) < 1e-3
    unseen = 1 - sum(r.n * r.probability for r in found.values())
    assert abs(unseen - 120 / 30902) < 1e-12
    assert [tuple(r)[2:] for r in sm.good_turing_classes(spark.createDataFrame([(3, 4)], "r long, n long")).collect()] == [(3.0, 0.25)]


def test_weights_equal_a_numpy_fit(spark, triples):
    shares = sm.conditional_shares(triples, "r0", 8)
    fitted = sm.fit_weights(shares, "r1")
    rows = np.array([(r.f3, r.f2, r.f1, r.f0, r.r1) for r in shares.collect()], float)
    rows = rows[rows[:, 4] > 0]
    entropy = lambda w: -(rows[:, 4] * np.log2(rows[:, :4] @ w)).sum() / rows[:, 4].sum()
    w, before = np.full(4, 0.25), np.inf
    for _ in range(20_000):
        assert entropy(w) <= before + 1e-12
        before = entropy(w)
        w = w * (rows[:, 4:] * rows[:, :4] / (rows[:, :4] @ w)[:, None]).sum(0) / rows[:, 4].sum()
    assert abs(sum(fitted.weights) - 1) < 1e-9 and abs(entropy(np.array(fitted.weights)) - fitted.cross_entropy) < 1e-9
    assert entropy(w) <= fitted.cross_entropy <= entropy(w) * 1.0001
    assert sm.fit_weights(shares.where("r1 = 0"), "r1") is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (smoothing.kneser_ney_trigram_model, smoothing.KNESER_NEY_SQL),
    (smoothing.good_turing_model, smoothing.GOOD_TURING_SQL),
    (smoothing.prune_trigram_model, smoothing.PRUNED_MODEL_SQL),
    (smoothing.score_running_text, smoothing.RUNNING_TEXT_SQL),
])
def test_job_matches_sql(spark, data_dir, job, sql, folder):
    frame = job(spark, f"{data_dir}/{folder}")
    assert_same_rows([tuple(r) for r in frame.collect()], duck_rows(f"{data_dir}/{folder}", sql, frame.columns), rel=1e-9)


def test_weights_of_a_stored_corpus(spark, data_dir):
    rows = smoothing.fit_interpolation_weights(spark, f"{data_dir}/sf0.001").collect()
    assert [r.half for r in rows] == [0, 1]
    for r in rows:
        assert abs(sum(tuple(r)[1:5]) - 1) < 1e-9 and min(tuple(r)[1:5]) >= 0 and r.cross_entropy > 0


def test_running_text_over_many_batches_stays_small(spark, scratch, monkeypatch):
    rng = random.Random(12)
    words = ["".join(rng.choices("aeioklmnrst", k=rng.randint(2, 9))) for _ in range(900)]  # made-up words
    texts = [" ".join(rng.choices(words, [1 / k for k in range(1, 901)], k=rng.randint(1, 600))) for _ in range(300)]
    rows = [*enumerate([*texts, None, "", "one", "two words"])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    monkeypatch.setattr(backoff, "BATCH_TOKENS", 5000)
    monkeypatch.setattr(backoff, "BUCKET_TOKENS", 7000)
    spark.conf.set("twofold.output.dir", f"{scratch}/out")
    try:
        frame = smoothing.score_running_text(spark, scratch)
        got = [tuple(r) for r in frame.collect()]
    finally:
        spark.conf.unset("twofold.output.dir")
    spark.read.parquet(f"{scratch}/documents.parquet").coalesce(1).write.parquet(f"{scratch}/one")
    os.makedirs(f"{scratch}/duck")
    shutil.copy(glob.glob(f"{scratch}/one/part-*.parquet")[0], f"{scratch}/duck/documents.parquet")
    assert_same_rows(got, duck_rows(f"{scratch}/duck", smoothing.RUNNING_TEXT_SQL, frame.columns), rel=1e-9)
    stored = sum(os.path.getsize(f) for f in glob.glob(f"{scratch}/out/**/*.parquet", recursive=True))
    assert stored < 2 * sum(map(len, texts))
    # the tokens of each half are counted without reading the words, which are stored compressed
    files = glob.glob(f"{scratch}/out/running-text/*/batches/*.parquet")
    totals = backoff._half_tokens(spark.read.parquet(*files))
    scanned = totals._jdf.queryExecution().executedPlan().toString().split("ReadSchema: ")[1]
    assert "sizes" in scanned and "places" not in scanned
    assert {r.half: r.tokens for r in totals.collect()} == {half: sum(r[1] for r in got if r[0] % 2 == half) for half in (0, 1)}
    assert pq.ParquetFile(files[0]).metadata.row_group(0).column(0).compression == "ZSTD"

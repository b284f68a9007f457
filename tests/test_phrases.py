"""Use of phrases over time, collocations and corrections, on made-up n-grams and against SQL."""
import math
import random

import pytest
from helpers import assert_same_rows, duck_rows
from pyspark.sql import functions as F
from twofold.operators import phrases
from twofold.operators.corrections import _keys, nearest_known
from twofold.plans import phrases as jobs


def test_shares_by_decade(spark, scratch):
    rows = [("a", 1899, 3), ("a", 1890, 1), ("b", 1895, 4), ("a", 1900, 2), ("b", 1925, 5), ("b", -1, 7), ("c", 1950, 1), ("d", 1951, -1), ("a", None, 9)]
    records = spark.createDataFrame(rows, "ngram string, year long, occurrences long")
    got = {(r.ngram, r.decade): tuple(r)[2:] for r in phrases.usage_by_decade(spark, records, f"{scratch}/usage").collect()}
    assert got == {
        ("a", 1890): (4, 0.5, 0.6), ("b", 1890): (4, 0.5, 0.4), ("a", 1900): (2, 1.0, 0.6),
        ("b", 1920): (5, 1.0, 1.0), ("b", -10): (7, 1.0, 1.0), ("c", 1950): (1, None, None), ("d", 1950): (-1, None, None),
    }


def test_collocations_of_a_small_corpus(spark, scratch):
    # "new york" always stands together; "the" goes with anything; the last four are no pairs
    rows = [("new york", 20), ("the cat", 10), ("the dog", 10), ("a cat", 10), ("a dog", 10), ("a  b", 90), ("one", 90), ("a b c", 90), ("x y", 0)]
    counts = spark.createDataFrame(rows, "ngram string, occurrences long")
    found = phrases.collocations(spark, counts, 10.83, f"{scratch}/pairs").collect()
    assert [tuple(r)[:3] for r in found] == [("new", "york", 20)]
    assert math.isclose(found[0].expected, 20 * 20 / 60)
    assert math.isclose(found[0].score, 2 * (20 * math.log(3) + 40 * math.log(1.5)))
    assert phrases.collocations(spark, counts.where("false"), 10.83, f"{scratch}/none").count() == 0


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long))) if len(long) == len(short) + 1 else False


def test_corrections_equal_comparing_all(spark):
    rng = random.Random(4)
    made = lambda: "".join(rng.choice("ab \U0001f600\u05d0") for _ in range(rng.randint(0, 6)))
    long = "x" * 3000
    model = {made(): rng.choice([0.1, 0.2, 0.3, None]) for _ in range(300)} | {long + "y": 0.5, long + "zz": 0.9}
    texts = sorted({made() for _ in range(600)} - model.keys()) + [long]
    want = set()
    for text in texts:
        near = {g: p for g, p in model.items() if one_apart(text, g)}
        best = max((p for p in near.values() if p is not None), default=None)
        want |= {(text, g, p) for g, p in near.items() if p == best}
    found = nearest_known(spark.createDataFrame([(t,) for t in texts], "ngram string"), spark.createDataFrame(list(model.items()), "ngram string, probability double"))
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_texts_have_one_hash_more_than_characters(spark):
    texts = spark.createDataFrame([("abcd",), ("aab",), ("",), (None,)], "text string")
    hashes = texts.select("text", _keys(F.col("text"))).groupBy("text").count().collect()
    assert {r.text: r["count"] for r in hashes} == {"abcd": 5, "aab": 3, "": 1, None: 1}


def test_repeated_suggestions_stay_and_null_texts_have_none(spark):
    texts = spark.createDataFrame([(None,), ("ab",), ("cab",)], "ngram string")
    model = spark.createDataFrame([(None, 0.9), ("ba", 0.5), ("a", 0.1), ("a", 0.1)], "ngram string, probability double")
    assert [tuple(r) for r in nearest_known(texts, model).collect()] == [("ab", "a", 0.1)] * 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.phrase_usage_over_time, jobs.PHRASE_USAGE_SQL), (jobs.find_collocations, jobs.COLLOCATIONS_SQL), (jobs.suggest_corrections, jobs.CORRECTIONS_SQL)])
def test_job_matches_sql(spark, data_dir, job, sql, folder):
    frame = job(spark, f"{data_dir}/{folder}")
    rows = [tuple(r) for r in frame.collect()]
    assert rows
    assert_same_rows(rows, duck_rows(f"{data_dir}/{folder}", sql, frame.columns), rel=1e-9)

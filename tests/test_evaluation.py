"""Evaluation of models on made-up n-grams, worked out by hand and by plain loops."""
import math
import random

import pytest
from helpers import assert_same_rows, duck_rows
from pyspark.sql import functions as F
from twofold.operators import evaluation as ev
from twofold.operators import model_store
from twofold.operators.context import with_context
from twofold.plans import evaluation


def test_cross_entropy_of_a_small_corpus(spark):
    model = spark.createDataFrame([("a b c", 0.5, 0.2), ("a b d", 0.25, 0.0), ("x y z", 0.25, 0.2), ("q q q", 1.0, None)], "ngram string, one double, two double")
    test = spark.createDataFrame([("a b c", 3), ("a b d", 1), ("new one here", 4)], "ngram string, occurrences long")
    rows = {r.mode: r for r in ev.cross_entropy(test, model, ["one", "two"]).collect()}
    # the first model's total is 2: shares 1/4 and 1/8; the second's is 0.4: share 1/2
    assert tuple(rows["one"]) == ("one", 8, 4, (3 * 2 + 1 * 3) / 4)
    assert tuple(rows["two"]) == ("two", 8, 3, 1.0)
    assert [tuple(r) for r in ev.cross_entropy(test.where("false"), model, ["one"]).collect()] == [("one", 0, 0, None)]
    assert [tuple(r) for r in ev.cross_entropy(test, model.where("false"), ["one"]).collect()] == [("one", 8, 0, None)]


def test_next_word_accuracy_equals_counting(spark):
    rng = random.Random(2)
    words = ["a", "b", "", "c"]
    model = {" ".join(rng.choice(words) for _ in range(rng.randint(1, 2))) + " " + str(k): rng.choice([0.0, 0.1, 0.2, 0.3]) for k in range(300)}
    model |= {"solo": 0.1, "  ": 0.5, "d e 1": None}
    test = {g: rng.randint(1, 9) for g in rng.sample(sorted(model), 120)} | {"a b unseen": 5, "new words 1": 2}
    frame = with_context(spark.createDataFrame(list(model.items()), "ngram string, probability double"))
    context = {r.ngram: (r.w1, r.w2) for r in with_context(spark.createDataFrame([(g,) for g in {*model, *test}], "ngram string")).collect()}
    want = {}
    for gram, n in test.items():
        inside = [p for g, p in model.items() if context[g] == context[gram]]
        own = model.get(gram)
        place = sum(p is not None and p >= own for p in inside) if own is not None else math.inf
        row = want.setdefault(context[gram], [0, 0, 0, bool(inside)])
        row[0] += n
        row[1] += n * (place <= 1)
        row[2] += n * (place <= 5)
    got = ev.next_word_accuracy(spark.createDataFrame(list(test.items()), "ngram string, occurrences long"), frame).collect()
    assert {(r.w1, r.w2): list(r)[2:] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("hot_rows", [2, 1_000_000])
def test_likeliest_changes(spark, hot_rows):
    rows = [
        ("a b 1", "a", "b", 0.5, 0.4), ("a b 2", "a", "b", 0.4, 0.5),  # replaced
        ("c d 1", "c", "d", 0.5, 0.2), ("c d 2", "c", "d", None, 0.2),  # joined by a new tie
        ("e", "e", None, 0.1, 0.3), ("e ", "e", None, 0.1, 0.1),  # a tie is broken
        ("f g 1", "f", "g", None, 0.1), ("h i 1", "h", "i", 0.1, 0.2), ("j k 1", "j", "k", None, None),
    ]
    models = spark.createDataFrame(rows, "ngram string, w1 string, w2 string, old_probability double, new_probability double")
    got = {r.ngram: r.change for r in ev.likeliest_changes(models, hot_rows=hot_rows).collect()}
    assert got == {"a b 1": "left", "a b 2": "entered", "c d 2": "entered", "e ": "left", "f g 1": "entered"}


def test_a_lookup_opens_few_files(spark, scratch):
    model = with_context(spark.range(4000).selectExpr("concat('a', id % 500, ' b ', id) ngram", "id / 4000 probability"))
    folders = model_store.store_by_context(model, f"{scratch}/model")
    requests = spark.createDataFrame([("a7 b", "a7", "b"), ("no such", "no", "such")], "request string, w1 string, w2 string")
    files = len(spark.read.parquet(f"{scratch}/model").inputFiles())
    opened = model_store.stored_contexts(spark, f"{scratch}/model", requests, folders).select(F.input_file_name()).distinct().count()
    assert opened <= files / 5
    found = [tuple(r)[:2] for r in model_store.continuations(spark, f"{scratch}/model", requests, folders).collect()]
    assert sorted(found, key=str) == sorted([("a7 b", f"a7 b {k}") for k in range(7, 4000, 500)] + [("no such", None)], key=str)


def test_places_are_limited_before_the_shuffle(spark):
    model = with_context(spark.range(100).selectExpr("concat('a b ', id) ngram", "rand() probability"))
    plan = ev.continuation_places(model)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (evaluation.evaluate_on_new_corpus, evaluation.NEW_CORPUS_EVALUATION_SQL),
    (evaluation.next_word_accuracy, evaluation.NEXT_WORD_ACCURACY_SQL),
    (evaluation.model_release_changes, evaluation.MODEL_CHANGES_SQL),
    (evaluation.lookup_continuations, evaluation.CONTINUATIONS_SQL),
])
def test_job_matches_sql(spark, data_dir, job, sql, folder):
    frame = job(spark, f"{data_dir}/{folder}")
    assert_same_rows([tuple(r) for r in frame.collect()], duck_rows(f"{data_dir}/{folder}", sql, frame.columns), rel=1e-9)

"""Text, SequenceFile and saved-table formats."""
import glob

import pytest

from twofold.operators.context import context_order, rank_within_context, with_context
from twofold.plans.estimate import write_result
from twofold.sources.sequencefile import read_sequencefile, write_sequencefile


def test_sequencefile_round_trip_keeps_every_line(spark, scratch):
    # Made-up lines covering the awkward cases of a corpus file.
    lines = [
        (0, ""), (1, "\t\t"), (2, "a\tb\r"), (3, "line\nbreak"), (4, "x" * 5000), (5, "שלום\tעולם"),
        (-3, "negative key"), (2**40 + 1, "wide key"),
    ]
    df = spark.createDataFrame(lines, "record_id long, line string")
    path = f"{scratch}/seq"
    write_sequencefile(df, path)
    back = sorted(tuple(r) for r in read_sequencefile(spark, path).collect())
    assert back == sorted(lines)
    head = open(glob.glob(f"{path}/part-*")[0], "rb").read(100)
    assert b"org.apache.hadoop.io.LongWritable" in head and b"org.apache.hadoop.io.Text" in head


def test_sequencefile_of_missing_values(spark, scratch):
    lines = spark.createDataFrame([(1, None), (None, "no key")], "record_id long, line string")
    write_sequencefile(lines.where("record_id = 1"), f"{scratch}/null-line")
    assert [tuple(r) for r in read_sequencefile(spark, f"{scratch}/null-line").collect()] == [(1, "")]
    with pytest.raises(Exception, match="needs a record_id"):
        write_sequencefile(lines, f"{scratch}/null-key")


def test_result_text_is_unquoted_and_java_formatted(spark, scratch):
    model = spark.createDataFrame([('a "b c', 1e-7)], "ngram string, probability double")
    write_result(model, f"{scratch}/out")
    data = b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{scratch}/out/part-*")))
    assert data == b'a "b c\t1.0E-7\t\n'


def test_context_sort_and_rank(spark):
    model = spark.createDataFrame(
        [("a b x", 0.1), ("a b y", 0.2), ("a c x", 0.9), ("a a z", 0.0), ("a b w", 0.2)],
        "ngram string, probability double",
    )
    ordered = [r.ngram for r in with_context(model).orderBy(*context_order()).collect()]
    assert ordered == ["a a z", "a b w", "a b y", "a b x", "a c x"]
    ranks = {r.ngram: r.rank for r in rank_within_context(with_context(model)).collect()}
    assert ranks == {"a a z": 1, "a b w": 1, "a b y": 1, "a b x": 3, "a c x": 1}


def test_rank_split_path_equals_broadcast_path(spark):
    rows = [(f"h h {i}", float(i % 3)) for i in range(50)] + [("h", 0.5), ("h", 0.5), ("q r s", float("nan"))]
    model = with_context(spark.createDataFrame(rows, "ngram string, probability double"))
    a = sorted(repr(tuple(r)) for r in rank_within_context(model).collect())
    b = sorted(repr(tuple(r)) for r in rank_within_context(model, hot_rows=5).collect())
    c = sorted(repr(tuple(r)) for r in rank_within_context(model, hot_values=3, hot_rows=5).collect())
    assert a == b == c


def test_bucketed_ranks_equal_brute_force(spark):
    import random

    rng = random.Random(3)
    # Made-up model: one hot context with many distinct values, ties and NaN.
    rows = [(f"a b {i}", rng.choice([rng.random(), 0.5, 0.25, float("nan")])) for i in range(3000)]
    rows += [(f"c {i}", rng.random()) for i in range(50)] + [("d", 1.0), ("d", 1.0), ("d e", None)]
    model = with_context(spark.createDataFrame(rows, "ngram string, probability double"))
    got = {r.ngram: r.rank for r in rank_within_context(model, hot_values=10).collect()}
    local = [(r.ngram, r.w1, r.w2, r.probability) for r in model.collect()]

    def greater(p, q):
        if p is None:
            return False
        if q is None:
            return True
        if p != p:
            return q == q
        return q == q and p > q

    for ngram, w1, w2, p in local:
        if p is None:
            want = 1
        else:
            want = 1 + sum(1 for _, x1, x2, q in local if (x1, x2) == (w1, w2) and greater(q, p))
        assert got[ngram] == want, ngram


def saved(spark, rows):
    return spark.createDataFrame(rows, "run_id string, folder string, part_file string, line string")

import math

import pytest
from pyspark.sql import functions as F

from helpers import GOLDEN_CLASSES, GOLDEN_MODEL, golden_lines, heb
from twofold.operators import estimator as est
from twofold.plans.estimate import count_and_classify, estimate_lines, estimate_records
from twofold.sources.corpus import parse_lines, records_of

N = 17


def raw(spark, rows):
    return spark.createDataFrame(rows, "record_id long, line string, source_file string")


def golden_records(spark):
    recs = parse_lines(raw(spark, golden_lines()), "heb")
    return records_of(recs)


def test_golden_class_table(spark, scratch):
    stats = count_and_classify(spark, est.assign_half(golden_records(spark)), (), scratch)
    assert stats.n_total == N
    got = {r.r: (r.n0, r.n1, r.t01, r.t10) for r in stats.classes.collect()}
    assert got == GOLDEN_CLASSES
    counts = {r.ngram: (r.r0, r.r1) for r in stats.counts.collect()}
    assert counts == {heb(g): v[:2] for g, v in GOLDEN_MODEL.items()}


@pytest.mark.parametrize("mode,column", [(est.INTENDED, 3), (est.AS_SHIPPED, 4)])
def test_golden_model(spark, scratch, mode, column):
    model = estimate_lines(spark, raw(spark, golden_lines()), "heb", mode, "drop", scratch)
    got = {r.ngram: r.probability for r in model.collect()}
    want = {heb(g): (v[2] / N) / v[column] for g, v in GOLDEN_MODEL.items()}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == want[g]
    mass = sum(got.values())
    expected = 83 / 170 if mode == est.INTENDED else 71 / 102
    assert math.isclose(mass, expected, rel_tol=1e-12)


def test_golden_result_text_is_ordered(spark, scratch):
    estimate_lines(spark, raw(spark, golden_lines()), "heb", est.INTENDED, "drop", scratch)
    lines = [r.value for r in spark.read.text(f"{scratch}/result").collect()]
    names = [line.split("\t")[0] for line in lines]
    assert names == [heb(g) for g in ["7 A B", "A B C", "A B D", "A B A", "A B E", "B C D"]]
    assert all(line.endswith("\t") for line in lines)
    assert lines[0] == heb("7 A B") + "\t" + repr((6 / 17) / 2) + "\t"


def test_malformed_lines_are_quarantined(spark, scratch):
    rows = [
        (0, heb("A B C") + "\t1990\t5", "heb/3gram/x"),         # three fields suffice
        (1, heb("A B C") + "\t1990", "heb/3gram/x"),            # count missing
        (2, heb("A B C") + "\t1990\t5.0", "heb/3gram/x"),       # not an integer
        (3, "x y z\t1990\tbad", "heb/3gram/x"),                 # filtered before parsing
        (4, heb("A B C") + "\t1990\t 5", "heb/3gram/x"),        # padded count is bad
        (5, "\t\t\t", "heb/3gram/x"),                           # only tabs: fails the filter
    ]
    model = estimate_lines(spark, raw(spark, rows), "heb", est.INTENDED, "drop", scratch)
    assert [(r.ngram, r.probability) for r in model.collect()] == [(heb("A B C"), 0.5)]
    from twofold.plans.estimate import quarantine_of_run

    quarantined = sorted(r.record_id for r in quarantine_of_run(spark, scratch).collect())
    assert quarantined == [1, 2, 4]


def test_strict_mode_fails_and_names_the_record(spark, scratch):
    rows = [(0, heb("A B C") + "\t1990\t5", "heb/3gram/x"), (7, heb("A B C") + "\t1990\tn/a", "heb/3gram/x")]
    with pytest.raises(Exception, match="record_id=7"):
        estimate_lines(spark, raw(spark, rows), "heb", est.INTENDED, "fail", scratch)
    import os
    assert not os.path.exists(f"{scratch}/result")
    assert not os.path.exists(f"{scratch}/counts/_SUCCESS")


def test_numeric_edges(spark, scratch):
    one = spark.createDataFrame([(0, heb("A B C"), 5)], "record_id long, ngram string, occurrences long")
    assert estimate_records(spark, one, (), est.INTENDED, scratch + "/a").first().probability == 0.5
    assert estimate_records(spark, one, (), est.AS_SHIPPED, scratch + "/b").first().probability == 1.0
    zero = spark.createDataFrame([(0, heb("A B C"), 0)], "record_id long, ngram string, occurrences long")
    assert estimate_records(spark, zero, (), est.INTENDED, scratch + "/c").first().probability is None
    negative_key = spark.createDataFrame([(-3, "g", 2)], "record_id long, ngram string, occurrences long")
    assert est.assign_half(negative_key).first().half == 1


def test_no_passing_record(spark, scratch):
    rows = [(0, "x y z\t1990\t3", "heb/3gram/x")]
    model = estimate_lines(spark, raw(spark, rows), "heb", est.INTENDED, "drop", scratch)
    assert model.count() == 0
    empty = golden_records(spark).where(F.lit(False))
    assert est.corpus_total(est.half_counts(est.assign_half(empty))).first().n_total == 0


def test_lookup_join_fallback_equals_broadcast(spark, scratch):
    stats = count_and_classify(spark, est.assign_half(golden_records(spark)), (), scratch)
    fast = stats.lookup().collect()
    split = stats.lookup(max_broadcast_rows=0, hot_rows=2).collect()
    key = lambda r: r.ngram
    assert sorted(fast, key=key) == sorted(split, key=key)


def test_union_sum_and_pairing(spark):
    a = spark.createDataFrame([("g", 1), ("h", 2)], "ngram string, value long")
    b = spark.createDataFrame([("g", 3)], "ngram string, value long")
    assert sorted(map(tuple, est.union_sum(a, b).collect())) == [("g", 4), ("h", 2)]
    nr = spark.createDataFrame([("g", 2), ("h", 1)], "ngram string, value long")
    tr = spark.createDataFrame([("g", 6), ("k", 4)], "ngram string, value long")
    assert [tuple(r) for r in est.pair_stats(nr, tr).collect()] == [("g", 2, 6)]


def test_class_lookup_missing_class_gives_zero(spark):
    counts = spark.createDataFrame([("g", 1, 0), ("h", 3, 0)], "ngram string, r0 long, r1 long")
    classes = est.class_statistics(counts)
    got = {r.ngram: r.n1_at_r0 for r in est.class_lookup(counts, classes).collect()}
    assert got == {"g": 0, "h": 0}


def test_laws_and_swap_invariance(spark, data_dir, scratch):
    from twofold.plans.estimate import corpus_records

    records = corpus_records(spark, f"{data_dir}/sf0.001")
    stats = count_and_classify(spark, records, (), scratch + "/a")
    c = stats.classes.agg(*[F.sum(x).alias(x) for x in ("n0", "n1", "t01", "t10")]).first()
    counts = stats.counts.agg(F.count("*").alias("m"), F.sum("r0").alias("s0"), F.sum("r1").alias("s1")).first()
    assert c.n0 == c.n1 == counts.m
    assert c.t01 == counts.s1 and c.t10 == counts.s0 and c.t01 + c.t10 == stats.n_total
    model = stats.model()
    assert model.groupBy("r0", "r1").agg(F.countDistinct("probability").alias("k")).where("k > 1").count() == 0
    swapped = records.withColumn("half", 1 - F.col("half"))
    other = count_and_classify(spark, swapped, (), scratch + "/b").model()
    a = {r.ngram: r.probability for r in model.collect()}
    b = {r.ngram: r.probability for r in other.collect()}
    assert a == b
    shipped_a = {r.ngram: r.probability for r in stats.model(est.AS_SHIPPED).collect()}
    shipped_b = {r.ngram: r.probability for r in count_and_classify(spark, swapped, (), scratch + "/c").model(est.AS_SHIPPED).collect()}
    assert shipped_a != shipped_b


def test_repartitioning_changes_nothing(spark, data_dir, scratch):
    from twofold.plans.estimate import corpus_records

    records = corpus_records(spark, f"{data_dir}/sf0.001")
    a = count_and_classify(spark, records, (), scratch + "/a").model().collect()
    b = count_and_classify(spark, records.repartition(13), (), scratch + "/b").model().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_model_plan_has_no_sort_merge_join_or_python(spark, data_dir, scratch, capsys):
    from twofold.plans.estimate import corpus_records

    stats = count_and_classify(spark, corpus_records(spark, f"{data_dir}/sf0.001"), (), scratch)
    capsys.readouterr()
    stats.model().explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_attach_class_stat_defaults_to_zero(spark):
    counts = spark.createDataFrame([("g", 1, 0), ("h", 3, 0)], "ngram string, r0 long, r1 long")
    stat = spark.createDataFrame([(1, 7), (9, 8)], "r long, value long")
    got = sorted(map(tuple, est.attach_class_stat(counts, stat, 0).collect()))
    assert got == [("g", 7), ("h", 0)]
    split = sorted(map(tuple, est.attach_class_stat(counts, stat, 0, stat_rows=10**9).collect()))
    assert split == got


def test_heavy_class_missing_from_the_statistic_counts_as_zero(spark):
    counts = spark.createDataFrame([(f"g{k}", 3, 0) for k in range(20)] + [("h", 1, 0)], "ngram string, r0 long, r1 long")
    stat = spark.createDataFrame([(1, 7)], "r long, value long")
    got = est.attach_class_stat(counts, stat, 0, stat_rows=10, max_broadcast_rows=1, hot_rows=5)
    assert sorted(map(tuple, got.collect())) == sorted([(f"g{k}", 0) for k in range(20)] + [("h", 7)])


def test_corpus_scan_pushes_folder_filter_and_prunes_columns(spark, data_dir, capsys):
    from twofold.plans.estimate import corpus_records

    counts = est.half_counts(corpus_records(spark, f"{data_dir}/sf0.001"))
    capsys.readouterr()
    counts.explain("formatted")
    plan = capsys.readouterr().out
    assert "StringStartsWith(source_file,heb/3gram/)" in plan
    assert "ReadSchema: struct<record_id:bigint,line:string,source_file:string>" in plan
    assert plan.count("Exchange (") == 1

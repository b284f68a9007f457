"""Jobs without a fixed result, checked against brute-force versions."""
import math
from collections import Counter, defaultdict

import pytest
from helpers import duck_rows
from pyspark.sql import functions as F
from twofold.functions.text import java_double_text
from twofold.operators import file_sketches
from twofold.operators.context import with_context
from twofold.plans import corpus_jobs, corpus_reports
from twofold.sources.corpus import parse_lines, read_raw_lines

EXACT_DISTINCT = """
SELECT source_file, count(DISTINCT split_part(line, chr(9), 1)) AS exact FROM ngram_lines GROUP BY source_file"""


def test_distinct_ngrams_within_bounds(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        tables = f"{data_dir}/{folder}"
        got = {r.source_file: r.distinct_ngrams for r in corpus_reports.approx_distinct_ngrams(spark, tables).collect()}
        exact = dict(duck_rows(tables, EXACT_DISTINCT, ["source_file", "exact"]))
        assert got.keys() == exact.keys()
        for name, value in exact.items():
            if value < 1000:
                assert got[name] == value
            assert abs(got[name] - value) <= 0.05 * value


def test_count_quantiles_rank_condition(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    totals = sorted(r0 + r1 for r0, r1 in duck_rows(tables, corpus_jobs.HALF_COUNTS_SQL, ["r0", "r1"]))
    m = len(totals)
    rows = corpus_reports.approx_count_quantiles(spark, tables).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        assert r.value in totals
        first = totals.index(r.value) + 1
        last = m - totals[::-1].index(r.value)
        target = r.q * m
        assert first - 0.01 * m <= target <= last + 0.01 * m


def test_result_text_lines(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    lines = {r.ngram: r.line for r in corpus_jobs.result_text_export(spark, tables).collect()}
    model = [tuple(r) for r in corpus_jobs.estimate_hebrew_trigrams(spark, tables).collect()]
    assert len(lines) == len(model)
    for ngram, p in model:
        assert lines[ngram] == f"{ngram}\t{java_double_text(p)}\t"
        printed = float(lines[ngram].split("\t")[1])
        assert (p is None and math.isnan(printed)) or printed == p


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_corpus_sketches_within_bounds(spark, data_dir, folder):
    parsed = with_context(parse_lines(read_raw_lines(spark, f"{data_dir}/{folder}"), by_folder=True).where("passes AND NOT malformed"))
    corpora = defaultdict(list)
    for r in parsed.select("source_file", "ngram", "occurrences", "w1", "w2").collect():
        corpora["/".join(r.source_file.split("/")[:2])].append(r)
    got = {r.corpus: r for r in corpus_reports.corpus_sketches(spark, f"{data_dir}/{folder}").collect()}
    assert got.keys() == corpora.keys()
    for corpus, records in corpora.items():
        row, m = got[corpus], len(records)
        exact = len({r.ngram for r in records})
        assert abs(row.distinct_ngrams - exact) <= 0.05 * exact
        counts = sorted(r.occurrences for r in records)
        for q, value in ((0.5, row.median_count), (0.99, row.p99_count)):
            first, last = counts.index(value) + 1, m - counts[::-1].index(value)
            assert first - 0.01 * m <= q * m <= last + 0.01 * m
        weights = Counter()
        for r in records:
            weights[r.w1, r.w2] += max(r.occurrences, 0)
        shares = {f"{a} {b}": w / weights.total() for (a, b), w in weights.items() if b is not None}
        assert len(set(row.hot_contexts)) == len(row.hot_contexts)
        assert {c for c, s in shares.items() if s >= 0.01} <= set(row.hot_contexts) <= {c for c, s in shares.items() if s >= 0.005}


def test_only_new_files_are_summarised(spark, scratch):
    line = lambda word, k, file: (k, f"{word} {word} {k}\t1990\t{k}\t1\t1", f"lat/3gram/{file}")
    first = [line("a", k, "one") for k in range(1, 11)]
    schema = "record_id long, line string, source_file string"
    store = f"{scratch}/store"
    file_sketches.add_new_files(spark, spark.createDataFrame(first, schema), store, f"{scratch}/run1")
    # the known file's lines have changed since, which shows whether it is read again
    later = [line("z", k, "one") for k in range(100, 200)] + [line("b", k, "two") for k in range(11, 21)] + [(0, "no record", "lat/3gram/three")]
    summaries = file_sketches.add_new_files(spark, spark.createDataFrame(later, schema), store, f"{scratch}/run2")
    assert {r.source_file[10:]: r.records for r in summaries.collect()} == {"one": 10, "two": 10, "three": 0}
    merged = file_sketches.merge_summaries(summaries).collect()
    assert [(r.corpus, r.distinct_ngrams, r.median_count, r.p99_count, sorted(r.hot_contexts)) for r in merged] == [("lat/3gram", 20, 10, 20, ["a a", "b b"])]
    again = file_sketches.add_new_files(spark, spark.createDataFrame(later, schema), store, f"{scratch}/run3")
    assert again.count() == 3
    assert file_sketches.merge_summaries(summaries.where(F.lit(False))).count() == 0

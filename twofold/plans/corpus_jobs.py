"""Jobs over a raw n-gram corpus table (``ngram_lines``).

Each job takes a session and the folder holding the corpus tables, and
returns a DataFrame.  The estimate jobs also write their tables (see
:mod:`twofold.plans.estimate`) to a fresh folder under the output root.

Unless named otherwise, the corpus is the Hebrew trigram folder with the
Hebrew filter, malformed lines left out and repeated lines counted again.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.operators import context as ctx
from twofold.operators import estimator as est
from twofold.plans.estimate import (
    corpus_records,
    corpus_statistics,
    count_and_classify,
    estimate_lines,
    records_of_folders,
    result_lines,
    write_result,
)
from twofold.plans.sql_parts import (
    CONTEXT,
    STATISTICS,
    estimate_sql,
    raw_records,
    script_test,
    strict_bigint,
    with_ctes,
)
from twofold.session import new_run_dir, write_table
from twofold.sources.corpus import read_raw_lines
from twofold.sources.sequencefile import read_sequencefile
from twofold.sources.text_io import tsv_line, write_lines

HEBREW_TRIGRAMS = "heb/3gram/"

# DuckDB statements computing what the jobs below return.
HEBREW_TRIGRAM_MODEL_SQL = estimate_sql(HEBREW_TRIGRAMS, "heb")
HEBREW_TRIGRAM_MODEL_AS_SHIPPED_SQL = estimate_sql(HEBREW_TRIGRAMS, "heb", "probability_as_shipped")
HEBREW_BIGRAM_MODEL_SQL = estimate_sql("heb/2gram/", "heb")
HEBREW_FOURGRAM_MODEL_SQL = estimate_sql("heb/4gram/", "heb")
LATIN_TRIGRAM_MODEL_SQL = estimate_sql("lat/3gram/", "lat")
UNFILTERED_TRIGRAM_MODEL_SQL = estimate_sql(HEBREW_TRIGRAMS, None)
_HEB3 = with_ctes(raw_records(HEBREW_TRIGRAMS, "heb"), STATISTICS)
RECORD_HALVES_SQL = _HEB3 + "\nSELECT record_id, ngram, occurrences, half::INTEGER AS half FROM recs"
HALF_COUNTS_SQL = _HEB3 + "\nSELECT ngram, r0, r1 FROM c"
COUNTS_TEXT_SQL = _HEB3 + "\nSELECT ngram, ngram || chr(9) || r0::VARCHAR || chr(9) || r1::VARCHAR AS line FROM c"
CORPUS_TOTAL_SQL = _HEB3 + "\nSELECT n AS n_total FROM tot"
CLASS_STATISTICS_SQL = _HEB3 + """
SELECT coalesce(h0.r, h1.r) AS r, coalesce(h0.n, 0)::BIGINT AS n0, coalesce(h1.n, 0)::BIGINT AS n1,
       coalesce(h0.t, 0)::BIGINT AS t01, coalesce(h1.t, 0)::BIGINT AS t10
FROM h0 FULL OUTER JOIN h1 ON h0.r = h1.r"""
FREQUENCY_OF_FREQUENCIES_SQL = _HEB3 + """
SELECT 0 AS half, r, n AS value FROM h0 UNION ALL SELECT 1 AS half, r, n AS value FROM h1"""
HELD_OUT_TOTALS_SQL = _HEB3 + """
SELECT 0 AS half, r, t AS value FROM h0 UNION ALL SELECT 1 AS half, r, t AS value FROM h1"""
MISSING_N1_CLASSES_SQL = _HEB3 + """
SELECT h0.r, h0.n AS n0, h0.t AS t01 FROM h0 WHERE h0.r NOT IN (SELECT r FROM h1)"""
CLASS_LOOKUP_SQL = _HEB3 + "\nSELECT ngram, n0, n1, n1_at_r0, t01, t10 FROM look"
DIRECTION_SUM_SQL = _HEB3 + """
SELECT 'nr' AS stat, ngram, n0 + n1 AS value FROM look UNION ALL SELECT 'tr' AS stat, ngram, t01 + t10 AS value FROM look"""
PAIRED_STATS_SQL = _HEB3 + "\nSELECT ngram, n0 + n1 AS nr, t01 + t10 AS tr FROM look"
PROBABILITY_FORMULA_SQL = _HEB3 + """
SELECT ngram, n0 + n1 AS nr, t01 + t10 AS tr, n_total,
       CASE WHEN n_total <> 0 THEN (t01 + t10)::DOUBLE / n_total / (n0 + n1) END AS probability FROM look"""
MODE_DISAGREEMENT_SQL = _HEB3 + """
SELECT look.ngram, n0 + n1 AS nr_intended, n0 + n1_at_r0 AS nr_as_shipped,
       model.probability AS probability_intended, model.probability_as_shipped,
       (n1 <> n1_at_r0) AS differs
FROM look JOIN model USING (ngram)"""
PROBABILITY_MASS_SQL = _HEB3 + """
SELECT 'intended' AS mode, sum(probability) AS mass FROM model
UNION ALL SELECT 'as_shipped' AS mode, sum(probability_as_shipped) AS mass FROM model"""
HALF_OVERLAP_SQL = with_ctes(raw_records(HEBREW_TRIGRAMS, "heb")) + """,
g AS (SELECT ngram, bool_or(half = 0) AS in0, bool_or(half = 1) AS in1, sum(occurrences) AS t FROM recs GROUP BY ngram),
k AS (SELECT CASE WHEN in0 AND in1 THEN 'both' WHEN in0 THEN 'half0_only' ELSE 'half1_only' END AS category, t FROM g),
cats AS (SELECT unnest(['both', 'half0_only', 'half1_only']) AS category)
SELECT cats.category, count(k.t)::BIGINT AS ngrams, coalesce(sum(k.t), 0)::BIGINT AS occurrences
FROM cats LEFT JOIN k USING (category) GROUP BY cats.category"""
_CONTEXTS = with_ctes(raw_records(HEBREW_TRIGRAMS, "heb"), STATISTICS, CONTEXT)
CONTEXT_WORDS_SQL = _CONTEXTS + "\nSELECT ngram, w1, w2 FROM ctx"
CONTEXT_ORDER_SQL = _CONTEXTS + "\nSELECT ngram, w1, w2, probability, rank FROM ranked"
LIKELIEST_CONTINUATION_SQL = _CONTEXTS + "\nSELECT w1, w2, ngram, probability FROM ranked WHERE rank = 1"
TOP_CONTINUATIONS_SQL = _CONTEXTS + "\nSELECT w1, w2, ngram, probability, rank FROM ranked WHERE rank <= 5"
CONTEXT_MASS_SQL = _CONTEXTS + "\nSELECT w1, w2, count(*)::BIGINT AS ngrams, sum(probability) AS mass FROM ctx GROUP BY w1, w2"
CONTEXT_SKEW_SQL = _CONTEXTS + """
SELECT w1, w2, count(*)::BIGINT AS ngrams, count(DISTINCT probability)::BIGINT AS distinct_probabilities FROM ctx GROUP BY w1, w2"""
PER_CORPUS_MODEL_SQL = """
WITH lines AS (SELECT record_id, line, source_file,
                      array_to_string(string_split(source_file, '/')[1:2], '/') AS corpus,
                      split_part(source_file, '/', 1) AS script FROM ngram_lines),
parsed AS (SELECT *, split_part(line, chr(9), 1) AS ngram, string_split(line, chr(9))[3] AS f2 FROM lines),
checked AS (SELECT *, CASE WHEN script = 'heb' THEN """ + script_test("ngram", "heb") + """
                          WHEN script = 'lat' THEN """ + script_test("ngram", "lat") + """
                          ELSE FALSE END AS passes,
                  """ + strict_bigint("f2") + """ AS occ FROM parsed),
recs AS (SELECT corpus, ngram, occ, CASE WHEN record_id % 2 = 0 THEN 0 ELSE 1 END AS half FROM checked WHERE passes AND occ IS NOT NULL),
c AS (SELECT corpus, ngram, coalesce(sum(occ) FILTER (WHERE half = 0), 0)::BIGINT AS r0,
             coalesce(sum(occ) FILTER (WHERE half = 1), 0)::BIGINT AS r1 FROM recs GROUP BY corpus, ngram),
h0 AS (SELECT corpus, r0 AS r, count(*) AS n, sum(r1)::BIGINT AS t FROM c GROUP BY corpus, r0),
h1 AS (SELECT corpus, r1 AS r, count(*) AS n, sum(r0)::BIGINT AS t FROM c GROUP BY corpus, r1),
tot AS (SELECT corpus, sum(r0 + r1)::BIGINT AS n FROM c GROUP BY corpus)
SELECT c.corpus, c.ngram,
       CASE WHEN tot.n <> 0 THEN (h0.t + h1.t)::DOUBLE / tot.n / (h0.n + h1.n) END AS probability
FROM c JOIN h0 ON h0.corpus = c.corpus AND h0.r = c.r0 JOIN h1 ON h1.corpus = c.corpus AND h1.r = c.r1
JOIN tot ON tot.corpus = c.corpus"""


# The whole job on one corpus folder.

def estimate_folder(spark: SparkSession, tables_dir: str, folder: str, script: str | None, mode: str = est.INTENDED,
                    on_malformed: str = "drop") -> DataFrame:
    run_dir = new_run_dir(spark, "estimate-" + folder.strip("/").replace("/", "-"))
    lines = read_raw_lines(spark, tables_dir, folder)
    return estimate_lines(spark, lines, script, mode, on_malformed, run_dir)


def estimate_hebrew_trigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hebrew trigram lines in, intended probability per n-gram out."""
    return estimate_folder(spark, tables_dir, HEBREW_TRIGRAMS, "heb")


def estimate_hebrew_trigrams_as_shipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same job dividing by ``N0[r0] + N1[r0]``, as the saved runs did."""
    return estimate_folder(spark, tables_dir, HEBREW_TRIGRAMS, "heb", est.AS_SHIPPED)


def estimate_hebrew_trigrams_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job that stops at the first passing line without an integer count."""
    return estimate_folder(spark, tables_dir, HEBREW_TRIGRAMS, "heb", on_malformed="fail")


def estimate_hebrew_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job on the Hebrew bigram folder; the n-gram is an opaque key."""
    return estimate_folder(spark, tables_dir, "heb/2gram/", "heb")


def estimate_hebrew_fourgrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job on the Hebrew four-gram folder; results still sort by two words."""
    return estimate_folder(spark, tables_dir, "heb/4gram/", "heb")


def estimate_latin_trigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job on Latin-script trigrams with the letter class A-Z, a-z."""
    return estimate_folder(spark, tables_dir, "lat/3gram/", "lat")


def estimate_unfiltered_trigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job on the Hebrew trigram folder with no script filter."""
    return estimate_folder(spark, tables_dir, HEBREW_TRIGRAMS, None)


def estimate_per_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus folder estimated on its own, in one plan.

    The corpus is the file path up to its second '/', and its first piece
    names the script filter.  Counts, classes and ``N`` are keyed by corpus,
    and the sorted result is written as one folder per corpus.
    """
    run_dir = new_run_dir(spark, "estimate-per-corpus")
    return estimate_lines(spark, read_raw_lines(spark, tables_dir), None, est.INTENDED, "drop", run_dir, per_corpus=True)


# The tables the job is made of.

def record_halves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with its half, by the parity of its stored key."""
    return corpus_records(spark, tables_dir).select("record_id", "ngram", "occurrences", "half")


def half_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts table ``ngram, r0, r1``, also written as text lines."""
    counts = corpus_statistics(spark, tables_dir).counts
    write_lines(counts.select(tsv_line(counts, ["ngram", "r0", "r1"]).alias("line")), new_run_dir(spark, "counts-text"))
    return counts


def counts_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts table as headerless, unquoted ``ngram TAB r0 TAB r1`` lines."""
    counts = corpus_statistics(spark, tables_dir).counts
    lines = counts.select("ngram", tsv_line(counts, ["ngram", "r0", "r1"]).alias("line"))
    path = new_run_dir(spark, "counts-text")
    write_lines(lines.select("line"), path)
    return lines


def corpus_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``N``, the total of all valid counts; 0 when no record passes."""
    total = F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long")
    return corpus_records(spark, tables_dir).agg(total.alias("n_total"))


def class_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``r, n0, n1, t01, t10``: all four class statistics in one table."""
    return est.class_statistics(est.half_counts(corpus_records(spark, tables_dir)))


def frequency_of_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``half, r, value``: ``N0`` and ``N1``."""
    return est.frequency_of_frequencies(class_statistics(spark, tables_dir))


def held_out_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``half, r, value``: ``T01`` and ``T10``."""
    return est.held_out_totals(class_statistics(spark, tables_dir))


def missing_n1_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of ``r0`` with no n-gram at ``r1 = r``: where the shipped
    formula's ``N1[r0]`` silently adds 0."""
    classes = class_statistics(spark, tables_dir)
    return classes.where((F.col("n0") > 0) & (F.col("n1") == 0)).select("r", "n0", "t01")


def class_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each n-gram's class statistics, including the shipped ``N1[r0]``."""
    return corpus_statistics(spark, tables_dir).lookup().select("ngram", "n0", "n1", "n1_at_r0", "t01", "t10")


def direction_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``stat, ngram, value`` with ``nr = N0[r0] + N1[r1]``, ``tr = T01[r0] + T10[r1]``."""
    paired = est.direction_sums(corpus_statistics(spark, tables_dir).lookup())
    return paired.select(
        "ngram", F.explode(F.array(
            F.struct(F.lit("nr").alias("stat"), F.col("nr").alias("value")),
            F.struct(F.lit("tr").alias("stat"), F.col("tr").alias("value")),
        )).alias("s")
    ).select("s.stat", "ngram", "s.value")


def paired_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ngram, nr, tr``: the inputs of the probability formula."""
    return est.direction_sums(corpus_statistics(spark, tables_dir).lookup()).select("ngram", "nr", "tr")


def probability_formula(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ngram, nr, tr, n_total, probability`` for every n-gram."""
    return corpus_statistics(spark, tables_dir).model().select("ngram", "nr", "tr", "n_total", "probability")


def mode_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per n-gram, both divisors and both probabilities side by side."""
    lookup = corpus_statistics(spark, tables_dir).lookup()
    nr_i = F.col("n0") + F.col("n1")
    nr_s = F.col("n0") + F.col("n1_at_r0")
    tr = F.col("t01") + F.col("t10")
    return lookup.select(
        "ngram",
        nr_i.alias("nr_intended"),
        nr_s.alias("nr_as_shipped"),
        F.when(F.col("n_total") != 0, tr.cast("double") / F.col("n_total") / nr_i).alias("probability_intended"),
        F.when(F.col("n_total") != 0, tr.cast("double") / F.col("n_total") / nr_s).alias("probability_as_shipped"),
        (nr_i != nr_s).alias("differs"),
    )


def probability_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total probability of the intended and the shipped model."""
    stats = corpus_statistics(spark, tables_dir)
    lookup = stats.lookup()
    tr = F.col("t01") + F.col("t10")
    summed = lookup.agg(
        F.sum(F.when(F.col("n_total") != 0, tr.cast("double") / F.col("n_total") / (F.col("n0") + F.col("n1")))).alias("intended"),
        F.sum(F.when(F.col("n_total") != 0, tr.cast("double") / F.col("n_total") / (F.col("n0") + F.col("n1_at_r0")))).alias("as_shipped"),
    )
    return summed.select(F.explode(F.array(
        F.struct(F.lit("intended").alias("mode"), F.col("intended").alias("mass")),
        F.struct(F.lit("as_shipped").alias("mode"), F.col("as_shipped").alias("mass")),
    )).alias("m")).select("m.mode", "m.mass")


def half_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N-grams and occurrences seen in both halves, or only one."""
    records = corpus_records(spark, tables_dir)
    per_ngram = records.groupBy("ngram").agg(
        F.max(F.col("half") == 0).alias("in0"),
        F.max(F.col("half") == 1).alias("in1"),
        F.sum("occurrences").cast("long").alias("t"),
    )
    cat = F.when(F.col("in0") & F.col("in1"), "both").when(F.col("in0"), "half0_only").otherwise("half1_only")
    summed = per_ngram.agg(*[
        F.struct(
            F.lit(name).alias("category"),
            F.count(F.when(cat == name, 1)).cast("long").alias("ngrams"),
            F.coalesce(F.sum(F.when(cat == name, F.col("t"))), F.lit(0)).cast("long").alias("occurrences"),
        ).alias(name)
        for name in ("both", "half0_only", "half1_only")
    ])
    return summed.select(F.explode(F.array("both", "half0_only", "half1_only")).alias("c")).select("c.*")


# Views of the model by two-word context.

def hebrew_trigram_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intended model with its context words; no result file is written."""
    run_dir = new_run_dir(spark, "model-heb-3gram")
    lines = read_raw_lines(spark, tables_dir, HEBREW_TRIGRAMS)
    model = estimate_lines(spark, lines, "heb", est.INTENDED, "drop", run_dir, write_sorted_result=False)
    return ctx.with_context(model)


def stored_trigram_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same model as a written table, for jobs that read it more than once."""
    return write_table(spark, hebrew_trigram_model(spark, tables_dir), new_run_dir(spark, "model-heb-3gram") + "/model")


def context_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hebrew_trigram_model(spark, tables_dir).select("ngram", "w1", "w2")


def context_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every n-gram with its rank in its context; also written in order.

    The ranked table is written once; the ordered rows (``ordered``, all
    columns) and the returned ones are both read from it.
    """
    run_dir = new_run_dir(spark, "context-order")
    ranked = ctx.rank_within_context(stored_trigram_model(spark, tables_dir))
    table = write_table(spark, ranked.select("ngram", "w1", "w2", "probability", "rank"), f"{run_dir}/ranked")
    table.orderBy(*ctx.context_order()).write.parquet(f"{run_dir}/ordered")
    return table


def likeliest_continuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctx.likeliest_continuation(stored_trigram_model(spark, tables_dir)).select("w1", "w2", "ngram", "probability")


def top_continuations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctx.top_continuations(stored_trigram_model(spark, tables_dir), 5).select(
        "w1", "w2", "ngram", "probability", "rank"
    )


def context_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctx.context_mass(hebrew_trigram_model(spark, tables_dir))


def context_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per context, its n-grams and its distinct probabilities: what a sort or a ranking by context has to carry."""
    values = ctx.value_counts(hebrew_trigram_model(spark, tables_dir))
    return values.groupBy("w1", "w2").agg(
        F.sum("rows").alias("ngrams"), F.count("probability").alias("distinct_probabilities")
    )


def result_text_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The sorted result lines ``ngram TAB probability TAB``, written in order.

    They go to the folder ``output``, or to a fresh one if none is named.
    """
    model = stored_trigram_model(spark, tables_dir).drop("w1", "w2")
    lines = result_lines(model)
    write_lines(lines, output or new_run_dir(spark, "result-text"))
    return model.select("ngram", tsv_line(model, ["ngram", "probability"], trailing_tab=True).alias("line"))


def estimate_stored_corpus(spark: SparkSession, corpus: str, output: str, script: str | None = "heb", mode: str = est.INTENDED) -> DataFrame:
    """Estimate from a corpus stored as SequenceFiles, with the result under a named folder.

    ``corpus`` is the path of the files (64-bit keys, text lines).  The sorted
    result text goes into a new folder ``Result-<time>`` under ``output``;
    earlier results there stay.  The counts and the quarantined lines are
    written to the session's output folder.
    """
    model = estimate_lines(spark, read_sequencefile(spark, corpus), script, mode, write_sorted_result=False)
    stamp = datetime.now(timezone.utc).strftime("%H-%M-%S.%f")
    write_result(model, f"{output.rstrip('/')}/Result-{stamp}-{uuid.uuid4().hex[:6]}")
    return model


# Per-corpus diagnostics.

CORPUS_MASS_SQL = """
WITH lines AS (SELECT record_id, line, source_file,
                      array_to_string(string_split(source_file, '/')[1:2], '/') AS corpus,
                      split_part(source_file, '/', 1) AS script FROM ngram_lines),
parsed AS (SELECT *, split_part(line, chr(9), 1) AS ngram, string_split(line, chr(9))[3] AS f2 FROM lines),
checked AS (SELECT *, CASE WHEN script = 'heb' THEN """ + script_test("ngram", "heb") + """
                           WHEN script = 'lat' THEN """ + script_test("ngram", "lat") + """
                           ELSE FALSE END AS passes,
                   """ + strict_bigint("f2") + """ AS occ FROM parsed),
recs AS (SELECT corpus, ngram, occ, CASE WHEN record_id % 2 = 0 THEN 0 ELSE 1 END AS half FROM checked WHERE passes AND occ IS NOT NULL),
c AS (SELECT corpus, ngram, coalesce(sum(occ) FILTER (WHERE half = 0), 0)::BIGINT AS r0,
             coalesce(sum(occ) FILTER (WHERE half = 1), 0)::BIGINT AS r1 FROM recs GROUP BY corpus, ngram),
h0 AS (SELECT corpus, r0 AS r, count(*) AS n, sum(r1)::BIGINT AS t FROM c GROUP BY corpus, r0),
h1 AS (SELECT corpus, r1 AS r, count(*) AS n, sum(r0)::BIGINT AS t FROM c GROUP BY corpus, r1),
tot AS (SELECT corpus, sum(r0 + r1)::BIGINT AS n FROM c GROUP BY corpus)
SELECT c.corpus, count(*)::BIGINT AS ngrams, any_value(tot.n) AS n_total,
       sum(CASE WHEN tot.n <> 0 THEN (h0.t + h1.t)::DOUBLE / tot.n / (h0.n + h1.n) END) AS mass_intended,
       sum(CASE WHEN tot.n <> 0 THEN (h0.t + h1.t)::DOUBLE / tot.n / (h0.n + coalesce(x.n, 0)) END) AS mass_as_shipped
FROM c JOIN h0 ON h0.corpus = c.corpus AND h0.r = c.r0 JOIN h1 ON h1.corpus = c.corpus AND h1.r = c.r1
LEFT JOIN h1 x ON x.corpus = c.corpus AND x.r = c.r0 JOIN tot ON tot.corpus = c.corpus
GROUP BY c.corpus"""


def corpus_mass_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus folder: n-grams, ``N`` and the total mass of both models.

    Every folder is estimated on its own (its own script, halves and
    classes), and both divisors are applied to the same lookups, so one
    pass shows how far each corpus's model is from summing to 1.
    """
    stats = count_and_classify(spark, records_of_folders(spark, tables_dir), ("corpus",), new_run_dir(spark, "corpus-mass"))
    lookup = stats.lookup()
    tr = (F.col("t01") + F.col("t10")).cast("double")
    valid = F.col("n_total") != 0
    return lookup.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("ngrams"),
        F.first("n_total").alias("n_total"),
        F.sum(F.when(valid, tr / F.col("n_total") / (F.col("n0") + F.col("n1")))).alias("mass_intended"),
        F.sum(F.when(valid, tr / F.col("n_total") / (F.col("n0") + F.col("n1_at_r0")))).alias("mass_as_shipped"),
    )

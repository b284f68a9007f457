"""Jobs that judge the Hebrew trigram model on records it was not made from.

The test corpus is the converted Hebrew trigrams: n-grams that pass the
filter, with counts above 0.  Records appended twice count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.operators import estimator as est
from twofold.operators import evaluation as ev
from twofold.operators.context import with_context
from twofold.operators.model_store import continuations, store_by_context
from twofold.plans.corpus_jobs import HEBREW_TRIGRAMS, stored_trigram_model
from twofold.plans.estimate import corpus_statistics, statistics_of_counts
from twofold.plans.records_jobs import MERGED_COUNTS_SQL, merge_counts, passing_records
from twofold.plans.sql_parts import CONTEXT, STATISTICS, raw_records, script_test, with_ctes
from twofold.session import new_run_dir, write_table
from twofold.sources.corpus import read_table

# DuckDB statements computing what the jobs below return.
_TEST = f"""
test AS (SELECT ngram, sum(occurrences)::BIGINT AS occ FROM (SELECT DISTINCT * FROM ngram_records)
         WHERE starts_with(source_file, 'conv/heb/3gram/') AND {script_test('ngram', 'heb')} AND occurrences > 0 GROUP BY ngram)"""
NEW_CORPUS_EVALUATION_SQL = with_ctes(raw_records(HEBREW_TRIGRAMS, "heb"), STATISTICS, _TEST) + """,
both_modes AS (SELECT 'intended' AS mode, ngram, probability AS p FROM model
               UNION ALL SELECT 'as_shipped', ngram, probability_as_shipped FROM model),
shares AS (SELECT mode, ngram, p / sum(p) OVER (PARTITION BY mode) AS q FROM both_modes),
known AS (SELECT mode, sum(occ) AS k, -sum(occ * log2(q)) / sum(occ) AS h FROM test JOIN shares USING (ngram) WHERE q > 0 GROUP BY mode)
SELECT m.mode, coalesce((SELECT sum(occ) FROM test), 0)::BIGINT AS occurrences, coalesce(k, 0)::BIGINT AS known_occurrences, h AS cross_entropy
FROM (SELECT unnest(['intended', 'as_shipped']) AS mode) m LEFT JOIN known USING (mode)"""
NEXT_WORD_ACCURACY_SQL = with_ctes(raw_records(HEBREW_TRIGRAMS, "heb"), STATISTICS, CONTEXT, _TEST) + """,
placed AS (SELECT ngram, w1, w2, probability,
                  count(*) OVER (PARTITION BY w1, w2 ORDER BY probability DESC RANGE UNBOUNDED PRECEDING) AS place FROM ctx),
words AS (SELECT ngram, occ, CASE WHEN rtrim(ngram, ' ') = '' AND ngram <> '' THEN NULL ELSE string_split(rtrim(ngram, ' '), ' ')[1] END AS w1,
                 CASE WHEN rtrim(ngram, ' ') = '' AND ngram <> '' THEN NULL ELSE string_split(rtrim(ngram, ' '), ' ')[2] END AS w2 FROM test)
SELECT w.w1, w.w2, sum(occ)::BIGINT AS occurrences, coalesce(sum(occ) FILTER (WHERE place <= 1), 0)::BIGINT AS top1,
       coalesce(sum(occ) FILTER (WHERE place <= 5), 0)::BIGINT AS top5,
       EXISTS (SELECT 1 FROM ctx c WHERE c.w1 IS NOT DISTINCT FROM w.w1 AND c.w2 IS NOT DISTINCT FROM w.w2) AS context_known
FROM words w LEFT JOIN placed USING (ngram) GROUP BY w.w1, w.w2"""
_NEW_MODEL = STATISTICS.split("h0 AS", 1)[1]
MODEL_CHANGES_SQL = f"""
WITH old_model AS ({with_ctes(raw_records(HEBREW_TRIGRAMS, "heb"), STATISTICS)} SELECT ngram, probability FROM model),
c AS (SELECT ngram, r0, r1 FROM ({MERGED_COUNTS_SQL})),
h0 AS{_NEW_MODEL},
both_models AS (SELECT ngram, o.probability AS old_p, model.probability AS new_p FROM model FULL JOIN old_model o USING (ngram)),
words AS (SELECT *, CASE WHEN rtrim(ngram, ' ') = '' AND ngram <> '' THEN NULL ELSE string_split(rtrim(ngram, ' '), ' ')[1] END AS w1,
                 CASE WHEN rtrim(ngram, ' ') = '' AND ngram <> '' THEN NULL ELSE string_split(rtrim(ngram, ' '), ' ')[2] END AS w2 FROM both_models),
best AS (SELECT *, coalesce(old_p = max(old_p) OVER (PARTITION BY w1, w2), FALSE) AS was,
                coalesce(new_p = max(new_p) OVER (PARTITION BY w1, w2), FALSE) AS is_now FROM words)
SELECT ngram, w1, w2, old_p AS old_probability, new_p AS new_probability, CASE WHEN is_now THEN 'entered' ELSE 'left' END AS change
FROM best WHERE was <> is_now"""

CONTINUATIONS_SQL = with_ctes(raw_records(HEBREW_TRIGRAMS, "heb"), STATISTICS, CONTEXT) + """,
asked AS (SELECT DISTINCT ngram AS request, string_split(ngram, ' ') AS w FROM ngram_records
          WHERE starts_with(source_file, 'conv/heb/2gram/') AND len(string_split(ngram, ' ')) = 2 AND NOT list_contains(string_split(ngram, ' '), ''))
SELECT request, ctx.ngram, ctx.probability FROM asked LEFT JOIN ctx ON ctx.w1 = w[1] AND ctx.w2 = w[2]"""


def unseen_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test corpus ``ngram, occurrences``, one row per n-gram."""
    records = passing_records(spark, tables_dir).dropDuplicates(["record_id"]).where("occurrences > 0")
    return records.groupBy("ngram").agg(F.sum("occurrences").cast("long").alias("occurrences"))


def evaluate_on_new_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the test corpus each formula's model knows, and how well it fits."""
    lookup = corpus_statistics(spark, tables_dir).lookup()
    for mode in est.MODES:
        lookup = est.with_probability(est.direction_sums(lookup, mode)).withColumnRenamed("probability", mode)
    return ev.cross_entropy(unseen_corpus(spark, tables_dir), lookup.select("ngram", *est.MODES), est.MODES)


def next_word_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per context of the test corpus, how often its next word is the model's first choice or among its first five."""
    return ev.next_word_accuracy(unseen_corpus(spark, tables_dir), stored_trigram_model(spark, tables_dir))


def model_release_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changes among the likeliest continuations once the converted records are merged in."""
    run_dir = new_run_dir(spark, "model-release")
    old = corpus_statistics(spark, tables_dir)
    increment = est.half_counts(est.assign_half(passing_records(spark, tables_dir)))
    merged = write_table(spark, merge_counts(old.counts, increment).select("ngram", "r0", "r1"), f"{run_dir}/counts")
    new = statistics_of_counts(spark, merged, (), run_dir)
    before = old.model().select("ngram", F.col("probability").alias("old_probability"))
    after = new.model().select("ngram", F.col("probability").alias("new_probability"))
    models = write_table(spark, with_context(after.join(before, "ngram", "left")), f"{run_dir}/models")
    return ev.likeliest_changes(models)


def lookup_continuations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All continuations that the model knows for the two-word phrases of the converted bigrams.

    The model is stored by context first; a phrase is looked up in its part alone.
    """
    path = new_run_dir(spark, "model-by-context") + "/model"
    folders = store_by_context(stored_trigram_model(spark, tables_dir), path)
    phrases = read_table(spark, tables_dir, "ngram_records").where(F.col("source_file").startswith("conv/heb/2gram/"))
    phrases = phrases.where(F.col("ngram").rlike(r"\A[^ ]+ [^ ]+\z")).select(F.col("ngram").alias("request")).distinct()
    words = F.split("request", " ")
    requests = phrases.select("request", F.get(words, 0).alias("w1"), F.get(words, 1).alias("w2"))
    return continuations(spark, path, requests, folders)

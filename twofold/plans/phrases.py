"""Jobs about the phrases of the stored Hebrew corpus: their use over time, set phrases, and likely misspellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.functions.text import field, raw_fields, strict_long
from twofold.operators import phrases
from twofold.operators.corrections import nearest_known
from twofold.plans.corpus_jobs import HEBREW_TRIGRAMS, stored_trigram_model
from twofold.plans.estimate import corpus_records
from twofold.plans.sql_parts import STATISTICS, raw_records, script_test, strict_bigint, with_ctes
from twofold.session import new_run_dir
from twofold.sources.corpus import parse_lines, read_raw_lines, read_typed_records

HEBREW_BIGRAMS = "heb/2gram/"
#: Log-likelihood ratio that chance exceeds once in a thousand pairs.
LEAST_SCORE = 10.83

# DuckDB statements computing what the jobs below return.
PHRASE_USAGE_SQL = with_ctes(raw_records(HEBREW_TRIGRAMS, "heb")) + f""",
dated AS (SELECT ngram, occ, {strict_bigint("string_split(line, chr(9))[2]")} AS year FROM checked WHERE passes AND occ IS NOT NULL),
used AS (SELECT ngram, year - (year % 10 + 10) % 10 AS decade, sum(occ)::BIGINT AS k FROM dated WHERE year IS NOT NULL GROUP BY ALL),
tot AS (SELECT decade, sum(k) AS n FROM used GROUP BY decade),
near AS (SELECT t.decade, sum(o.n) AS n FROM tot t JOIN tot o ON abs(o.decade - t.decade) <= 10 GROUP BY t.decade),
around AS (SELECT *, sum(k) OVER (PARTITION BY ngram ORDER BY decade RANGE BETWEEN 10 PRECEDING AND 10 FOLLOWING) AS ka FROM used)
SELECT ngram, decade, k AS occurrences, CASE WHEN tot.n <> 0 THEN k::DOUBLE / tot.n END AS share,
       CASE WHEN near.n <> 0 THEN ka::DOUBLE / near.n END AS smoothed_share
FROM around JOIN tot USING (decade) JOIN near USING (decade)"""
COLLOCATIONS_SQL = with_ctes(raw_records(HEBREW_BIGRAMS, "heb")) + f""",
k AS (SELECT string_split(ngram, ' ') AS w, sum(occurrences)::DOUBLE AS k FROM recs GROUP BY ngram HAVING sum(occurrences) > 0),
p AS (SELECT w[1] AS w1, w[2] AS w2, k, sum(k) OVER (PARTITION BY w[1]) AS a, sum(k) OVER (PARTITION BY w[2]) AS b, sum(k) OVER () AS n
      FROM k WHERE len(w) = 2 AND w[1] <> '' AND w[2] <> ''),
cells AS (SELECT w1, w2, k, a * b / n AS expected, unnest([k, a - k, b - k, n - a - b + k]) AS o,
                 unnest([a * b / n, a * (n - b) / n, (n - a) * b / n, (n - a) * (n - b) / n]) AS e FROM p)
SELECT w1, w2, k::BIGINT AS occurrences, expected, 2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END) AS score
FROM cells WHERE k > expected GROUP BY w1, w2, k, expected HAVING score >= {LEAST_SCORE}"""

CORRECTIONS_SQL = with_ctes(raw_records(HEBREW_TRIGRAMS, "heb"), STATISTICS) + f""",
asked AS (SELECT DISTINCT ngram FROM ngram_records WHERE starts_with(source_file, 'conv/heb/3gram/') AND {script_test('ngram', 'heb')}
          AND ngram NOT IN (SELECT ngram FROM model)),
texts AS (SELECT ngram AS t, TRUE AS new FROM asked UNION ALL SELECT ngram, FALSE FROM model),
places AS (SELECT t, new, unnest(range(1, length(t) + 1)) AS i FROM texts),
cut AS (SELECT t, new, i, md5(substring(t, 1, i - 1) || substring(t, i + 1)) AS rest FROM places),
near AS (SELECT a.t AS ngram, b.t AS suggestion FROM cut a JOIN cut b ON a.new AND NOT b.new AND a.i = b.i AND a.rest = b.rest
         UNION SELECT a.t, b.t FROM cut a JOIN texts b ON a.new AND NOT b.new AND a.rest = md5(b.t)
         UNION SELECT a.t, b.t FROM texts a JOIN cut b ON a.new AND NOT b.new AND b.rest = md5(a.t))
SELECT near.ngram, suggestion, probability FROM near JOIN model ON model.ngram = suggestion
QUALIFY rank() OVER (PARTITION BY near.ngram ORDER BY probability DESC NULLS LAST) = 1"""


def phrase_usage_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Hebrew trigram's share of all printed trigrams, decade by decade."""
    parsed = parse_lines(read_raw_lines(spark, tables_dir, HEBREW_TRIGRAMS)).where(F.col("passes") & ~F.col("malformed"))
    records = parsed.select("ngram", strict_long(field(raw_fields(F.col("line"), 4), 1)).alias("year"), "occurrences")
    return phrases.usage_by_decade(spark, records, new_run_dir(spark, "phrase-usage"))


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and set phrases among the Hebrew bigrams."""
    counts = corpus_records(spark, tables_dir, HEBREW_BIGRAMS).groupBy("ngram").agg(F.sum("occurrences").alias("occurrences"))
    return phrases.collocations(spark, counts, LEAST_SCORE, new_run_dir(spark, "collocations"))


def suggest_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For converted trigrams that the model does not know, the likeliest known ones that differ in a character."""
    model = stored_trigram_model(spark, tables_dir).select("ngram", "probability")
    texts = read_typed_records(spark, tables_dir).where("passes").select("ngram").distinct()
    return nearest_known(texts.join(model, "ngram", "left_anti"), model)

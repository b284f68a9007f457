"""Jobs that build models summing to 1 from the stored corpus, and score texts.

The stored corpus is the Hebrew trigram folder, as in the held-out estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.operators import smoothing as sm
from twofold.operators.backoff import score_documents
from twofold.operators.lookup import lookup_join
from twofold.plans.corpus_jobs import HEBREW_TRIGRAMS
from twofold.plans.estimate import corpus_statistics
from twofold.plans.sql_parts import STATISTICS, raw_records, with_ctes
from twofold.session import new_run_dir, write_table
from twofold.sources.corpus import read_table
from twofold.sources.documents import document_words

#: Bits per trigram of the corpus that a trigram must save to stay in the pruned model.
LEAST_LOSS = 0.00001

# DuckDB statements computing what the jobs below return.
_COUNTS = with_ctes(raw_records(HEBREW_TRIGRAMS, "heb"), STATISTICS)
KNESER_NEY_SQL = _COUNTS + """,
t AS (SELECT string_split(ngram, ' ')[1] AS x, string_split(ngram, ' ')[2] AS y, string_split(ngram, ' ')[3] AS z, (r0 + r1) AS k
      FROM c WHERE r0 + r1 > 0 AND len(string_split(ngram, ' ')) = 3 AND NOT list_contains(string_split(ngram, ' '), '')),
p AS (SELECT y, z, count(*) AS k FROM t GROUP BY y, z),
w AS (SELECT z, count(*) AS k FROM p GROUP BY z),
d AS (SELECT (SELECT coalesce(count(*) FILTER (k = 1) / nullif(count(*) FILTER (k = 1) + 2 * count(*) FILTER (k = 2), 0), 0) FROM p) AS d2,
             (SELECT coalesce(count(*) FILTER (k = 1) / nullif(count(*) FILTER (k = 1) + 2 * count(*) FILTER (k = 2), 0), 0) FROM t) AS d3),
p1 AS (SELECT z, k / sum(k) OVER () AS p FROM w),
p2 AS (SELECT y, z, (k - d2) / sum(k) OVER (PARTITION BY y) + d2 * count(*) OVER (PARTITION BY y) / sum(k) OVER (PARTITION BY y) * p1.p AS p,
              d2 * count(*) OVER (PARTITION BY y) / sum(k) OVER (PARTITION BY y) AS b FROM p JOIN p1 USING (z) CROSS JOIN d),
p3 AS (SELECT x, y, z, (k - d3) / sum(k) OVER (PARTITION BY x, y) + d3 * count(*) OVER (PARTITION BY x, y) / sum(k) OVER (PARTITION BY x, y) * p2.p AS p,
              d3 * count(*) OVER (PARTITION BY x, y) / sum(k) OVER (PARTITION BY x, y) AS b FROM t JOIN p2 USING (y, z) CROSS JOIN d)
SELECT 1 AS n, z AS ngram, p::DOUBLE AS probability, NULL::DOUBLE AS backoff FROM p1
UNION ALL SELECT 2, y || ' ' || z, p::DOUBLE, b::DOUBLE FROM p2 UNION ALL SELECT 3, x || ' ' || y || ' ' || z, p::DOUBLE, b::DOUBLE FROM p3"""
PRUNED_MODEL_SQL = KNESER_NEY_SQL.rsplit("SELECT 1 AS n", 1)[0].rstrip() + """,
s AS (SELECT x, y, z, t.k, p3.p::DOUBLE AS p, p3.b::DOUBLE AS b, p2.p::DOUBLE AS q FROM t JOIN p3 USING (x, y, z) JOIN p2 USING (y, z)),
u AS (SELECT *, greatest(1 - sum(q) OVER (PARTITION BY x, y), 0) AS u, sum(k) OVER (PARTITION BY x, y) / sum(k) OVER () AS share FROM s),
n AS (SELECT *, (p + b * u) / (q + u) AS nb FROM u),
l AS (SELECT *, share * (p * log2(p / (nb * q)) + CASE WHEN b * u > 0 THEN b * u * log2(b / nb) ELSE 0 END) AS loss FROM n),
a AS (SELECT *, sum(p) FILTER (loss < 0.00001) OVER (PARTITION BY x, y) AS gp, sum(q) FILTER (loss < 0.00001) OVER (PARTITION BY x, y) AS gq FROM l)
SELECT x || ' ' || y || ' ' || z AS ngram, loss, p AS probability, CASE WHEN gp IS NULL THEN b ELSE (gp + b * u) / (gq + u) END AS backoff
FROM a WHERE NOT loss < 0.00001"""
GOOD_TURING_SQL = _COUNTS + """,
g AS (SELECT ngram, r0 + r1 AS r FROM c WHERE r0 + r1 >= 1),
k AS (SELECT r, count(*)::DOUBLE AS n FROM g GROUP BY r),
k1 AS (SELECT r, n, coalesce(lag(r) OVER o, 0) AS q, lead(r) OVER o AS u, lead(n) OVER o AS un FROM k WINDOW o AS (ORDER BY r)),
k2 AS (SELECT *, ln(2 * n / (coalesce(u, 2 * r - q) - q)) AS lz, CASE WHEN u = r + 1 THEN un ELSE 0 END AS n1 FROM k1),
line AS (SELECT regr_slope(lz, ln(r)) AS slope, count(*) AS kinds FROM k2),
k3 AS (SELECT r, n, n1, kinds, (r + 1) * n1 / n AS x, (r + 1) * power((r + 1) / r, slope) AS y FROM k2, line),
k4 AS (SELECT *, bool_or(n1 = 0 OR abs(x - y) <= 1.65 * (r + 1) / n * sqrt(n1 * (1 + n1 / n))) OVER (ORDER BY r) AS failed FROM k3),
k5 AS (SELECT r, n, CASE WHEN kinds = 1 THEN r WHEN failed THEN y ELSE x END AS a FROM k4)
SELECT ngram, r::BIGINT AS occurrences,
       (1 - coalesce((SELECT n FROM k WHERE r = 1), 0) / (SELECT sum(r * n) FROM k)) * a / (SELECT sum(n * a) FROM k5) AS probability
FROM g JOIN k5 USING (r)"""
RUNNING_TEXT_SQL = """
WITH toks AS (SELECT doc_id, CASE WHEN doc_id % 2 = 0 THEN 0 ELSE 1 END AS half, regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+') AS w FROM documents),
places AS (SELECT doc_id, half, unnest(range(1, len(w) + 1)) AS i, w FROM toks WHERE len(w) > 0),
win AS (SELECT doc_id, half, w[i] AS z, CASE WHEN i > 1 THEN w[i - 1] END AS y, CASE WHEN i > 2 THEN w[i - 2] END AS x FROM places),
c1 AS (SELECT 1 - half AS half, z, count(*) AS k FROM win GROUP BY ALL),
c2 AS (SELECT 1 - half AS half, y, z, count(*) AS k FROM win WHERE y IS NOT NULL GROUP BY ALL),
c3 AS (SELECT 1 - half AS half, x, y, z, count(*) AS k FROM win WHERE x IS NOT NULL GROUP BY ALL),
tot AS (SELECT half, sum(k) AS t FROM c1 GROUP BY half),
scored AS (SELECT win.doc_id, CASE
    WHEN c3.k > 0 THEN c3.k / cxy.k WHEN c2.k > 0 THEN CASE WHEN win.x IS NULL THEN 1 ELSE 0.4::DOUBLE END * c2.k / cy.k
    WHEN c1.k > 0 THEN CASE WHEN win.y IS NULL THEN 1 WHEN win.x IS NULL THEN 0.4::DOUBLE ELSE 0.16::DOUBLE END * c1.k / t END AS s
  FROM win LEFT JOIN c3 ON c3.half = win.half AND c3.x = win.x AND c3.y = win.y AND c3.z = win.z
  LEFT JOIN c2 cxy ON cxy.half = win.half AND cxy.y = win.x AND cxy.z = win.y
  LEFT JOIN c2 ON c2.half = win.half AND c2.y = win.y AND c2.z = win.z
  LEFT JOIN c1 cy ON cy.half = win.half AND cy.z = win.y LEFT JOIN c1 ON c1.half = win.half AND c1.z = win.z
  LEFT JOIN tot ON tot.half = win.half)
SELECT documents.doc_id, count(scored.doc_id)::BIGINT AS tokens, (count(scored.doc_id) - count(s))::BIGINT AS unknown_tokens, -avg(log2(s)) AS bits_per_token
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY documents.doc_id"""


def corpus_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored trigrams of exactly three words that occur: ``x, y, z, r0, r1``."""
    counts = corpus_statistics(spark, tables_dir).counts
    return sm.word_triples(counts.where(F.col("r0") + F.col("r1") > 0))


def kneser_ney_trigram_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Kneser-Ney model of the stored trigrams with its pairs and words."""
    triples = corpus_triples(spark, tables_dir)
    return sm.kneser_ney(triples.select("x", "y", "z", (F.col("r0") + F.col("r1")).alias("count")))


def prune_trigram_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trigrams of the Kneser-Ney model that are worth their space."""
    triples = corpus_triples(spark, tables_dir)
    trigrams = sm.kneser_ney_tables(triples.select("x", "y", "z", (F.col("r0") + F.col("r1")).alias("count")))[2]
    return sm.prune(trigrams, LEAST_LOSS).select(F.concat_ws(" ", "x", "y", "z").alias("ngram"), "loss", "probability", "backoff")


def good_turing_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple Good-Turing probability of every stored n-gram.

    The run's folder also gets the table ``unseen``: the probability that all
    n-grams never seen share.
    """
    run_dir = new_run_dir(spark, "good-turing")
    counts = corpus_statistics(spark, tables_dir).counts.select("ngram", (F.col("r0") + F.col("r1")).alias("r")).where("r >= 1")
    classes = sm.good_turing_classes(counts.groupBy("r").agg(F.count(F.lit(1)).alias("n")))
    classes = write_table(spark, classes, f"{run_dir}/classes")
    single, total = F.coalesce(F.sum(F.when(F.col("r") == 1, F.col("n"))), F.lit(0)), F.sum(F.col("r") * F.col("n"))
    classes.agg((single / total).alias("probability"), total.alias("occurrences")).write.parquet(f"{run_dir}/unseen")
    table = classes.select("r", "probability", F.col("n").alias("_weight"))
    return lookup_join(counts, table, ["r"], "_weight", classes.count()).select("ngram", F.col("r").alias("occurrences"), "probability")


def fit_interpolation_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each half, how far to trust its trigram, pair and word frequencies, judged by the other half."""
    triples = corpus_triples(spark, tables_dir)
    # within a half, counts of 0 or less are no occurrences
    triples = write_table(
        spark, triples.select("x", "y", "z", *[F.greatest(c, F.lit(0)).alias(c) for c in ("r0", "r1")]), new_run_dir(spark, "weights") + "/triples"
    )
    vocabulary = triples.select("z").distinct().count()
    both = triples.agg(F.sum("r0"), F.sum("r1")).first()
    rows = []
    for half in (0, 1):
        fitted = sm.fit_weights(sm.conditional_shares(triples, f"r{half}", vocabulary), f"r{1 - half}") if both[0] and both[1] else None
        rows.append((half, *(fitted.weights if fitted else [None] * 4), fitted.cross_entropy if fitted else None))
    return spark.createDataFrame(rows, "half int, weight3 double, weight2 double, weight1 double, weight0 double, cross_entropy double")


def score_running_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How predictable each document is to a model of the documents of the other half."""
    documents = read_table(spark, tables_dir, "documents")
    scored = score_documents(document_words(documents))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return documents.select("doc_id").join(scored, "doc_id", "left").select("doc_id", zero("tokens"), zero("unknown_tokens"), "bits_per_token")

"""N-gram models estimated from prose documents.

The documents' n-grams are counted (see :mod:`twofold.sources.documents`),
with no script filter, and estimated like any corpus: half by the parity of
the document id, then the class
statistics and the probability formula.  The counts and class tables are
written; the model is returned unsorted, since these jobs answer queries
rather than export a result file (``plans.estimate.write_result`` sorts
and writes one when wanted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twofold.operators import estimator as est
from twofold.plans.estimate import Statistics, statistics_of_counts
from twofold.session import new_run_dir, write_table
from twofold.sources.corpus import read_table
from twofold.sources.documents import document_counts

# The intended trigram model over ``documents``, for DuckDB.
DOCUMENT_TRIGRAM_MODEL_SQL = """
WITH toks AS (
  SELECT doc_id, regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+') AS w FROM documents),
grams AS (
  SELECT doc_id, unnest(list_transform(range(1, len(w) - 1),
         lambda i: w[i] || ' ' || w[i + 1] || ' ' || w[i + 2])) AS ngram
  FROM toks WHERE len(w) >= 3),
c AS (
  SELECT ngram, count(*) FILTER (doc_id % 2 = 0) AS r0, count(*) FILTER (doc_id % 2 <> 0) AS r1
  FROM grams GROUP BY ngram),
h0 AS (SELECT r0 AS r, count(*) AS n, sum(r1)::BIGINT AS t FROM c GROUP BY r0),
h1 AS (SELECT r1 AS r, count(*) AS n, sum(r0)::BIGINT AS t FROM c GROUP BY r1)
SELECT ngram,
       (h0.t + h1.t)::DOUBLE / (SELECT sum(r0 + r1)::BIGINT FROM c) / (h0.n + h1.n) AS probability
FROM c JOIN h0 ON h0.r = c.r0 JOIN h1 ON h1.r = c.r1
"""

# The same model with the shipped divisor N0[r0] + N1[r0].
DOCUMENT_TRIGRAM_MODEL_AS_SHIPPED_SQL = """
WITH toks AS (
  SELECT doc_id, regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+') AS w FROM documents),
grams AS (
  SELECT doc_id, unnest(list_transform(range(1, len(w) - 1),
         lambda i: w[i] || ' ' || w[i + 1] || ' ' || w[i + 2])) AS ngram
  FROM toks WHERE len(w) >= 3),
c AS (
  SELECT ngram, count(*) FILTER (doc_id % 2 = 0) AS r0, count(*) FILTER (doc_id % 2 <> 0) AS r1
  FROM grams GROUP BY ngram),
h0 AS (SELECT r0 AS r, count(*) AS n, sum(r1)::BIGINT AS t FROM c GROUP BY r0),
h1 AS (SELECT r1 AS r, count(*) AS n, sum(r0)::BIGINT AS t FROM c GROUP BY r1)
SELECT ngram,
       (h0.t + h1.t)::DOUBLE / (SELECT sum(r0 + r1)::BIGINT FROM c) / (h0.n + coalesce(x.n, 0)) AS probability
FROM c JOIN h0 ON h0.r = c.r0 JOIN h1 ON h1.r = c.r1 LEFT JOIN h1 x ON x.r = c.r0
"""


# Bigram and four-gram models over ``documents``, each order on its own.
DOCUMENT_OTHER_ORDERS_SQL = """
WITH toks AS (
  SELECT doc_id, regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+') AS w FROM documents),
orders AS (SELECT unnest([2, 4]) AS n),
grams AS (
  SELECT n, doc_id, unnest(list_transform(range(1, len(w) - n + 2),
         lambda i: array_to_string(w[i:i + n - 1], ' '))) AS ngram
  FROM toks, orders WHERE len(w) >= n),
c AS (
  SELECT n, ngram, count(*) FILTER (doc_id % 2 = 0) AS r0, count(*) FILTER (doc_id % 2 <> 0) AS r1
  FROM grams GROUP BY n, ngram),
h0 AS (SELECT n, r0 AS r, count(*) AS k, sum(r1)::BIGINT AS t FROM c GROUP BY n, r0),
h1 AS (SELECT n, r1 AS r, count(*) AS k, sum(r0)::BIGINT AS t FROM c GROUP BY n, r1),
tot AS (SELECT n, sum(r0 + r1)::BIGINT AS total FROM c GROUP BY n)
SELECT c.n::INTEGER AS n, ngram, (h0.t + h1.t)::DOUBLE / tot.total / (h0.k + h1.k) AS probability
FROM c JOIN h0 ON h0.n = c.n AND h0.r = c.r0 JOIN h1 ON h1.n = c.n AND h1.r = c.r1 JOIN tot ON tot.n = c.n
"""


#: Writer options for tables sorted by their texts.
STORED_IN_ORDER = {"compression": "zstd", "parquet.writer.version": "v2"}


def count_documents(spark: SparkSession, tables_dir: str, orders: tuple[int, ...], keys: tuple[str, ...], run_dir: str) -> Statistics:
    """Counts and classes of the documents' n-grams.

    The counts are stored in the order of their n-grams, whatever the keys, and
    version 2 of the Parquet writer leaves out what an n-gram shares with the
    one before; the model made from them keeps the order.
    """
    counts = document_counts(read_table(spark, tables_dir, "documents"), orders).select(*keys, "ngram", "r0", "r1")
    counts = write_table(spark, counts.sortWithinPartitions("ngram"), f"{run_dir}/counts", **STORED_IN_ORDER)
    return statistics_of_counts(spark, counts, keys, run_dir)


def documents_model(spark: SparkSession, tables_dir: str, n: int = 3, mode: str = est.INTENDED) -> DataFrame:
    """``ngram, probability`` of the order-``n`` model of the documents."""
    run_dir = new_run_dir(spark, f"documents-{n}gram-{mode}")
    return count_documents(spark, tables_dir, (n,), (), run_dir).model(mode).select("ngram", "probability")


def documents_trigram_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intended trigram model of the documents."""
    return documents_model(spark, tables_dir, 3, est.INTENDED)


def documents_trigram_model_as_shipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trigram model of the documents with the shipped divisor."""
    return documents_model(spark, tables_dir, 3, est.AS_SHIPPED)


def documents_other_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bigram and four-gram models, each with its own total and classes.

    Both orders run as one plan, keyed by ``n``, so they never mix.
    """
    stats = count_documents(spark, tables_dir, (2, 4), ("n",), new_run_dir(spark, "documents-other-orders"))
    return stats.model().select("n", "ngram", "probability")

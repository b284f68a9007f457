"""N-grams from prose documents.

Tokens of a document are its text lower-cased by Unicode rules, then every
maximal run of Unicode letters and digits (categories L and N), in order.
Each window of ``n`` consecutive tokens is one occurrence, count 1, of the
n-gram made by joining them with single spaces.  The parity of the document
id decides the half, so a document's windows all land in the same one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.operators.fragments import count_windows
from twofold.session import default_parallelism, spread

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
#: Characters of text whose n-grams of one order a task counts.
TASK_CHARACTERS = 8_000_000
#: The same for inputs too small to keep all cores busy otherwise.
LEAST_TASK_CHARACTERS = 2_000_000


def tokens(text):
    """Array of lower-cased letter-and-digit runs of a text column."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def document_counts(documents: DataFrame, orders=(3,), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts ``n, ngram, r0, r1`` of every window, per order: r0 in documents with an even id, r1 with an odd one.

    Each document is tokenized once, whatever the number of orders.  Documents
    with fewer than ``n`` tokens give no n-grams of order ``n``.
    """
    orders = sorted(set(orders))
    if not orders or orders[0] < 1:
        raise ValueError("orders must be at least 1")
    characters = documents.agg(F.sum(F.length(text_column))).first()[0] or 0
    half = F.coalesce(F.pmod(F.col(id_column), F.lit(2)).cast("int"), F.lit(2)).alias("half")
    toks = spread(documents.select(id_column, text_column)).select(half, tokens(F.col(text_column)).alias("words"))
    by_length = lambda word: F.shiftleft(F.least(F.length(word), F.lit(63)).cast("long"), 56).bitwiseOR(F.xxhash64(word).bitwiseAND(F.lit((1 << 56) - 1)))
    ranked = toks.where(F.size("words") >= orders[0]).withColumn("ranks", F.transform("words", by_length))
    work = characters * len(orders)
    tasks = max(work // TASK_CHARACTERS, min(work // LEAST_TASK_CHARACTERS, default_parallelism(documents.sparkSession)))
    return count_windows(ranked, orders, 1 + tasks)


def document_words(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, half, words``: the hashes of each document's tokens in order; ``half`` is the parity of the id."""
    toks = spread(documents.select(id_column, text_column))
    words = F.transform(tokens(F.col(text_column)), lambda token: F.xxhash64(token))
    return toks.select(F.col(id_column).alias("doc_id"), F.pmod(id_column, F.lit(2)).cast("int").alias("half"), words.alias("words"))

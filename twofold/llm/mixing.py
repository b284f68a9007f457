"""Mixing sources to target weights by Sainte-Lague apportionment.

Targets share a token budget by weight and never exceed twice a source's own
size.  Each target is then filled with equal blocks of tokens, of one token
unless told otherwise: the k-th block of a source has the quotient
``target / (2k - 1)``, and blocks go to the highest quotients.  The same rule
divides a source's blocks over its shards, which gives every shard an integer
quota, and a seeded choice of blocks fills it.  Everything is built-in column
work; one source may hold most of the rows.  The sources themselves, a few
numbers each, are ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twofold.llm.scratch import Scratch

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MOST_REPEATS = 2
BLOCK_TOKENS = 1
#: Tokens and documents of a source for each of its shards; a shard's documents are put in order together.
SHARD_TOKENS = 2_000_000
SHARD_DOCUMENTS = 200_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text (0 for null): runs of anything but ASCII white space."""
    marks = F.regexp_replace(text, WORD, "w")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, budget: float = BUDGET, most: int = MOST_REPEATS) -> DataFrame:
    """Target of each source from ``source, source_size``, one row per source.

    Sources take the weights in turn, by code point with null last.  What a
    source cannot take, because its target stops at ``most`` times its size,
    is shared by weight among the others until no target is above its stop.
    That ends at one level of tokens per unit of weight, below which sources
    stop early.  The level is the highest of those found by letting the
    sources that stop first, one more each time, stop.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((order - 1) % len(weights) + 1).cast("int")))
    stop = (F.col("source_size") * most).cast("double")
    before = Window.orderBy(stop / F.col("_weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * budget - F.coalesce(F.sum(stop).over(before), F.lit(0.0))
    level = weighed.withColumn("_level", left / (F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    return level.withColumn("target", F.least(stop, F.col("_weight") * F.max("_level").over(every))).drop("_weight", "_level")


def apportion(units: DataFrame, group: list[str], unit: str) -> DataFrame:
    """Add ``quota``: the blocks of each unit, of ``_blocks`` for its whole group.

    Units have ``_share`` (what they should get, in any measure).  A unit's
    quotients from a common level up number its share over that level, rounded,
    so the level that hands out all blocks lies between two that are easily
    named: n units miss or exceed the whole by half a block each at most.  All
    quotients above the upper level are taken at once.  Those between the two
    levels, about two for each unit, are ranked one by one.
    """
    whole = Window.partitionBy(*group)
    total, half = F.sum("_share").over(whole), F.count_if(F.col("_share") > 0).over(whole) / 2 + 1
    blocks_at = lambda blocks: F.when(total > 0, F.floor(F.greatest(blocks, F.lit(0.0)) * F.col("_share") / total + 0.5)).otherwise(0).cast("long")
    sure = units.withColumn("quota", blocks_at(F.col("_blocks") - half)).withColumn("_most", blocks_at(F.col("_blocks") + half))
    sure = sure.withColumn("_left", F.col("_blocks") - F.sum("quota").over(whole))
    steps = sure.where(F.col("_most") > F.col("quota")).withColumn("_block", F.explode(F.sequence(F.col("quota") + 1, F.col("_most"))))
    best = F.row_number().over(whole.orderBy((F.col("_share") / (2 * F.col("_block") - 1)).desc(), unit))
    more = steps.withColumn("_rank", best).where(F.col("_rank") <= F.col("_left")).groupBy(*group, unit).agg(F.count("*").alias("_more"))
    return sure.join(more, [*group, unit], "left").withColumn("quota", F.col("quota") + F.coalesce("_more", F.lit(0))).drop("_most", "_left", "_more", "_share", "_blocks")


def mixing_plan(documents: DataFrame, seed: int = 17, block: int = BLOCK_TOKENS) -> DataFrame:
    """How many words the mix takes from each document.

    Returns ``doc_id, size, source_size, target, taken`` and ``copies``: the
    word ranges taken, one for each time the document is used.  A null text
    has size 0.  The choice depends on the seed and the rows alone.
    """
    scratch = Scratch(documents.sparkSession, "mixing")
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = scratch.table(documents.select("doc_id", key.alias("_source"), word_count(F.col("text")).alias("size")), "sizes")
    sources = sized.groupBy("_source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_documents")).withColumn("source", F.when(F.col("_source") != "", F.substring("_source", 2, 1 << 30)))
    targets = source_targets(sources).drop("source")
    total = F.round(F.sum("target").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) / block)
    quotas = apportion(targets.withColumn("_all", F.lit(0)).withColumn("_share", F.col("target")).withColumn("_blocks", total.cast("long")), ["_all"], "_source").drop("_all")
    quotas = scratch.table(quotas.withColumnRenamed("quota", "_source_blocks"), "sources")
    shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / SHARD_TOKENS), F.ceil(F.col("_documents") / SHARD_DOCUMENTS))
    placed = sized.join(quotas, "_source").withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), shards))
    units = placed.groupBy("_source", "_shard").agg(F.sum("size").alias("_tokens"), F.first("_source_blocks").alias("_blocks"))
    units = scratch.table(apportion(units.withColumn("_share", F.col("_tokens").cast("double")), ["_source"], "_shard"), "shards")
    # the documents of a shard stand in a line in seeded order; the quota is a run of its blocks, which goes on at the front
    line = Window.partitionBy("_source", "_shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    lined = placed.withColumn("_from", F.coalesce(F.sum("size").over(line), F.lit(0))).join(units, ["_source", "_shard"])
    words = F.least(F.col("quota") * block, F.col("_tokens") * MOST_REPEATS)
    some = F.greatest(F.col("_tokens"), F.lit(1))
    lined = lined.withColumn("_passes", F.floor(words / some)).withColumn("_rest", words - F.col("_passes") * F.col("_tokens"))
    lined = lined.withColumn("_start", F.pmod(F.xxhash64(F.lit(seed + 2), "_source", "_shard"), F.ceil(some / block)) * block)

    def overlap(begin: Column, end: Column) -> Column:
        low = F.greatest(begin - F.col("_from"), F.lit(0))
        return F.struct(low.cast("long").alias("begin"), F.least(end - F.col("_from"), F.col("size")).cast("long").alias("end"))

    end = F.col("_start") + F.col("_rest")
    whole = F.struct(F.lit(0).cast("long").alias("begin"), F.col("size").cast("long").alias("end"))
    parts = F.array(overlap(F.col("_start"), F.least(end, F.col("_tokens"))), overlap(F.lit(0), end - F.col("_tokens")))
    copies = F.filter(F.concat(F.array_repeat(whole, F.col("_passes").cast("int")), parts), lambda p: p["end"] > p["begin"])
    lined = lined.withColumn("copies", copies)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda s, p: s + p["end"] - p["begin"])
    return lined.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "copies")


def mix(documents: DataFrame, **options) -> DataFrame:
    """The mixed table: a row for each time a document is used, none for those left out.

    A document that a block's edge cuts gives the words on the inner side,
    joined by single spaces.  Documents without a word are not in the mix, nor
    are rows without a ``doc_id``, which names one document.
    """
    plan = mixing_plan(documents, **options).select("doc_id", F.col("size").alias("_size"), F.explode("copies").alias("_copy"))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    begin, end = F.col("_copy")["begin"], F.col("_copy")["end"]
    part = F.array_join(F.slice(words, (begin + 1).cast("int"), (end - begin).cast("int")), " ")
    text = F.when(end - begin == F.col("_size"), F.col("text")).otherwise(part)
    return documents.join(plan, "doc_id").select(*[text.alias("text") if c == "text" else documents[c] for c in documents.columns])


def document_mix(spark, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return mixing_plan(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("copies")

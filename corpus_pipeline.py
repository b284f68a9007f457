"""From raw documents to a tokenized training mix, in five stages.

Each stage takes the table that the stage before it kept.  All but the last
return the columns of ``documents``.  Documents leave where a stage says so:
without letters, as near duplicates, with nothing of their own, or beyond
their source's share of the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm import language, mixing, neardup, repeats, tokens
from twofold.llm.scratch import Scratch


def identify_language(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the language of documents that have none; documents without any letter go.

    The labelled documents teach the languages.  A missing ``doc_id`` is made
    from the text, as a negative number, since later stages tell documents
    apart by it.
    """
    model = language.train(docs.select("text", "lang"))
    clashing = {c: f"_own_{c}" for c in ("lang_pred", "score") if c in docs.columns}
    found = language.with_language(docs.where(language.has_letter(F.col("text"))).withColumnsRenamed(clashing), model)
    made = F.xxhash64("text").bitwiseOR(F.lit(-(1 << 63)))
    changed = {
        "doc_id": F.coalesce("doc_id", made),
        "lang": F.coalesce("lang", F.when(F.col("lang_pred") != language.UNDETERMINED, F.col("lang_pred"))),
    }
    return found.select(*[changed.get(c, F.col(clashing.get(c, c))).alias(c) for c in docs.columns])


def drop_near_duplicates(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and of rows with the same id one."""
    groups = neardup.near_duplicate_groups(docs)
    kept = docs.join(groups.where("doc_id = group_id").select("doc_id").distinct(), "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id"]).select(docs.columns)


def cut_repeats(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that an earlier document has; documents with nothing else go."""
    cut = repeats.remove_repeats(docs).where((F.col("text") != "") | (F.size("spans") == 0))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target weights."""
    mixed = mixing.mix(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokenize(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, with the text they decode to."""
    return tokens.encode_documents(docs.select("doc_id", "lang", "source", "text")).drop("text")


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each writes its table before the next begins."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

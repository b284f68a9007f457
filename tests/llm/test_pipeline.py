"""All stages of the corpus pipeline on a small table with odd rows, made up for the test."""
import random

import corpus_pipeline
from test_training_text import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double"


def test_stages_lose_only_what_they_say(spark):
    rng = random.Random(11)
    texts = [sentence(rng, 60) for _ in range(20)]
    rows = [(k, t, None, f"s{k % 2}", len(t), 0.5) for k, t in enumerate(texts)]
    rows += [(None, sentence(rng, 50), None, None, None, None), (None, "", None, "s0", 0, None), (50, None, "en", "s0", None, None), (51, "— 123", "en", "s1", 7, 0.1)]
    rows += [rows[3], (60, texts[4], None, "s0", len(texts[4]), 0.2)]  # a repeated row and a copy
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), stage(spark, docs, "").schema)
        kept[name] = docs.collect()
        if name != "tokens":
            assert docs.columns == [c.split(" ")[0] for c in SCHEMA.split(", ")]
    # no language was labelled, yet only texts without letters are gone
    assert len(kept["language identification"]) == 23 and all(r.doc_id is not None for r in kept["language identification"])
    assert sorted(r.doc_id for r in kept["near duplicates"])[1:] == list(range(20))
    assert len(kept["repeated passages"]) == 21
    assert {r.doc_id for r in kept["source mix"]} <= {r.doc_id for r in kept["near duplicates"]} and len(kept["source mix"]) >= 21
    assert all(r.decoded for r in kept["tokens"])


def test_missing_languages_are_named(spark):
    rng = random.Random(13)
    kinds = {"aa": ("ta", "ri", "mo"), "bb": ("schü", "ung", "keit")}
    rows = [(k, sentence(rng, 40, kinds[lang]), lang if k % 4 > 1 else None, lang, 1, None) for k, lang in enumerate(["aa", "bb"] * 40)]
    found = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert found.where("lang = source").count() == 80

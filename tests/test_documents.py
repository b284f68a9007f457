"""N-gram counts of prose documents.  The texts are made up for the tests."""
import glob
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from twofold.operators import fragments
from twofold.plans.documents import documents_other_orders, documents_trigram_model, documents_trigram_model_as_shipped
from twofold.sources import documents


def made_up_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioklmnrst", k=rng.randint(2, 9))) for _ in range(2000)]
    return [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(n)]


def test_counts_of_fragments_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(fragments, "CHUNK_TOKENS", 700)
    monkeypatch.setattr(documents, "TASK_CHARACTERS", 9000)
    texts = [*made_up_texts(1, 40), "a a a a a a a b a a", "One, two", "one", None, "", "Ünï 2 çé x² ünï 2 çé"]
    texts.append(texts[0])
    want = Counter()
    for k, text in enumerate(texts):
        w = re.findall(r"[^\W_]+", (text or "").lower())
        want.update((n, " ".join(w[i : i + n]), k % 2) for n in (1, 2, 4) for i in range(len(w) - n + 1))
    found = documents.document_counts(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), (1, 2, 4)).collect()
    assert len({(r.n, r.ngram) for r in found}) == len(found)
    assert Counter({(r.n, r.ngram, half): r[f"r{half}"] for r in found for half in (0, 1) if r[f"r{half}"]}) == want


def test_neighbouring_windows_travel_together():
    rank = np.random.default_rng(2).permutation(100_000)
    _, length, _ = fragments.cut(rank, np.full(100, 1000), 4)
    assert (length - 3).sum() == 100 * 997
    assert length.sum() < 2.3 * 100 * 997  # each window on its own would send 4 words


def test_text_travels_once_for_all_orders():
    rank, sizes = np.random.default_rng(5).permutation(100_000), np.full(100, 1000)
    both, pairs, fours = (fragments.cut(rank, sizes, *orders)[1].sum() for orders in ((2, 4), (2,), (4,)))
    assert both < 0.75 * (pairs + fours)


def test_counts_take_one_shuffle(spark):
    texts = spark.createDataFrame([(0, ["a", "bb", "a"], [1, 2, 1])], "half int, words array<string>, ranks array<long>")
    plan = fragments.count_windows(texts, (1, 2), 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


@pytest.mark.parametrize("job, share", [(documents_other_orders, 4), (documents_trigram_model, 2), (documents_trigram_model_as_shipped, 2)])
def test_stored_counts_are_small(spark, scratch, job, share):
    texts = made_up_texts(3, 400)
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.conf.set("twofold.output.dir", f"{scratch}/out")
    try:
        assert job(spark, scratch).count() > 50_000
    finally:
        spark.conf.unset("twofold.output.dir")
    stored = sum(os.path.getsize(f) for f in glob.glob(f"{scratch}/out/**/*.parquet", recursive=True))
    assert stored < share * sum(map(len, texts))
    # n-grams are stored without what they share with the one before
    counts = [pq.ParquetFile(f).metadata for f in glob.glob(f"{scratch}/out/**/counts/*.parquet", recursive=True)]
    column = counts[0].schema.names.index("ngram")
    assert all("DELTA_BYTE_ARRAY" in m.row_group(0).column(column).encodings for m in counts if m.num_rows)

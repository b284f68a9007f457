"""Each operator on small tables with odd rows, against brute force or a round trip.

All texts are made up for the tests.
"""
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from twofold.llm import archives, language, mixing, neardup, quality, repeats, tokens, topk, toxicity, urls
from twofold.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, spans int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n, syllables=("ta", "ri", "mo", "ke", "lu", "sa")):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    base = [sentence(rng, 60) for _ in range(12)]
    near = base[0].split(" ")
    near[30] = "changed"
    shared = "A passage of more than fifty bytes that several of these texts contain, é."
    texts = [*base, base[1], base[1], " ".join(near), None, "", " \n\t", "one two", "one two", "x" * 400, "ab " * 300, "é" * 90, base[2][:80] + shared, shared + base[3][:90], sentence(rng, 9000), "a\x00b " * 30]
    return [(k, t, "en" if k % 2 else None, None if k % 5 == 0 else f"s{k % 3}", None, "clash", 1) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([*rows, rows[4], (None, rows[4][1], None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(params=["one shard", "many shards and batches"])
def spreading(spark, monkeypatch, request):
    """The same work in one shard, and dealt over many shards by batches of three documents."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(name)
    if request.param != "one shard":
        monkeypatch.setattr(repeats, "SHARD_BYTES", 2000)
        spark.conf.set(name, "3")
    yield
    spark.conf.set(name, usual)


def test_repeats_equal_brute_force(documents, rows, nothing, spreading):
    first = {}
    for k, t, *_ in rows:
        raw = (t or "").encode()
        for i in range(len(raw) - 49):
            first.setdefault(raw[i : i + 50], k)
    want = {}
    for k, t, *_ in rows:
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 49):
            if first[raw[i : i + 50]] < k:
                gone[i : i + 50] = b"\x01" * 50
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        want[k] = (len(raw), sum(gone), len(re.findall(b"\x01+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    found = repeats.repeat_digests(documents).collect()
    assert len(found) == len(rows) + 2
    assert all(tuple(r)[1:] == want[r.doc_id] for r in found if r.doc_id is not None)
    cut = repeats.remove_repeats(documents)
    assert cut.columns == [c for c in documents.columns if c != "spans"] + ["spans"]
    assert cut.where("doc_id = 13").first().text == ""
    assert repeats.repeat_digests(nothing).count() == 0


def test_groups_equal_brute_force(documents, rows, nothing):
    sets = {}
    for k, t, *_ in rows:
        w = WORD.findall(t or "")
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    want = {k: min(j for j in sets if j == k or (sets[j] & sets[k] and len(sets[j] & sets[k]) >= 0.8 * len(sets[j] | sets[k]))) for k in sets}
    found = neardup.near_duplicate_groups(documents)
    assert {r.doc_id: r.group_id for r in found.collect()} == want
    assert neardup.near_duplicate_groups(nothing).count() == 0


def test_leftover_members_of_a_bucket_are_compared(spark):
    same, other = np.arange(120, dtype="<u2"), np.arange(500, 620, dtype="<u2")
    fine, unlike = bytearray(range(256)) * 2, bytearray([*range(1, 256), 0]) * 2
    members = [(same, fine), (same, fine), (other, fine), (same, unlike)]  # the last agrees in the short signature only
    left = spark.createDataFrame([(9, 0, k, k, bytearray(r.tobytes()), 50, f) for k, (r, f) in enumerate(members)], "band long, place int, member long, component long, registers binary, shingles long, fine binary")
    assert [tuple(r) for r in neardup._across_groups(left).collect()] == [(0, 1)]


def test_registers_agree_with_the_probability_jaccard():
    rng = np.random.default_rng(2)
    x, y = rng.integers(0, 6, (2, 80)).astype(float)
    x[:20], y[20:40] = 0, 0
    with np.errstate(divide="ignore", invalid="ignore"):
        want = sum(1 / np.nansum(np.maximum(x / x[k], y / y[k])) for k in range(80) if x[k] and y[k])
    row = np.repeat([0, 1], 80)
    gram, weight = np.tile(neardup.mix64(np.arange(80, dtype=np.uint64)), 2), np.concatenate([x, y])
    a, b = neardup.signatures(row[weight > 0], gram[weight > 0], weight[weight > 0], 2, 20_000)
    assert abs((a == b).mean() - want) < 0.015


def test_fine_signatures_estimate_plain_similarity():
    words = [f"w{k}" for k in range(600)]
    texts = [" ".join(words), " ".join(words[:500] + [f"x{k}" for k in range(100)])]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": texts})
    a, b = (np.frombuffer(x, np.uint8) for x in next(neardup._sign_finely([batch])).column("fine").to_pylist())
    assert abs((a == b).mean() - 496 / 696) < 0.08


def test_repeated_passages_do_not_hide_similar_texts():
    texts = []
    for pair in range(60):
        words = [f"p{pair}w{k}" for k in range(200)]
        changed = [f"x{w}" if k in (100, 130, 160) else w for k, w in enumerate(words)]
        texts += [" ".join(words), " ".join(changed + words[:60] * 19)]  # similarity 0.83
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    found = next(neardup._sign([batch])).to_pydict()
    for k in range(0, len(texts), 2):
        assert set(found["bands"][k]) & set(found["bands"][k + 1])
        a, b = (np.frombuffer(found["registers"][j], "<u2") for j in (k, k + 1))
        assert (a == b).mean() >= neardup.LEAST_AGREEMENT


def test_tokens_equal_the_library(documents, rows, nothing):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokens.default_vocabulary())
    rng = random.Random(1)
    parts = ["a", "'s", "'", "t", " ", "  ", "\n", "é", "ж", "中", " ", "\x85", "1", "!", "×", "<|endoftext|>", "😀", "\r\n", "\x00", "the"]
    own = tokens.BytePairTokenizer(tokens.read_definition(tokens.default_vocabulary()))
    for text in ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids and own.decode(ids) == library.decode(ids, skip_special_tokens=False)
    texts = {k: t or "" for k, t, *_ in rows}
    for r in tokens.encode_documents(documents).where("doc_id is not null").select("doc_id", "ids", "decoded").collect():
        assert r.ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids and r.decoded == texts[r.doc_id]
    assert tokens.token_digests(nothing).count() == 0


def test_statistics_equal_brute_force(documents, rows, nothing):
    want = {}
    for k, t, *_ in rows:
        t = t or ""
        w = WORD.findall(t)
        grams = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        count = Counter(grams)
        lines = [x for x in t.split("\n") if WORD.search(x)]
        want[k] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len({j for i, g in enumerate(grams) if count[g] > 1 for j in range(i, i + 5)}))
    found = quality.quality_verdicts(documents).collect()
    assert len(found) == len(rows) + 2
    for r in found:
        if r.doc_id is not None:
            assert tuple(r)[1:6] == want[r.doc_id]
            assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and not (r.base_failed and r.kept)
    assert quality.quality_verdicts(nothing).count() == 0


def test_outliers_are_rejected(spark):
    rng = random.Random(4)
    data = [(k, sentence(rng, rng.randint(50, 300)), "en", "s") for k in range(300)]
    data += [(1000 + k, " ".join(w + "%%%" for w in sentence(rng, 100).split(" ")), "en", "s") for k in range(10)]
    # menus: one-word entries between bars
    data += [(2000 + k, " | ".join(sentence(rng, 60).split(" ")), "en", "s") for k in range(10)]
    kept = {r.doc_id for r in quality.quality_verdicts(spark.createDataFrame(data, "doc_id long, text string, lang string, source string")).where("kept").collect()}
    assert kept == set(range(300))


def test_languages_of_unseen_texts(spark, documents, nothing):
    rng = random.Random(5)
    kinds = {"aa": ("ta", "ri", "mo"), "bb": ("schü", "ung", "keit"), "cc": ("eau", "oui", "tion")}
    data = [(sentence(rng, 40, s), k) for k, s in kinds.items() for _ in range(40)]
    model = language.train(spark.createDataFrame(data, "text string, lang string"), per_language=20)
    fresh = spark.createDataFrame([(sentence(rng, 30, s), k) for k, s in kinds.items() for _ in range(20)], "text string, lang string")
    assert language.with_language(fresh, model).where("lang = lang_pred and score between 0 and 1").count() == 60
    odd = {r.doc_id: r for r in language.with_language(documents, model).collect()}
    assert [odd[k].lang_pred for k in (15, 16, 17)] == ["und"] * 3 and odd[15].score == 0
    assert language.with_language(documents, language.train(nothing)).where("lang_pred <> 'und'").count() == 0


def test_every_labelled_language_is_learned(spark):
    rng = random.Random(8)
    few = [sentence(rng, 40, ("schü", "ung", "keit")) for _ in range(3)]
    copies = spark.range(60_000).select(F.array(*map(F.lit, few))[(F.col("id") % 3).cast("int")].alias("text"), F.lit("bb").alias("lang"))
    data = [(sentence(rng, 40), "aa") for _ in range(40)] + [(sentence(rng, 9000, ("eau", "oui", "tion")), "cc") for _ in range(2)]
    table = copies.unionByName(spark.createDataFrame(data, "text string, lang string"))
    sample = Counter(r.lang for r in language.labelled_sample(table, "lang", 20).select("lang").collect())
    assert sample == {"aa": 20, "bb": 3, "cc": 2}
    assert language.train(table, per_language=20).languages == ["aa", "bb", "cc"]


def test_toxic_words_are_learned(documents):
    rng = random.Random(6)
    texts = [sentence(rng, 40) + (" vilest word" if k % 2 else "") + " " + sentence(rng, 20) for k in range(400)]
    model = toxicity.fit(texts[:300], [k % 2 for k in range(300)])
    found = model.scores(pa.array(texts[300:])) >= 0.5
    assert (found == np.arange(300, 400) % 2).mean() > 0.95
    assert toxicity.with_toxicity(documents, model).where("score between 0 and 1").count() == documents.count()


def test_thresholds_come_from_all_labelled_texts(spark):
    rng = random.Random(13)
    texts = [sentence(rng, 30) + (" vilest" if k % 2 else "") for k in range(600)]  # made up
    documents = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(600)], "doc_id long, toxic int")
    model = toxicity.train(documents, labels, per_label=40)
    # 64 texts teach the network; all others set the thresholds, so there are enough for the language's own
    logits = np.round(model.logits(pa.array(texts)) * 256) / 256
    cost = lambda t: toxicity.ALARM_COST * (logits[::2] > t).mean() + (logits[1::2] <= t).mean()
    assert set(model.thresholds) == {"", "en"}
    assert cost(model.thresholds["en"]) <= min(map(cost, logits)) + 0.1


def test_texts_stay_in_place_when_thresholds_are_set(spark, capsys):
    documents = spark.range(40).selectExpr("id AS doc_id", "concat('made up ', id) AS text", "'en' AS lang")
    labels = spark.range(0, 60, 2).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    model = toxicity.fit(["good", "bad"], [0, 1])
    model.languages = language.train(documents)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for labels too many to broadcast
    try:
        counts = toxicity.logit_counts(model, documents, labels)
        counts.explain("formatted")
        assert counts.agg(F.sum("toxic"), F.sum("clean")).first()[:] == (10, 10)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any("text" in columns for columns in shuffled)


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = {k: rng.integers(-9, 9, 6).tolist() for k in range(200)}
    vectors[7] = vectors[8] = vectors[0]
    table = spark.createDataFrame([*vectors.items(), (500, None), (501, [1, None]), (None, [1, 2])], "vec_id long, vector array<long>")
    found = topk.nearest(table, F.col("vec_id") % 20 == 0, 5).collect()
    for q in range(0, 200, 20):
        score = sorted((-int(np.dot(vectors[q], v)), k) for k, v in vectors.items() if k != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == score
    assert topk.nearest(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("largest", [9, 3000, 40_000_000])
def test_search_over_many_blocks_equals_brute_force(spark, largest):
    rng = np.random.default_rng(11)
    vectors = {k: rng.integers(-largest, largest, 20).tolist() for k in range(900)}
    vectors |= {k: vectors[3] for k in range(0, 900, 3)}  # a third of all rows are equal
    vectors[5] = vectors[5][:7]
    rows = [*vectors.items(), (40, vectors[40]), (7, vectors[7]), (7, vectors[7])]
    found = topk.nearest(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, 7, block_bytes=4000).collect()
    assert len(found) == 45 * 7
    for q in range(0, 900, 20):
        score = sorted((-sum(a * b for a, b in zip(vectors[q], v)), k) for k, v in rows if k != q)[:7]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == score


def test_embedding_search_rounds_down_and_skips_what_is_not_finite(spark, scratch):
    rows = [(0, [0.5, -0.01]), (1, [1.0, 0.0]), (2, [0.999, -1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, None), (6, [None, 1.0])]
    spark.createDataFrame(rows, "vec_id int, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = topk.similar_embeddings(spark, scratch).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 2, 32 * 63 + 64), (0, 2, 1, 32 * 64)]


def test_rules_and_trust(spark):
    pages = [(1, "http://A.Example.net/en/x?y", None), (2, "https://b.net/", '<a href="http://c.org/">'), (3, "http://c.org/z", '<a href="https://b.net/q">'), (4, None, None), (5, "no address", ""), (6, "http://x.com", ""), (6, "http://x.com", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = urls.judge_pages(table).collect()
    found = {r.page_id: r for r in rows}
    assert len(rows) == len(pages) and urls.judge_pages(table.where("false")).count() == 0
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert (found[2].rule, found[2].verdict) == ("net/", "block")
    assert (found[3].rule, found[3].verdict) == (None, "block")  # it links to a blocked host
    assert [(found[k].host, found[k].path, found[k].verdict) for k in (4, 5)] == [("", "", "allow")] * 2
    assert (found[6].path, found[6].verdict) == ("", "allow")


def test_distrust_reaches_the_far_end_of_a_chain(spark):
    pages = [(k, f"http://h{k}.com/", f'<a href="http://h{k + 1}.com/">') for k in range(11)] + [(11, "http://h11.com/", '<a href="http://bad.net/">'), (12, "http://bad.net/", "")]
    found = urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.verdict for r in found} == {"block"} and all(r.distrust > 0 for r in found)


def test_ranks_equal_solving_for_them(spark):
    rng, n = np.random.default_rng(3), 12
    links = rng.random((n, n)) < 0.2
    np.fill_diagonal(links, False)
    links[0, 1] = True
    table = spark.createDataFrame([(f"h{a}", f"h{b}") for a, b in zip(*np.nonzero(links))], "source string, target string")
    found = urls.personalised_rank(table, spark.createDataFrame([("h0",), ("h5",)], "host string"), Scratch(spark, "ranks")).collect()
    start = np.isin(np.arange(n), (0, 5)) / 2
    step = links / np.maximum(1, links.sum(1, keepdims=True))
    want = np.linalg.solve(np.eye(n) - urls.DAMPING * step.T, (1 - urls.DAMPING) * start)
    got = np.zeros(n)
    for r in found:
        got[int(r.host[1:])] = r["rank"]
    assert np.abs(got - want).sum() < urls.TOLERANCE


def test_archives_give_pages_back(spark, scratch):
    pages = [(1, "http://a/\r\nb", "<p>é</p>"), (2, None, None), (3, "u", ""), (4, "u", "<p>é</p>"), (5, "u", "z\r\n\r\n" * 1000)]
    index = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/bundles").persist()
    found = {r.page_id: r for r in archives.read_archives(index).collect()}
    assert {k: bytes(r.payload).decode() for k, r in found.items() if r.payload is not None} == {3: "", 4: "<p>é</p>", 5: "z\r\n\r\n" * 1000}
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {1: 4, 2: 3}
    assert archives.read_archives(index.where("page_id = 5")).count() == 1
    assert all(r.payload_digest == archives.payload_digest((h or "").encode()) for r, h in ((found[k], h) for k, _, h in pages))


def test_mix_meets_targets(documents, nothing):
    for block in (1, 8):
        plan = mixing.mixing_plan(documents.where("doc_id is not null").distinct(), block=block)
        assert plan.where("taken > 2 * size").count() == 0
        for r in plan.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect():
            assert abs(r.taken - r.target) <= 2 * block and r.target <= 2 * r.source_size
        again = mixing.mixing_plan(documents.where("doc_id is not null").distinct().repartition(3), block=block)
        assert sorted(map(str, plan.collect())) == sorted(map(str, again.collect()))
    assert mixing.mixing_plan(nothing).count() == 0
    assert mixing.mix(documents).columns == documents.columns


def test_small_sources_are_mixed(spark):
    texts = [(k, "a b c d e f", f"s{k % 3}") for k in range(3)]
    assert mixing.mixing_plan(spark.createDataFrame(texts, "doc_id long, text string, source string")).agg(F.sum("taken")).first()[0] == 27
    many = [(k, "w " * 14, f"tiny{k:04}") for k in range(600)] + [(9000 + k, "w " * 400, "big") for k in range(20)]
    plan = mixing.mixing_plan(spark.createDataFrame(many, "doc_id long, text string, source string"))
    by_source = plan.groupBy("source_size", "target", "doc_id").agg(F.sum("taken").alias("taken")).collect()
    assert all(r.taken >= int(r.target) for r in by_source if r.source_size == 14)
    assert abs(plan.agg(F.sum("taken")).first()[0] - 1.5 * (600 * 14 + 8000)) <= 2


def test_quotas_equal_handing_out_block_by_block(spark):
    rng = random.Random(12)
    shares = {0: [100.0] + [1.0] * 900, 1: [0.0, 0.0], 2: [3.0, 3.0, 3.0]} | {g: [rng.choice([0.0, rng.random(), 5000 * rng.random()]) for _ in range(rng.randint(1, 60))] for g in range(3, 20)}
    blocks = {g: 100 if g == 0 else rng.randint(0, 400) for g in shares}
    rows = [(g, u, s, blocks[g]) for g, units in shares.items() for u, s in enumerate(units)]
    found = {(r.g, r.u): r.quota for r in mixing.apportion(spark.createDataFrame(rows, "g int, u int, _share double, _blocks long"), ["g"], "u").collect()}
    for g, units in shares.items():
        want = [0] * len(units)
        for _ in range(blocks[g] if sum(units) else 0):
            best = max(range(len(units)), key=lambda u: (units[u] / (2 * want[u] + 1), -u))
            want[best] += 1
        assert [found[g, u] for u in range(len(units))] == want


def test_texts_without_letters_have_no_language(spark, documents):
    model = language.train(spark.createDataFrame([("ein Satz", "de"), ("a sentence", "en")], "text string, lang string"))
    signs = spark.createDataFrame([("— … 123",), ("«»",), ("",), (None,), ("字",), ("1 é",)], "text string")
    assert [r.lang_pred == "und" for r in language.with_language(signs.coalesce(1), model).collect()] == [True] * 4 + [False] * 2


def test_long_labelled_texts_are_learned(spark):
    rng = random.Random(7)
    rows = [(k, sentence(rng, 6000 if k % 2 else 40) + (" vilest word" if k % 2 else ""), "en") for k in range(80)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = toxicity.train(documents, spark.createDataFrame([(k, k % 2) for k in range(80)], "doc_id long, toxic int"))
    assert toxicity.with_toxicity(documents, model).where("predicted = doc_id % 2").count() >= 76


def test_small_groups_lean_on_the_whole_table(spark):
    rng = random.Random(10)
    data = [(k, sentence(rng, rng.randint(50, 300)), "en", "s" if k < 300 else f"few{k % 9}") for k in range(340)]
    data += [(1000 + k, " | ".join(sentence(rng, 60).split(" ")), "en", f"few{k % 9}") for k in range(9)]
    kept = {r.doc_id for r in quality.quality_verdicts(spark.createDataFrame(data, "doc_id long, text string, lang string, source string")).where("kept").collect()}
    assert kept == set(range(340))

"""The prefix trie against a plain dictionary of all beginnings.  All turns are made up for the tests."""
import hashlib
import random
from collections import defaultdict

import pytest
from twofold.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, chars string, key int"


def trie(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(sums[c][0] for c in children[node]) or 1
        saved = sum(sums[c][1] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        sums[node] = leaves, saved
    rows = []
    for node, convs in members.items():
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), above, len(convs), len(children[node]), *sums[node], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block", [prefixes.BLOCK_BYTES, 1])
def test_trie_equals_a_dictionary_of_beginnings(spark, monkeypatch, block):
    monkeypatch.setattr(prefixes, "BLOCK_BYTES", block)
    rng = random.Random(4)
    said = [("user", "hi"), ("assistant", "hello é"), (None, "so"), ("user", None), ("u", "ser"), ("us", "er")]
    conversations = {k: [rng.choice(said) for _ in range(rng.randint(0, 6))] for k in range(-3, 300)}
    conversations |= {k: [("user", "common")] * 3 for k in range(1000, 1300)}
    conversations[5000] = [("user", str(k)) for k in range(700)]
    rows = [(c, None if k == 0 else k, role, text, "clash", 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", None, None)], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    want = trie({c: [(r or "", t or "") for r, t in turns] for c, turns in conversations.items()})
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted((tuple(r) for r in prefixes.prefix_trie(table, ids).collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == want


def test_few_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefixes.prefix_trie(nothing).count() == 0
    only = prefixes.prefix_trie(nothing, spark.createDataFrame([(8,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(8, 0, None, 1, 0, 1, 0)]

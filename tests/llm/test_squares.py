"""Periodic runs against a search of every period.  All texts are made up for the tests."""
import random
import re

import pytest
from twofold.llm import squares

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def every_run(words, shortest, least):
    runs, known = [], set()
    for period in range(1, len(words) // least + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(shortest, least * period) and (start, length) not in known:
                known.add((start, length))  # a longer period of the same stretch is no period of its own
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def periodic(rng, n, letters):
    words = [rng.choice(letters) for _ in range(n)]
    if n > 10 and rng.random() < 0.7:
        a = rng.randrange(n)
        p = rng.randint(1, max(1, (n - a) // 3))
        words = [words[i] if i < a else words[a + (i - a) % p] for i in range(n)]
    return words


@pytest.mark.parametrize("shortest, least", [(24, 3), (6, 3), (4, 2)])
def test_runs_of_words_equal_a_search_of_every_period(shortest, least):
    rng = random.Random(shortest)
    for _ in range(400):
        words = periodic(rng, rng.randint(0, 80), "abc"[: rng.randint(1, 3)])
        assert squares.periodic_runs(words, shortest, least) == every_run(words, shortest, least)


def test_documents_collapse(spark):
    rng = random.Random(9)
    texts = [None, "", " \n\t ", "one", "a " * 23, "a " * 24, "é x " * 5000, " ".join(["a b c"] * 8) + " a\x00b " + "d e\n" * 30]
    texts += [" ".join(periodic(rng, rng.randint(20, 400), ["so", "it", "goes", "onwards"])) for _ in range(60)]
    texts += [" ".join([*map(str, range(40)), *["again"] * 3, *map(str, range(40))])]  # a repeated passage is no run
    rows = [(k, t, "clash", [1]) for k, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[-2], (None, "a " * 40, None, None)], "doc_id long, text string, collapsed string, runs array<int>")
    got = squares.collapse_runs(table.coalesce(1)).collect()
    assert len(got) == len(rows) + 2
    for row in got:
        words = WORD.findall("a " * 40 if row.doc_id is None else texts[row.doc_id] or "")
        runs = every_run(words, 24, 3)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_strongest_run(spark):
    text = " ".join(["x y"] * 12 + ["-"] + ["p q r"] * 12 + ["+"] + ["s t"] * 18)
    table = spark.createDataFrame([(1, text), (2, "no run"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in squares.run_digests(table).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (3, 62, 36, 2, 18000)
    assert rows[2][1:6] == rows[3][1:6] == (0, None, None, None, None)
    assert squares.run_digests(table.where("false")).count() == 0

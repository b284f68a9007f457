"""Shared helpers for the tests: the worked corpus and row comparison."""
import glob
import math
import os

import duckdb

# Letters A..E of the worked examples stand for the first five Hebrew letters.
LETTERS = {"A": "א", "B": "ב", "C": "ג", "D": "ד", "E": "ה"}


def heb(text: str) -> str:
    return "".join(LETTERS.get(ch, ch) for ch in text)


# The worked corpus: repeated records, a rejected row, a digit prefix, the
# zero class in both halves, a class missing from N1, and a tie.
GOLDEN_RECORDS = [
    (0, "A B C", 2), (1, "A B C", 2), (2, "A B C", 1), (3, "A B D", 2), (4, "A B D", 1),
    (5, "x y z", 100), (6, "A B E", 1), (7, "B C D", 1), (8, "7 A B", 2), (9, "7 A B", 4), (10, "A B A", 1),
]
# ngram -> (r0, r1, tr, nr intended, nr as shipped); N = 17.
GOLDEN_MODEL = {
    "7 A B": (2, 4, 6, 2, 3),
    "A B C": (3, 2, 6, 3, 1),
    "A B D": (1, 2, 6, 5, 4),
    "A B A": (1, 0, 4, 5, 4),
    "A B E": (1, 0, 4, 5, 4),
    "B C D": (0, 1, 1, 2, 3),
}
# r -> (N0, N1, T01, T10), 0 where a class is absent.
GOLDEN_CLASSES = {0: (1, 2, 1, 2), 1: (3, 1, 2, 0), 2: (1, 2, 4, 4), 3: (1, 0, 2, 0), 4: (0, 1, 0, 2)}


def golden_lines():
    return [(rid, heb(g) + "\t1990\t" + str(occ) + "\t1\t1", "heb/3gram/shard-000") for rid, g, occ in GOLDEN_RECORDS]


def duck_rows(tables_dir: str, sql: str, columns):
    con = duckdb.connect()
    for path in glob.glob(f"{tables_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in cur.fetchall()]


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append("nan" if math.isnan(v) else "%.9e" % v)
        else:
            out.append(repr(v))
    return tuple(out)


def assert_same_rows(got, want, rel=1e-12):
    assert len(got) == len(want), (len(got), len(want))
    for x, y in zip(sorted(got, key=_key), sorted(want, key=_key)):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert (math.isnan(u) and math.isnan(v)) or math.isclose(u, v, rel_tol=rel), (x, y)
            else:
                assert u == v, (x, y)

"""Random small corpora against a brute-force estimator written in Python."""
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from twofold.operators import estimator as est
from twofold.plans.estimate import count_and_classify


def brute_force(records, mode):
    """The estimator spelled out over Python dictionaries."""
    r0, r1 = defaultdict(int), defaultdict(int)
    for key, ngram, count in records:
        (r0 if key % 2 == 0 else r1)[ngram] += count
        r0[ngram] += 0
        r1[ngram] += 0
    grams = list(r0)
    total = sum(r0[g] + r1[g] for g in grams)
    n0 = lambda r: sum(1 for g in grams if r0[g] == r)
    n1 = lambda r: sum(1 for g in grams if r1[g] == r)
    t01 = lambda r: sum(r1[g] for g in grams if r0[g] == r)
    t10 = lambda r: sum(r0[g] for g in grams if r1[g] == r)
    out = {}
    for g in grams:
        nr = n0(r0[g]) + (n1(r1[g]) if mode == est.INTENDED else n1(r0[g]))
        tr = t01(r0[g]) + t10(r1[g])
        out[g] = None if total == 0 else (float(tr) / total) / nr
    return out


# Made-up corpora: a few n-grams, keys of both signs, counts that may be 0
# or negative, and repeated records.
corpora = st.lists(
    st.tuples(st.integers(-50, 50), st.sampled_from(["a b c", "a b d", "b c d", "x", "a  b", ""]), st.integers(-3, 9)),
    min_size=1,
    max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=corpora)
def test_matches_brute_force(spark, records):
    import tempfile

    df = spark.createDataFrame(records, "record_id long, ngram string, occurrences long")
    stats = count_and_classify(spark, est.assign_half(df), (), tempfile.mkdtemp(prefix="twofold-prop-"))
    for mode in est.MODES:
        got = {r.ngram: r.probability for r in stats.model(mode).collect()}
        want = brute_force(records, mode)
        assert got.keys() == want.keys()
        for g, p in want.items():
            assert (p is None and got[g] is None) or got[g] == p, (mode, g, got[g], p)

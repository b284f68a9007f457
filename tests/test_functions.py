import pytest
from pyspark.sql import functions as F

from helpers import heb
from twofold.functions.scripts import passes_script
from twofold.functions.text import context_words, java_double_text, lenient_double, saved_fields, strict_long

# Script filter cases: (text, kept).
FILTER_CASES = [
    ("A B C", True),      # starts with a Hebrew letter
    ("A x y", True),      # later words are unchecked
    ("Ax !", True),       # so is the rest of the first word
    ("A", True),          # the word count is unchecked
    ("12 A B", True),     # digits, one space, a Hebrew letter
    (" A B", True),       # the digits may be absent
    ("12A B", False),     # no space after the digits
    ("12  A", False),     # two spaces
    ("1 2 A", False),     # two numeric words
    ("x A B", False),     # Latin start
    ('" A B', False),     # punctuation start
    ("", False),          # empty
    ("A B\n", False),     # the match must cover the whole string
    ("\u05b0A", False),   # vowel points are outside the letter range
    ("12\u00a0A", False),  # a no-break space is not ASCII white space
    ("A\u2028B", False),  # line separators end the match
]


def test_hebrew_filter(spark):
    rows = [(heb(t), k) for t, k in FILTER_CASES]
    df = spark.createDataFrame(rows, "ngram string, kept boolean")
    got = df.select("kept", passes_script(F.col("ngram"), "heb").alias("p")).collect()
    assert [r.p for r in got] == [r.kept for r in got]


def test_latin_filter(spark):
    rows = [("The cat sat", True), ("the cat", True), ("\u00c9t\u00e9 x", False), ("9 x", True), ("\u05d0 x", False)]
    df = spark.createDataFrame(rows, "ngram string, kept boolean")
    got = df.select("kept", passes_script(F.col("ngram"), "lat").alias("p")).collect()
    assert [r.p for r in got] == [r.kept for r in got]


@pytest.mark.parametrize(
    "value,text",
    [(1e-7, "1.0E-7"), (0.0123, "0.0123"), (2.0, "2.0"), (6.5e-4, "6.5E-4"), (1e7, "1.0E7"),
     (9999999.0, "9999999.0"), (0.001, "0.001"), (5e-324, "5.0E-324"), (None, "NaN"),
     (float("nan"), "NaN"), (float("inf"), "Infinity"), (123456789.0, "1.23456789E8"), (-2.5e-5, "-2.5E-5")],
)
def test_java_double_text(value, text):
    assert java_double_text(value) == text


def test_double_text_round_trips(spark):
    values = [i / 7919.0 ** (i % 5) for i in range(1, 400)]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    from twofold.functions.text import double_text

    back = df.select("p", double_text(F.col("p")).alias("s")).collect()
    for r in back:
        assert float(r.s) == r.p


def test_strict_long(spark):
    cases = [("5", 5), ("-3", -3), ("+7", 7), ("007", 7), (" 5", None), ("5.0", None), ("1,204", None),
             ("0x1F", None), ("", None), ("bad", None), ("5\r", None), ("9223372036854775807", 9223372036854775807),
             ("9223372036854775808", None), (None, None)]
    df = spark.createDataFrame(cases, "t string, want long")
    for r in df.select("want", strict_long(F.col("t")).alias("got")).collect():
        assert r.got == r.want


def test_lenient_double(spark):
    cases = [("6.5E-4", 6.5e-4), (" 0.5 ", 0.5), ("1", 1.0), ("Infinity", float("inf")), ("x", None), ("1d", None)]
    df = spark.createDataFrame(cases, "t string, want double")
    for r in df.select("want", lenient_double(F.col("t")).alias("got")).collect():
        assert r.got == r.want
    nan = spark.createDataFrame([("NaN",)], "t string").select(lenient_double(F.col("t")).alias("v")).first().v
    assert nan != nan


def test_context_words(spark):
    cases = [("a b c", "a", "b"), ("a", "a", None), ("a b ", "a", "b"), (" a b", "", "a"), ("a  b", "a", ""),
             ("a\u00a0b c", "a\u00a0b", "c"), ("", "", None), ("   ", None, None)]
    df = spark.createDataFrame(cases, "g string, w1 string, w2 string")
    w1, w2 = context_words(F.col("g"))
    for r in df.select("w1", "w2", w1.alias("g1"), w2.alias("g2")).collect():
        assert (r.g1, r.g2) == (r.w1, r.w2)


def test_saved_fields_drop_trailing_empty(spark):
    cases = [("g\t1\t2", 3), ("h\t1", 2), ("k\t1\t2\t", 3), ("m\t1\t2\t3", 4), ("", 1), ("\t\t", 1)]
    df = spark.createDataFrame(cases, "line string, n int")
    for r in df.select("n", F.size(saved_fields(F.col("line"))).alias("k")).collect():
        assert r.k == r.n


def test_double_text_keeps_signed_zero_apart(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (None,), (float("nan"),), (0.5,)], "p double").coalesce(1)
    from twofold.functions.text import double_text

    got = [r.s for r in df.select(double_text(F.col("p")).alias("s")).collect()]
    assert got == ["0.0", "-0.0", "NaN", "NaN", "0.5"]


def test_hebrew_filter_matches_rule_on_random_text(spark):
    import random
    import re

    # The rule, as a Python full match: optional ASCII digits and one ASCII
    # white-space character, a Hebrew letter, then no line terminator.
    rule = re.compile("(?:[0-9]*[ \t\n\x0b\f\r])?[\u05d0-\u05ea][^\n\r\x85\u2028\u2029]*")
    alphabet = ["1", "7", " ", "\t", "\n", "\r", "\u00a0", "\u2028", "\u0085",
                "\u05d0", "\u05ea", "\u05b0", "a", "Z", '"']
    rng = random.Random(11)
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "ngram string")
    got = [r.p for r in df.select(passes_script(F.col("ngram"), "heb").alias("p")).collect()]
    want = [rule.fullmatch(t) is not None for t in texts]
    assert got == want


def test_latin_filter_matches_rule_on_random_text(spark):
    import random
    import re

    # The Latin rule: as the Hebrew one, with the letter class A-Z, a-z.
    rule = re.compile("(?:[0-9]*[ \t\n\x0b\f\r])?[A-Za-z][^\n\r\x85\u2028\u2029]*")
    alphabet = ["3", " ", "\t", "\n", "\r", "\u00a0", "\u2029", "a", "Q", "\u00e9", "\u05d0", "-"]
    rng = random.Random(5)
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "ngram string")
    got = [r.p for r in df.select(passes_script(F.col("ngram"), "lat").alias("p")).collect()]
    want = [rule.fullmatch(t) is not None for t in texts]
    assert got == want

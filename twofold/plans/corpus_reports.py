"""Reports over a raw corpus: filter, quarantine, repeats, sizes, sketches.

These jobs look at every line of ``ngram_lines`` (all folders) unless the
name says otherwise.  The script of a line is the first piece of its file
path: ``heb`` uses the Hebrew filter, ``lat`` the Latin one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.functions.scripts import passes_script
from twofold.operators import estimator as est
from twofold.operators.context import with_context
from twofold.operators.file_sketches import add_new_files, merge_summaries
from twofold.plans.estimate import corpus_records
from twofold.session import new_run_dir, write_table
from twofold.sources.corpus import (
    convert_lines,
    missing_or_bad,
    parse_lines,
    read_raw_lines,
)
from twofold.functions.text import first_field
from twofold.plans.sql_parts import raw_records, script_test, strict_bigint, with_ctes

# DuckDB statements computing what the jobs below return.
HEBREW_START_FILTER_SQL = (
    "SELECT record_id, split_part(line, chr(9), 1) AS ngram FROM ngram_lines WHERE "
    + script_test("split_part(line, chr(9), 1)", "heb")
)
QUARANTINED_LINES_SQL = with_ctes(raw_records(None, None)) + """,
by_script AS (SELECT *, CASE WHEN split_part(source_file, '/', 1) = 'heb' THEN """ + script_test("ngram", "heb") + """
                             WHEN split_part(source_file, '/', 1) = 'lat' THEN """ + script_test("ngram", "lat") + """
                             ELSE FALSE END AS passing FROM checked)
SELECT record_id, source_file, line,
       CASE WHEN len(string_split(rtrim(line, chr(9)), chr(9))) < 3 THEN 'missing_count' ELSE 'bad_count' END AS reason
FROM by_script WHERE passing AND occ IS NULL"""
SOURCE_FILE_SUMMARY_SQL = with_ctes(raw_records(None, None)) + """,
by_script AS (SELECT *, CASE WHEN split_part(source_file, '/', 1) = 'heb' THEN """ + script_test("ngram", "heb") + """
                             WHEN split_part(source_file, '/', 1) = 'lat' THEN """ + script_test("ngram", "lat") + """
                             ELSE FALSE END AS passing FROM checked)
SELECT source_file, count(*)::BIGINT AS lines, count(*) FILTER (WHERE passing)::BIGINT AS passing,
       count(*) FILTER (WHERE passing AND occ IS NULL)::BIGINT AS malformed,
       count(*) FILTER (WHERE passing AND occ IS NOT NULL)::BIGINT AS records,
       coalesce(sum(occ) FILTER (WHERE passing AND occ IS NOT NULL), 0)::BIGINT AS n_total,
       count(DISTINCT ngram) FILTER (WHERE passing AND occ IS NOT NULL)::BIGINT AS ngrams
FROM by_script GROUP BY source_file"""
REPEATED_LINES_SQL = """
SELECT source_file, line, count(*)::BIGINT AS copies, min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM ngram_lines GROUP BY source_file, line HAVING count(*) >= 2"""
CONVERTED_RECORDS_SQL = """
WITH p AS (SELECT record_id, source_file, line, string_split(line, chr(9)) AS f FROM ngram_lines)
SELECT record_id, split_part(line, chr(9), 1) AS ngram,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS INTEGER) END AS year,
       """ + strict_bigint("f[3]") + """ AS occurrences,
       """ + strict_bigint("f[4]") + """ AS pages,
       """ + strict_bigint("f[5]") + """ AS volumes,
       source_file
FROM p"""
HOT_CONTEXTS_SQL = with_ctes(raw_records("heb/3gram/", "heb")) + """,
ctx AS (SELECT occurrences,
               CASE WHEN rtrim(ngram, ' ') = '' AND ngram <> '' THEN NULL ELSE string_split(rtrim(ngram, ' '), ' ')[1] END AS w1,
               CASE WHEN rtrim(ngram, ' ') = '' AND ngram <> '' THEN NULL ELSE string_split(rtrim(ngram, ' '), ' ')[2] END AS w2
        FROM recs),
tot AS (SELECT sum(occurrences) AS n FROM recs)
SELECT w1, w2, sum(occurrences)::DOUBLE / (SELECT n FROM tot) AS share FROM ctx
GROUP BY w1, w2 HAVING (SELECT n FROM tot) <> 0 AND sum(occurrences)::DOUBLE / (SELECT n FROM tot) >= 0.01"""
SEQUENCEFILE_ROUNDTRIP_SQL = "SELECT record_id, line FROM ngram_lines"

# Rank accuracy of the quantile sketch: error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def hebrew_start_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every folder whose n-gram starts like a Hebrew n-gram."""
    lines = read_raw_lines(spark, tables_dir)
    ngram = first_field(F.col("line"))
    return lines.select("record_id", ngram.alias("ngram")).where(passes_script(F.col("ngram"), "heb"))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines passing their folder's filter without an integer count."""
    parsed = parse_lines(lines, by_folder=True)
    return parsed.where(F.col("malformed")).select(
        "record_id", "source_file", "line", missing_or_bad(F.col("line")).alias("reason")
    )


def validate_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of the whole corpus, also written as a table."""
    quarantine = quarantined_lines(read_raw_lines(spark, tables_dir))
    return write_table(spark, quarantine, new_run_dir(spark, "quarantine") + "/lines")


def source_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, passing, malformed, records, their total and n-grams.

    Two aggregations with partial sums: per file and n-gram, then per file,
    so a file's distinct n-grams are counted without gathering them.
    """
    parsed = parse_lines(read_raw_lines(spark, tables_dir), by_folder=True)
    record = F.col("passes") & ~F.col("malformed")
    per_ngram = parsed.groupBy("source_file", "ngram").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("passes"), 1)).alias("passing"),
        F.count(F.when(F.col("malformed"), 1)).alias("malformed"),
        F.count(F.when(record, 1)).alias("records"),
        F.sum(F.when(record, F.col("occurrences"))).alias("n_total"),
    )
    return per_ngram.groupBy("source_file").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("passing").cast("long").alias("passing"),
        F.sum("malformed").cast("long").alias("malformed"),
        F.sum("records").cast("long").alias("records"),
        F.coalesce(F.sum("n_total"), F.lit(0)).cast("long").alias("n_total"),
        F.count(F.when(F.col("records") > 0, 1)).cast("long").alias("ngrams"),
    )


def repeated_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines stored more than once in a file, with their first and last key."""
    lines = read_raw_lines(spark, tables_dir)
    return (
        lines.groupBy("source_file", "line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
        )
        .where(F.col("copies") >= 2)
    )


def convert_raw_to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw corpus as a typed records table, written once as Parquet."""
    records = convert_lines(read_raw_lines(spark, tables_dir))
    return write_table(spark, records, new_run_dir(spark, "records") + "/ngram_records")


def approx_distinct_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct n-grams each file holds.

    N-grams are counted per file and n-gram first, with partial sums, so the
    result is exact for files of any size and the corpus is read once.
    """
    texts = read_raw_lines(spark, tables_dir).select("source_file", first_field(F.col("line")).alias("ngram"))
    return texts.groupBy("source_file", "ngram").agg(F.count(F.lit(1)).alias("_n")).groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("distinct_ngrams")
    )


def approx_hot_contexts(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Two-word contexts carrying at least ``min_share`` of all occurrences.

    Shares are exact: occurrences are summed per context (partial sums
    before the shuffle) into a written table, and ``N`` is the total of
    that table, so the corpus is scanned once.
    """
    records = with_context(corpus_records(spark, tables_dir))
    per_context = write_table(
        spark,
        records.groupBy("w1", "w2").agg(F.sum("occurrences").alias("occurrences")),
        new_run_dir(spark, "hot-contexts") + "/per_context",
    )
    n_total = per_context.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("n")).first()["n"]
    if n_total == 0:
        return per_context.select("w1", "w2", F.lit(None).cast("double").alias("share")).where(F.lit(False))
    shares = per_context.select("w1", "w2", (F.col("occurrences") / F.lit(n_total)).cast("double").alias("share"))
    return shares.where(F.col("share") >= min_share)


def approx_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of each n-gram's total count ``r0 + r1``."""
    counts = est.half_counts(corpus_records(spark, tables_dir))
    qs = list(QUANTILES)
    values = counts.agg(
        F.percentile_approx(F.col("r0") + F.col("r1"), qs, QUANTILE_ACCURACY).alias("v")
    )
    return values.select(
        F.posexplode("v").alias("i", "value")
    ).select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), F.col("value").cast("long"))


def corpus_sketches(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Size and skew of each corpus from the stored summaries of its files.

    Name a ``store`` to keep the summaries: the next run then reads only the
    files that came since.  Without one, a fresh store is made.
    """
    run_dir = new_run_dir(spark, "corpus-sketches")
    return merge_summaries(add_new_files(spark, read_raw_lines(spark, tables_dir), store or f"{run_dir}/store", run_dir))


def sequencefile_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the raw corpus as a SequenceFile folder and scan it back."""
    from twofold.sources.sequencefile import read_sequencefile, write_sequencefile

    path = new_run_dir(spark, "sequencefile") + "/corpus"
    write_sequencefile(read_raw_lines(spark, tables_dir), path)
    return read_sequencefile(spark, path)

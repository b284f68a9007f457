"""Reading n-gram corpora: raw lines, typed records and prose documents.

A raw corpus line is ``ngram TAB year TAB match_count TAB page_count TAB
volume_count``.  The estimator keeps field 0 (the n-gram, exact text) and
field 2 (the count) of lines whose n-gram passes the script filter; the
stored record key decides the half.  A passing line without a usable count
is *malformed*: it is quarantined and left out, or, in strict mode, stops
the job.  Lines that fail the filter are never parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.functions.scripts import passes_folder_script, passes_script
from twofold.functions.text import first_field, raw_fields, field, strict_int, strict_long

RAW_COLUMNS = ("record_id", "line", "source_file")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables, by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def corpus_of(source_file: Column) -> Column:
    """The corpus folder of a file: its path up to the second '/'."""
    return F.substring_index(source_file, "/", 2)


def script_of(source_file: Column) -> Column:
    """The script of a file: the first piece of its path ('heb', 'lat')."""
    return F.substring_index(source_file, "/", 1)


def read_raw_lines(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Raw corpus lines ``record_id, line, source_file``.

    ``folder`` keeps files whose path starts with it (e.g. ``'heb/3gram/'``);
    the prefix test is pushed down to the Parquet scan.
    """
    lines = read_table(spark, tables_dir, "ngram_lines").select(*RAW_COLUMNS)
    if folder is not None:
        lines = lines.where(F.col("source_file").startswith(folder))
    return lines


def parse_lines(lines: DataFrame, script: str | None = "heb", by_folder: bool = False) -> DataFrame:
    """Add ``ngram``, ``passes``, ``occurrences`` and ``malformed`` to raw lines.

    ``script`` names the letter class of the filter (``None``: no filter).
    With ``by_folder=True`` the script is taken from each line's file path.
    ``occurrences`` is field 2 parsed strictly as a 64-bit integer, and
    ``malformed`` marks passing lines where that fails.
    """
    ngram = first_field(F.col("line"))
    count_text = field(raw_fields(F.col("line"), 4), 2)
    passes = passes_folder_script(ngram, script_of(F.col("source_file"))) if by_folder else passes_script(ngram, script)
    return (
        lines.withColumn("ngram", ngram)
        .withColumn("passes", passes)
        .withColumn("occurrences", F.when(F.col("passes"), strict_long(count_text)))
        .withColumn("malformed", F.col("passes") & F.col("occurrences").isNull())
    )


def fail_on_malformed(parsed: DataFrame) -> DataFrame:
    """Stop the job at the first passing line without a usable count."""
    guard = F.when(
        F.col("malformed"),
        F.raise_error(
            F.concat(
                F.lit("malformed corpus line: record_id="),
                F.col("record_id").cast("string"),
                F.lit(" has no integer count in field 2"),
            )
        ),
    )
    return parsed.where(F.col("passes") & guard.isNull())


def records_of(parsed: DataFrame, on_malformed: str = "drop", keys: tuple[str, ...] = ()) -> DataFrame:
    """Records ``[keys...], record_id, ngram, occurrences`` of passing lines.

    ``on_malformed='drop'`` leaves malformed lines out; ``'fail'`` raises an
    error naming the record of the first one met.
    """
    if on_malformed == "fail":
        kept = fail_on_malformed(parsed)
    elif on_malformed == "drop":
        kept = parsed.where(F.col("passes") & ~F.col("malformed"))
    else:
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    return kept.select(*keys, "record_id", "ngram", "occurrences")


def counts_with_quarantine(parsed: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Counts and quarantine of parsed lines in one aggregation.

    Passing lines with a count are summed per n-gram into ``r0, r1`` (the
    half is the parity of ``record_id``); each malformed passing line
    forms its own group, keeping ``record_id, source_file, line`` and how
    many identical lines there were (``copies``).  ``quarantined`` tells the
    two kinds apart.  The corpus is read once for both tables.
    """
    bad = F.col("malformed")
    half = F.pmod(F.col("record_id"), F.lit(2))
    occurrences = F.col("occurrences")
    return (
        parsed.where(F.col("passes"))
        .groupBy(
            *keys,
            bad.alias("quarantined"),
            F.when(~bad, F.col("ngram")).alias("ngram"),
            F.when(bad, F.col("record_id")).alias("record_id"),
            F.when(bad, F.col("source_file")).alias("source_file"),
            F.when(bad, F.col("line")).alias("line"),
        )
        .agg(
            F.coalesce(F.sum(F.when(half == 0, occurrences)), F.lit(0)).cast("long").alias("r0"),
            F.coalesce(F.sum(F.when(half == 1, occurrences)), F.lit(0)).cast("long").alias("r1"),
            F.count(F.lit(1)).alias("copies"),
        )
    )


def missing_or_bad(line: Column) -> Column:
    """Why a line has no usable count: 'missing_count' or 'bad_count'.

    The count is missing when the line has fewer than three fields once
    trailing empty fields are dropped; otherwise it is bad.
    """
    kept = F.split(F.rtrim(line, F.lit("\t")), "\t")
    return F.when(F.size(kept) < 3, F.lit("missing_count")).otherwise(F.lit("bad_count"))


def convert_lines(lines: DataFrame) -> DataFrame:
    """Typed records of raw lines, one per line, no filter.

    Fields 1 to 4 are read as integers (sign and ASCII digits only, in
    range), else null; missing fields are null; later fields are ignored.
    """
    pieces = raw_fields(F.col("line"), 6)
    return lines.select(
        "record_id",
        first_field(F.col("line")).alias("ngram"),
        strict_int(field(pieces, 1)).alias("year"),
        strict_long(field(pieces, 2)).alias("occurrences"),
        strict_long(field(pieces, 3)).alias("pages"),
        strict_long(field(pieces, 4)).alias("volumes"),
        "source_file",
    )


def read_typed_records(
    spark: SparkSession, tables_dir: str, folder: str | None = "conv/heb/3gram/", script: str | None = "heb"
) -> DataFrame:
    """Typed records with ``passes`` and ``malformed`` (null occurrences)."""
    records = read_table(spark, tables_dir, "ngram_records")
    if folder is not None:
        records = records.where(F.col("source_file").startswith(folder))
    return records.withColumn("passes", passes_script(F.col("ngram"), script)).withColumn(
        "malformed", F.col("passes") & F.col("occurrences").isNull()
    )

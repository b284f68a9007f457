"""The estimation job, end to end, and the tables it is made of.

A run reads corpus records, writes its tables to its own folder on shared
storage and returns the model:

* ``split``: sums per n-gram and the passing lines without a usable count
  (``quarantined``), from one aggregation over one scan of the corpus;
* ``counts``: the counts ``ngram, r0, r1``, from which later stages start;
* ``classes``: the class statistics (Parquet, tiny);
* ``result``: ``ngram TAB probability TAB`` lines, globally ordered by
  first word, second word and falling probability.

The plan from records to sorted text has two wide shuffles: partial sums
by n-gram for the counts, and the range partitioning of the final sort.
The class statistics are one more aggregation over the counts, but of
partial rows per class only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.operators.context import context_order, with_context
from twofold.operators.estimator import (
    INTENDED,
    assign_half,
    class_lookup,
    class_statistics,
    class_table_size,
    direction_sums,
    half_counts,
    with_probability,
)
from twofold.session import new_run_dir, write_table
from twofold.sources.corpus import (
    corpus_of,
    counts_with_quarantine,
    parse_lines,
    read_raw_lines,
    records_of,
)
from twofold.sources.text_io import tsv_line, write_lines


@dataclass
class Statistics:
    """Counts and class statistics of one or more corpora, written once."""

    counts: DataFrame
    classes: DataFrame
    class_rows: int
    n_total: int
    keys: tuple[str, ...]
    run_dir: str

    def lookup(self, **lookup_options) -> DataFrame:
        n_total = None if self.keys else self.n_total
        return class_lookup(self.counts, self.classes, self.keys, self.class_rows, n_total, **lookup_options)

    def model(self, mode: str = INTENDED, **lookup_options) -> DataFrame:
        """Every n-gram with ``nr, tr, n_total, probability``."""
        return with_probability(direction_sums(self.lookup(**lookup_options), mode))


def count_and_classify(spark: SparkSession, records: DataFrame, keys: Sequence[str] = (), run_dir: str | None = None) -> Statistics:
    """Write the counts and class tables of records with ``half``."""
    run_dir = run_dir or new_run_dir(spark, "statistics")
    counts = write_table(spark, half_counts(records, keys), f"{run_dir}/counts")
    return statistics_of_counts(spark, counts, keys, run_dir)


def statistics_of_counts(spark: SparkSession, counts: DataFrame, keys: Sequence[str] = (), run_dir: str | None = None) -> Statistics:
    """Write the class table of a counts table and measure it."""
    run_dir = run_dir or new_run_dir(spark, "statistics")
    classes = write_table(spark, class_statistics(counts, keys), f"{run_dir}/classes")
    rows, n_total = class_table_size(classes)
    return Statistics(counts, classes, rows, n_total, tuple(keys), run_dir)


def result_lines(model: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The sorted result: ``[keys], line`` with ``ngram TAB probability TAB``."""
    ordered = with_context(model).orderBy(*context_order(keys))
    return ordered.select(*keys, tsv_line(ordered, ["ngram", "probability"], trailing_tab=True).alias("line"))


def write_result(model: DataFrame, path: str, keys: Sequence[str] = ()) -> str:
    """Write the sorted result text; with keys, one folder per key value."""
    return write_lines(result_lines(model, keys), path, keys)


def estimate_records(
    spark: SparkSession,
    records: DataFrame,
    keys: Sequence[str] = (),
    mode: str = INTENDED,
    run_dir: str | None = None,
    write_sorted_result: bool = True,
) -> DataFrame:
    """The estimator on records ``[keys], record_id, ngram, occurrences``.

    Returns ``[keys], ngram, probability``.
    """
    run_dir = run_dir or new_run_dir(spark, "estimate")
    stats = count_and_classify(spark, assign_half(records), keys, run_dir)
    model = stats.model(mode).select(*keys, "ngram", "probability")
    if write_sorted_result:
        write_result(model, f"{run_dir}/result", keys)
    return model


def estimate_lines(
    spark: SparkSession,
    lines: DataFrame,
    script: str | None = "heb",
    mode: str = INTENDED,
    on_malformed: str = "drop",
    run_dir: str | None = None,
    per_corpus: bool = False,
    write_sorted_result: bool = True,
) -> DataFrame:
    """The whole job on raw lines ``record_id, line`` and, if known, ``source_file``.

    Lines whose n-gram fails the script filter are never parsed.  Passing
    lines without an integer count are quarantined (``on_malformed='drop'``)
    or stop the job (``'fail'``), in which case no counts or result folder is
    completed.  With ``per_corpus`` every corpus folder is estimated on its
    own, with the script named by its path.

    The counts and the quarantine come out of one aggregation over one scan
    of the corpus, written to ``split``; the table ``counts`` takes its rows
    from there.
    """
    run_dir = run_dir or new_run_dir(spark, "estimate")
    if "source_file" not in lines.columns:
        lines = lines.withColumn("source_file", F.lit(None).cast("string"))
    parsed = parse_lines(lines, script, by_folder=per_corpus)
    keys: tuple[str, ...] = ()
    if per_corpus:
        parsed = parsed.withColumn("corpus", corpus_of(F.col("source_file")))
        keys = ("corpus",)
    if on_malformed == "fail":
        stats = count_and_classify(spark, assign_half(records_of(parsed, on_malformed, keys)), keys, run_dir)
    elif on_malformed == "drop":
        split = write_table(spark, counts_with_quarantine(parsed, keys), f"{run_dir}/split")
        counts = split.where(~F.col("quarantined")).select(*keys, "ngram", "r0", "r1")
        counts = write_table(spark, counts, f"{run_dir}/counts")
        stats = statistics_of_counts(spark, counts, keys, run_dir)
    else:
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    model = stats.model(mode).select(*keys, "ngram", "probability")
    if write_sorted_result:
        write_result(model, f"{run_dir}/result", keys)
    return model


def quarantine_of_run(spark: SparkSession, run_dir: str) -> DataFrame:
    """The quarantined lines of a run: ``record_id, source_file, line``."""
    split = spark.read.parquet(f"{run_dir}/split").where("quarantined")
    return split.select(
        "record_id", "source_file", "line", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")
    ).drop("_copy")


def corpus_records(spark: SparkSession, tables_dir: str, folder: str = "heb/3gram/", script: str | None = "heb") -> DataFrame:
    """Records of one corpus folder with their half, malformed lines left out."""
    parsed = parse_lines(read_raw_lines(spark, tables_dir, folder), script)
    return assign_half(records_of(parsed, "drop"))


def corpus_statistics(spark: SparkSession, tables_dir: str, folder: str = "heb/3gram/", script: str | None = "heb") -> Statistics:
    return count_and_classify(spark, corpus_records(spark, tables_dir, folder, script), (), new_run_dir(spark, "statistics"))


def records_of_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every corpus folder, keyed by ``corpus``, with their half.

    Each line is filtered by its folder's script; malformed lines are left
    out.
    """
    parsed = parse_lines(read_raw_lines(spark, tables_dir), by_folder=True)
    parsed = parsed.withColumn("corpus", corpus_of(F.col("source_file")))
    return assign_half(records_of(parsed, "drop", ("corpus",)))

"""Headerless tab-separated text: the interchange format of saved runs.

Tables are written one folder per table with ``DataFrame.write.text``: no
header, no quoting, no escaping, and numbers in plain decimal.  Doubles are
printed in their shortest round-trip form, laid out as ``6.5E-4`` or
``0.0123``.  A sorted result line ends in a tab.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from twofold.functions.text import double_text


def text_of(column: Column, is_double: bool) -> Column:
    return double_text(column) if is_double else column.cast("string")


def tsv_line(df: DataFrame, columns: Sequence[str], trailing_tab: bool = False) -> Column:
    """One text line per row: the columns joined by tabs."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    parts = [text_of(F.col(c), isinstance(types[c], (DoubleType, FloatType))) for c in columns]
    if trailing_tab:
        parts.append(F.lit(""))
    return F.concat_ws("\t", *parts)


def write_lines(lines: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write a one-column (``line``) frame as text files in one folder."""
    writer = lines.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
    return path


def write_tsv(df: DataFrame, columns: Sequence[str], path: str, partition_by: Sequence[str] = (), trailing_tab: bool = False) -> str:
    """Write the columns of ``df`` as headerless tab-separated lines, in no order.

    With ``partition_by``, the rows of each folder are brought together first
    and large folders split again, so the number of files follows the data.
    """
    lines = df.select(*partition_by, tsv_line(df, columns, trailing_tab).alias("line"))
    if partition_by:
        lines = lines.hint("rebalance", *partition_by)
    return write_lines(lines, path, partition_by)

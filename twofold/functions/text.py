"""Column functions for the text formats of corpus lines and saved tables.

Every function returns a Spark ``Column`` built from built-in expressions,
so it runs inside whole-stage code generation.  The only exception is
:func:`double_text`, an Arrow-batched pandas UDF used when writing result
text, because the JVM's own double printing is not always the shortest form
on Java 17.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TAB = "\t"

# An integer field: optional sign and ASCII digits, nothing else.  Range is
# checked by try_cast, which gives null on overflow.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# A floating-point field as saved models print it: decimal or E-notation,
# or NaN / Infinity, optionally surrounded by control characters or spaces.
DOUBLE_PATTERN = (
    r"\A[\x00-\x20]*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)[\x00-\x20]*\z"
)


def first_field(line: Column) -> Column:
    """Text before the first tab, or the whole line."""
    return F.substring_index(line, TAB, 1)


def raw_fields(line: Column, limit: int = -1) -> Column:
    """Tab-separated pieces, trailing empty pieces kept."""
    return F.split(line, TAB, limit)


def saved_fields(line: Column) -> Column:
    """Tab-separated pieces after dropping trailing empty ones.

    This is how the saved tables were read back by the jobs that wrote
    them.  An empty or all-tab line gives one empty piece.
    """
    return F.split(F.rtrim(line, F.lit(TAB)), TAB)


def field(pieces: Column, index: int) -> Column:
    """Piece ``index`` (0-based), null when the line has fewer pieces."""
    return F.get(pieces, index)


def strict_long(text: Column) -> Column:
    """Parse an integer field strictly: sign and digits only, 64-bit."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """Parse an integer field strictly into 32 bits."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def lenient_double(text: Column) -> Column:
    """Parse a decimal or E-notation double; NaN and Infinity allowed."""
    return F.when(text.rlike(DOUBLE_PATTERN), F.trim(text).try_cast("double"))


def context_words(ngram: Column) -> tuple[Column, Column]:
    """First and second word of an n-gram, split at every single space.

    Trailing empty pieces are dropped, so ``'a b '`` has two words, a
    leading space gives an empty first word, and two spaces give an empty
    piece.  A text made only of spaces has no pieces at all, and an empty
    text has one empty piece.  Other white space does not split.
    """
    trimmed = F.rtrim(ngram, F.lit(" "))
    pieces = F.split(trimmed, " ")
    only_spaces = (trimmed == F.lit("")) & (ngram != F.lit(""))
    w1 = F.when(~only_spaces, F.get(pieces, 0))
    w2 = F.when(~only_spaces, F.get(pieces, 1))
    return w1, w2


def _java_double(value: float | None) -> str:
    """One double as ``Double.toString`` prints it, with shortest digits.

    Plain decimal with at least one fraction digit for 1e-3 <= |x| < 1e7,
    otherwise one leading digit, a point, the other digits (at least one)
    and ``E`` with the exponent.  A missing value prints as ``NaN``.
    """
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return "NaN"
    if math.isinf(value):
        return "Infinity" if value > 0 else "-Infinity"
    if value == 0.0:
        return "-0.0" if math.copysign(1.0, value) < 0 else "0.0"
    sign = "-" if value < 0 else ""
    digits_tuple = Decimal(repr(abs(value))).as_tuple()
    digits = "".join(str(d) for d in digits_tuple.digits).lstrip("0") or "0"
    # Position of the decimal point relative to the first digit.
    exponent = len(digits_tuple.digits) + digits_tuple.exponent - 1
    digits = digits.rstrip("0") or "0"
    magnitude = abs(value)
    if 1e-3 <= magnitude < 1e7:
        if exponent >= 0:
            whole = digits[: exponent + 1].ljust(exponent + 1, "0")
            frac = digits[exponent + 1 :] or "0"
        else:
            whole = "0"
            frac = "0" * (-exponent - 1) + digits
        return f"{sign}{whole}.{frac}"
    frac = digits[1:] or "0"
    return f"{sign}{digits[0]}.{frac}E{exponent}"


@F.pandas_udf(StringType())
def double_text(values: pd.Series) -> pd.Series:
    """Shortest round-trip text of doubles, laid out as Java prints them.

    Each distinct value of a batch is formatted once: a model's
    probabilities depend only on a pair of half counts, so a batch holds
    few distinct values.
    """
    present = values.dropna()
    texts = {v: _java_double(v) for v in present.unique().tolist()}
    out = present.map(texts)
    zeros = present == 0.0
    if zeros.any():
        # 0.0 and -0.0 are one dictionary key but print differently.
        out[zeros] = np.where(np.signbit(present[zeros].to_numpy()), "-0.0", "0.0")
    return out.reindex(values.index).where(values.notna(), "NaN").astype(object)


def java_double_text(value: float | None) -> str:
    """Plain-Python form of :func:`double_text`, for tests and small values."""
    return _java_double(value)

"""Script filters: which n-grams enter an estimate.

An n-gram passes when the whole text is either a letter of the script
followed by anything but a line break, or ASCII digits (possibly none),
exactly one ASCII white-space character and then such a letter.  Only the
start is checked: later words may be in any script, and the word count is
not checked.

Spark evaluates ``rlike`` with ``java.util.regex``, whose ``\\d`` is
``[0-9]``, whose ``\\s`` is the six ASCII white-space characters and whose
``.`` excludes the line terminators ``\\n \\r U+0085 U+2028 U+2029``.  The
pattern is anchored with ``\\A`` and ``\\z`` because ``rlike`` searches,
and ``$`` would let a trailing line break through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letter classes, as ranges inside a regex character class.
# Hebrew: the 27 letters alef (U+05D0) to tav (U+05EA), final forms included.
HEBREW_LETTERS = "\u05d0-\u05ea"
# Latin: unaccented ASCII letters only; case matters elsewhere, not here.
LATIN_LETTERS = "A-Za-z"

SCRIPTS = {"heb": HEBREW_LETTERS, "hebrew": HEBREW_LETTERS, "lat": LATIN_LETTERS, "latin": LATIN_LETTERS}


def letter_class(script: str) -> str:
    """The character-class body for a script name, or a raw class body."""
    return SCRIPTS.get(script, script)


def start_pattern(script: str) -> str:
    """Java regex matching a whole n-gram that starts like the script."""
    letters = letter_class(script)
    return r"\A(?:\d*\s)?[" + letters + r"].*\z"


def passes_script(ngram: Column, script: str | None) -> Column:
    """Boolean column: does the n-gram pass the script filter?

    ``script=None`` means no filter; every n-gram passes.
    """
    if script is None:
        return F.lit(True)
    return ngram.rlike(start_pattern(script))


def passes_folder_script(ngram: Column, script_col: Column) -> Column:
    """Filter by a per-row script name ('heb' or 'lat'); other scripts fail."""
    return (
        F.when(script_col == F.lit("heb"), ngram.rlike(start_pattern("heb")))
        .when(script_col == F.lit("lat"), ngram.rlike(start_pattern("lat")))
        .otherwise(F.lit(False))
    )


# The same filters for DuckDB (RE2 syntax, full match), used by the SQL
# statements that check the Spark jobs.  RE2's '.' only excludes '\n', so the
# line terminators are spelled out.
def duckdb_start_pattern(script: str) -> str:
    letters = letter_class(script)
    letters = letters.replace("\u05d0", "\\x{05D0}").replace("\u05ea", "\\x{05EA}")
    return (
        r"(?:[0-9]*[ \t\n\x0B\f\r])?[" + letters + r"][^\n\r\x{85}\x{2028}\x{2029}]*"
    )

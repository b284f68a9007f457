"""Pieces of DuckDB SQL that state what the jobs compute.

The jobs run on Spark; these statements compute the same tables in DuckDB
over the same Parquet tables (registered as views under their names), so
the tests can compare the two engines.  Each job module assembles its
statements from these pieces as module-level constants.

DuckDB uses RE2, whose ``.`` only excludes ``\\n``; the patterns spell out
the line terminators Java's ``.`` excludes.  Integer fields use the same
rule as the jobs: optional sign and ASCII digits, within 64 bits.
"""

from __future__ import annotations

from twofold.functions.scripts import duckdb_start_pattern

INTEGER_RE = "[+-]?[0-9]+"


def script_test(column: str, script: str | None) -> str:
    if script is None:
        return "TRUE"
    return f"coalesce(regexp_full_match({column}, '{duckdb_start_pattern(script)}'), FALSE)"


def strict_bigint(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{INTEGER_RE}') THEN try_cast({text} AS BIGINT) END"


def raw_records(folder: str | None, script: str | None) -> str:
    """CTEs ``checked`` (every line, parsed) and ``recs`` (valid records with half)."""
    where = f"WHERE starts_with(source_file, '{folder}')" if folder else ""
    return f"""
lines AS (SELECT record_id, line, source_file FROM ngram_lines {where}),
parsed AS (SELECT record_id, line, source_file, split_part(line, chr(9), 1) AS ngram,
                  string_split(line, chr(9))[3] AS f2 FROM lines),
checked AS (SELECT *, {script_test('ngram', script)} AS passes, {strict_bigint('f2')} AS occ FROM parsed),
recs AS (SELECT record_id, ngram, occ AS occurrences, CASE WHEN record_id % 2 = 0 THEN 0 ELSE 1 END AS half
         FROM checked WHERE passes AND occ IS NOT NULL)"""


def typed_records(folder: str = "conv/heb/3gram/", deduplicate: bool = False) -> str:
    """CTE ``recs`` from converted records: passing rows with a count."""
    source = "(SELECT DISTINCT * FROM ngram_records)" if deduplicate else "ngram_records"
    return f"""
recs AS (SELECT record_id, ngram, occurrences, CASE WHEN record_id % 2 = 0 THEN 0 ELSE 1 END AS half
         FROM {source}
         WHERE starts_with(source_file, '{folder}') AND {script_test('ngram', 'heb')} AND occurrences IS NOT NULL)"""


# From ``recs``: counts ``c``, classes ``h0``/``h1``, total ``tot``, lookups ``look``.
STATISTICS = """
c AS (SELECT ngram, coalesce(sum(occurrences) FILTER (WHERE half = 0), 0)::BIGINT AS r0,
             coalesce(sum(occurrences) FILTER (WHERE half = 1), 0)::BIGINT AS r1 FROM recs GROUP BY ngram),
h0 AS (SELECT r0 AS r, count(*)::BIGINT AS n, sum(r1)::BIGINT AS t FROM c GROUP BY r0),
h1 AS (SELECT r1 AS r, count(*)::BIGINT AS n, sum(r0)::BIGINT AS t FROM c GROUP BY r1),
tot AS (SELECT coalesce(sum(r0 + r1), 0)::BIGINT AS n FROM c),
look AS (SELECT c.ngram, c.r0, c.r1, h0.n AS n0, h1.n AS n1, coalesce(x.n, 0)::BIGINT AS n1_at_r0,
                h0.t AS t01, h1.t AS t10, tot.n AS n_total
         FROM c JOIN h0 ON h0.r = c.r0 JOIN h1 ON h1.r = c.r1 LEFT JOIN h1 x ON x.r = c.r0 CROSS JOIN tot),
model AS (SELECT ngram, CASE WHEN n_total <> 0 THEN (t01 + t10)::DOUBLE / n_total / (n0 + n1) END AS probability,
                 CASE WHEN n_total <> 0 THEN (t01 + t10)::DOUBLE / n_total / (n0 + n1_at_r0) END AS probability_as_shipped
          FROM look)"""

# From ``model``: context words as the jobs split them.
CONTEXT = """
ctx AS (SELECT ngram, probability,
               CASE WHEN rtrim(ngram, ' ') = '' AND ngram <> '' THEN NULL
                    ELSE string_split(rtrim(ngram, ' '), ' ')[1] END AS w1,
               CASE WHEN rtrim(ngram, ' ') = '' AND ngram <> '' THEN NULL
                    ELSE string_split(rtrim(ngram, ' '), ' ')[2] END AS w2
        FROM model),
ranked AS (SELECT *, CASE WHEN probability IS NULL THEN 1
                          ELSE rank() OVER (PARTITION BY w1, w2 ORDER BY probability DESC NULLS LAST) END::BIGINT AS rank
           FROM ctx)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts)


def estimate_sql(folder: str | None, script: str | None, column: str = "probability") -> str:
    """Model ``ngram, probability`` of one raw corpus folder."""
    return with_ctes(raw_records(folder, script), STATISTICS) + f"\nSELECT ngram, {column} AS probability FROM model"


# Saved runs: committed lines with their fields after dropping trailing empty ones.
SAVED_FIELDS = """
committed AS (SELECT run_id, folder, part_file, line,
                     string_split(rtrim(line, chr(9)), chr(9)) AS f
              FROM saved_lines WHERE NOT regexp_matches(part_file, '(^|/)[_.]'))"""

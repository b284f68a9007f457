"""Periodic stretches of text: words that repeat at a fixed distance, three times or more.

The words of a text go into a suffix automaton, whose suffix links form a tree.
Appending a word visits the path from its prefix to the root, as a link-cut
tree does: the path breaks into segments whose strings last ended at the same
earlier word, and then all of it ends here.  Where a segment's strings are
longer than the distance between the two ends, the text there repeats itself at
that distance.  The longest string of the segment gives the whole run.

Most texts hold no run at all.  A run holds at least sixteen words that recur
within it, so only stretches made of such recurring words enter the automaton.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.textscan import byte_codes, chunks, mix64, runs, shingles, words

#: Fewest words of a run, and how often its period must fit into it.
SHORTEST_RUN = 24
LEAST_PERIODS = 3
#: Words of a run that certainly recur one period later.
RECURRING = SHORTEST_RUN - SHORTEST_RUN // LEAST_PERIODS
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def suffix_automaton(text: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest string of each state, and the state of each prefix."""
    step, link, longest, prefixes = [{}], [-1], [0], []
    last = 0
    for word in text:
        state = len(step)
        step.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in step[at]:
            step[at][word] = state
            at = link[at]
        if at >= 0:
            known = step[at][word]
            if longest[known] > longest[at] + 1:
                short = len(step)
                step.append(step[known].copy())
                longest.append(longest[at] + 1)
                link.append(link[known])
                link[known] = link[state] = short
                while at >= 0 and step[at].get(word) == known:
                    step[at][word] = short
                    at = link[at]
            else:
                link[state] = known
        prefixes.append(state)
        last = state
    return link, longest, prefixes


def periodic_runs(text: list, shortest: int = SHORTEST_RUN, least: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """Maximal runs ``(start, length, period)`` of a list of words.

    Paths of the suffix-link tree are splay trees ordered by depth.  ``up`` is
    a node's parent in its splay tree; for the root of one, it is the tree node
    above the path.  All nodes of a path last ended at the same word, which only
    the root of its splay tree records in ``ended``.
    """
    up, longest, prefixes = suffix_automaton(text)
    size, n = len(up), len(text)
    left, right, ended = [-1] * size, [-1] * size, [-1] * size
    found = []
    for i, node in enumerate(prefixes):
        below = -1
        while node >= 0:
            # splay: bring the node to the root of its path
            parent = up[node]
            while parent >= 0 and (left[parent] == node or right[parent] == node):
                above = up[parent]
                inner = above >= 0 and (left[above] == parent or right[above] == parent)
                if inner and (left[above] == parent) == (left[parent] == node):
                    turns = ((parent, above), (node, parent))
                elif inner:
                    turns = ((node, parent), (node, above))
                else:
                    turns = ((node, parent),)
                for child, old in turns:
                    top = up[old]
                    if left[old] == child:
                        moved = right[child]
                        left[old], right[child] = moved, old
                    else:
                        moved = left[child]
                        right[old], left[child] = moved, old
                    if moved >= 0:
                        up[moved] = old
                    up[old], up[child] = child, top
                    if top >= 0:
                        if left[top] == old:
                            left[top] = child
                        elif right[top] == old:
                            right[top] = child
                        else:
                            ended[child] = ended[old]
                    else:
                        ended[child] = ended[old]
                parent = up[node]
            before = ended[node]
            if right[node] >= 0:
                ended[right[node]] = before
            right[node] = below
            if before >= 0:
                period = i - before
                length = longest[node] + period
                if length >= shortest and length >= least * period and (i + 1 == n or text[i + 1] != text[i + 1 - period]):
                    found.append((i + 1 - length, length, period))
            below, node = node, parent
        ended[below] = i
    return sorted(found, key=lambda r: (r[0], r[2]))


def recurring_stretches(row: np.ndarray, value: np.ndarray) -> list[tuple[int, int]]:
    """Stretches ``[begin, end)`` of words, none across texts, that may hold runs.

    They consist of the sixteen-word windows that recur in their text at most a
    third of its length later, which holds for every window pair of a run.
    """
    first, gram = shingles(row, value, RECURRING)
    if not len(first):
        return []
    gram = mix64(gram + row[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(gram, kind="stable")
    place = first[order]
    size = np.bincount(row)[row[place[1:]]]
    again = np.flatnonzero((gram[order[1:]] == gram[order[:-1]]) & (np.diff(place) * LEAST_PERIODS <= size))
    if not len(again):
        return []
    covered = np.zeros(len(value) + 1, np.int64)
    for at in (place[again], place[again + 1]):
        np.add.at(covered, at, 1)
        np.add.at(covered, at + RECURRING, -1)
    inside = np.cumsum(covered) > 0
    starts = inside[:-1] & ~np.concatenate([[False], inside[:-2] & (row[1:] == row[:-1])])
    ends = inside[:-1] & ~np.concatenate([inside[1:-1] & (row[1:] == row[:-1]), [False]])
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return [(a, b) for a, b in zip(begin.tolist(), end.tolist()) if b - a >= SHORTEST_RUN]


def _collapse(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> tuple[list, list]:
    """Runs of each text of a chunk, and the text without the words that repeat."""
    row, value, begin, end = words(data, starts, codes)
    texts = len(starts) - 1
    first = np.searchsorted(row, np.arange(texts + 1))
    found = [[] for _ in range(texts)]
    drop = np.zeros(len(value) + 1, np.int64)
    for a, b in recurring_stretches(row, value):
        text = int(row[a])
        for start, length, period in periodic_runs(value[a:b].tolist()):
            found[text].append((a + start - int(first[text]), length, period))
            drop[a + start + period] += 1
            drop[a + start + length] -= 1
    kept = np.cumsum(drop[:-1]) == 0
    # the words that stay, each with one more byte, which becomes a space
    size = end[kept] - begin[kept] + 1
    total = np.append(0, np.cumsum(size))
    joined = np.append(data, np.uint8(32))[runs(begin[kept], size)]
    joined[total[1:] - 1] = 32
    raw, at = joined.tobytes(), total[np.searchsorted(row[kept], np.arange(texts + 1))].tolist()
    return found, [raw[a : max(a, b - 1)].decode() for a, b in zip(at, at[1:])]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to documents with a ``text``.

    A run is a stretch of at least 24 consecutive words in which words one
    period apart are equal, which is at least three periods long, and which no
    neighbouring word extends; its period is the smallest there is.  ``runs``
    lists ``start, length, period`` in words, by start and period.
    ``collapsed`` joins the remaining words by single spaces when all words
    after the first period of a run are dropped.

    Words are runs of anything but ASCII white space.  A null or empty text has
    no runs and collapses to the empty text.  Each row stands for itself, so
    repeated rows give equal results.  Other columns pass through; ones already
    named ``runs`` or ``collapsed`` are replaced.  Memory follows the longest
    recurring stretch of a single text.
    """
    documents = documents.drop("runs", "collapsed")
    schema = documents.select("*", F.lit(None).cast(RUNS).alias("runs"), F.lit(None).cast("string").alias("collapsed")).schema
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def collapse(batches):
        codes = byte_codes()
        for batch in batches:
            for first, end, data, starts in chunks(batch.column(batch.schema.get_field_index("text"))):
                found, collapsed = _collapse(data, starts, codes)
                found = [[dict(zip(("start", "length", "period"), run)) for run in sorted(text, key=lambda r: (r[0], r[2]))] for text in found]
                kept = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, kind), pa.array(collapsed, pa.string())], names=[*kept.schema.names, "runs", "collapsed"])

    return documents.mapInArrow(collapse, schema)


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document, its number of runs, the strongest one, and digests of all runs and of the collapsed text.

    The strongest run holds its period most often; of equal ones, the first
    counts, then the one of smaller period.  Without runs its columns are null.
    """
    collapsed = collapse_runs(documents.select("doc_id", "text"))
    stronger = lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    nothing = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    line = lambda run: F.concat(run["start"].cast("string"), F.lit(","), run["length"].cast("string"), F.lit(","), run["period"].cast("string"), F.lit("\n"))
    best = collapsed.withColumn("best", F.aggregate("runs", nothing, stronger))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*", F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

"""Runs of words that repeat with a fixed period, and texts without the repeats.

A run is a stretch of words in which words ``period`` apart are equal and which no
neighbouring word extends.  Its first word and the one a period later start two equal
stretches that cannot be extended on either side: a maximal pair.  All such pairs lie in
the tree of LCP intervals of the text's suffix array.  Each interval lists where its
stretch of words occurs, in order, with the class of the word to the left of each
place.  Two places are a maximal pair if they come from different parts of the interval
and differ in that class, and a run if they are also close enough together.  Nothing is
extended word by word, and of the pairs in an interval only neighbours can start a run:
a place in between would mean a shorter period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose suffixes are sorted together; one longer text is sorted on its own.
GROUP = 100_000
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def suffix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... codes, until no two are equal.

    Suffixes with equal beginnings have equal ranks.
    """
    size = len(codes)
    order = np.argsort(codes, kind="stable")
    ordered = codes[order]
    rank = np.empty(size + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(np.r_[True, ordered[1:] != ordered[:-1]], np.arange(size), 0))
    rank[size] = -1
    levels, reach = [rank], 1
    tied = order[_in_groups(rank[order])]
    while len(tied):
        rank = rank.copy()
        first = levels[-1][tied]
        then = levels[-1][np.minimum(tied + reach, size)]
        turn = np.lexsort((then, first))
        tied, first, then = tied[turn], first[turn], then[turn]
        place = np.arange(len(tied))
        group = np.r_[True, first[1:] != first[:-1]]
        part = group | np.r_[True, then[1:] != then[:-1]]
        rank[tied] = first + np.maximum.accumulate(np.where(part, place, 0)) \
            - np.maximum.accumulate(np.where(group, place, 0))
        levels.append(rank)
        reach *= 2
        tied = tied[_in_groups(rank[tied])]
    return levels


def _in_groups(ranks: np.ndarray) -> np.ndarray:
    """Which of the sorted ranks have an equal neighbour."""
    same = ranks[1:] == ranks[:-1]
    return np.r_[False, same] | np.r_[same, False]


def find_runs(codes: np.ndarray, min_length: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, unordered.

    A run has its smallest period, at least ``min_length`` codes and
    ``min_repeats`` (two or more) whole periods.
    """
    size = len(codes)
    # The equal stretches of a run's pair are at least this long, whatever the period.
    shortest = min(max(min_length - p, (min_repeats - 1) * p) for p in range(1, min_length + 1))
    if size <= shortest:
        return []
    levels = suffix_ranks(codes)
    level = max(shortest.bit_length() - 1, 0)
    if level >= len(levels):
        return []
    suffixes = np.empty(size, np.int64)
    suffixes[levels[-1][:size]] = np.arange(size)
    near = np.flatnonzero(levels[level][suffixes[1:]] == levels[level][suffixes[:-1]])
    common = np.zeros(len(near), np.int64)
    a, b = suffixes[near], suffixes[near + 1]
    for step in range(len(levels) - 1, -1, -1):
        ranks = levels[step]
        equal = ranks[np.minimum(a + common, size)] == ranks[np.minimum(b + common, size)]
        common[equal & (b + common < size) & (a + common < size)] += 1 << step
    deep = common >= shortest
    near, common = near[deep].tolist(), common[deep].tolist()
    left = np.r_[-1, codes[:-1]].tolist()
    found: list[tuple[int, int, int]] = []

    def merge(parent: list[int], child: list[int], shared: int) -> list[int]:
        """The places of two parts of an interval whose words agree for ``shared`` words."""
        if len(parent) < len(child):
            parent, child = child, parent
        new = set(child)
        for place in child:
            insort(parent, place)
        for place in child:
            at = bisect_left(parent, place)
            for i, j in ((at - 1, at), (at, at + 1)):
                if i < 0 or j == len(parent):
                    continue
                start, other = parent[i], parent[j]
                if (start in new and other in new) or left[start] == left[other]:
                    continue
                period = other - start
                if shared >= (min_repeats - 1) * period and shared + period >= min_length:
                    found.append((start, shared + period, period))
        return parent

    suffixes = suffixes.tolist()
    parts: list[tuple[int, list[int]]] = []  # places, and the words shared with the part before; these rise
    end = -1

    def close(shared: int) -> None:
        while len(parts) > 1 and parts[-1][0] >= shared:
            value, child = parts.pop()
            parts[-1] = (parts[-1][0], merge(parts[-1][1], child, value))

    for at, shared in zip(near, common):
        if at != end:
            close(0)
            parts = [(0, [suffixes[at]])]
        close(shared)
        end = at + 1
        parts.append((shared, [suffixes[end]]))
    close(0)
    return found


def repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 6,
            min_repeats: int = 4) -> DataFrame:
    """Runs of every whole text, and the text without their repeats: ``(doc_id, runs, collapsed)``.

    Words are what ASCII white space separates.  ``runs`` is in order of start, then
    period; ``start`` counts words from 0.  ``collapsed`` joins by one blank the words
    that no run holds after its first period.  Null, empty and blank texts have no
    runs and collapse to an empty text; repeated rows stay; other columns are ignored.
    """
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = chosen.schema["id"].dataType.simpleString()
    run_type = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, words, held = 0, [], 0
            for row, text in enumerate(batch.column(1)):
                words.append((text.as_py() or "").encode().split())
                held += len(words[-1])
                if held >= GROUP or row == batch.num_rows - 1:
                    runs, texts = _collapse(words, min_length, min_repeats)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, len(words)), pa.array(runs, run_type), pa.array(texts, pa.string())],
                        names=[id_col, "runs", "collapsed"])
                    first, words, held = row + 1, [], 0

    return chosen.mapInArrow(work, f"`{id_col}` {id_type}, runs {RUNS}, collapsed string")


def _collapse(texts: list[list[bytes]], min_length: int, min_repeats: int) -> tuple[list[list[dict]], list[str]]:
    """Runs and collapsed form of each text, given as words."""
    number = defaultdict(count().__next__)
    words = [w for text in texts for w in text]
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    bounds = np.cumsum([0, *map(len, texts)])
    # With codes of its own, no text shares anything with its neighbours.
    codes += np.repeat(np.arange(len(texts)), np.diff(bounds)) * len(number)
    runs: list[list[dict]] = [[] for _ in texts]
    kept = np.ones(len(words), bool)
    for start, length, period in sorted(find_runs(codes, min_length, min_repeats), key=lambda r: (r[0], r[2])):
        text = int(np.searchsorted(bounds, start, "right")) - 1
        runs[text].append({"start": start - int(bounds[text]), "length": length, "period": period})
        kept[start + period:start + length] = False
    return runs, [
        b" ".join(text if not found else [w for w, k in zip(text, kept[a:b]) if k]).decode()
        for text, found, a, b in zip(texts, runs, bounds, bounds[1:])]


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of runs, the run that repeats most, and digests of all runs and of the collapsed text.

    The greatest exact ratio of length to period counts; of equal ones the first
    start, then the smallest period.  Texts without a run have nulls there.
    ``runs_sha256`` is over a line ``start,length,period`` for each run.
    """
    # Quotients of whole numbers below 2^26 are equal as doubles only if they are equal.
    top = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return repeats(docs, id_col, text_col).withColumn("top", top).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"), (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div (-top.period)").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

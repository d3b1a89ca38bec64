"""Find stretches of text that repeat themselves word for word, and collapse them.

A run is a stretch of words with a period: words that far apart are equal.  It
can't be extended on either side.  Runs are found through the suffix array of
the words.  Two neighbouring copies of a phrase are a square.  At the last place
where a square fits into its run, the suffixes that start with the two copies
share exactly the phrase and no more.  They therefore part in the interval of
suffixes that share so many words.  In each such interval, every suffix outside
the largest child looks up where the suffixes one phrase to its right and left
stand: if in the interval too but in another child, the two make a square.  The
square is then rotated to the left as far as the words allow, which gives the run.

Many documents are worked on at once.  Words are numbered per document, so that
no interval holds suffixes of two documents.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import map_texts

LEAST_WORDS = 6
LEAST_PERIODS = 4
PAIRS_AT_ONCE = 2**20


class SortedSuffixes:
    """Suffix array of a sequence in which every document ends with a symbol of its own.

    ``names[k]`` numbers the stretches of ``2**k`` symbols from each place: equal
    stretches have equal numbers.  The last of them tells all suffixes apart and
    so is the inverse of the suffix array.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        n = len(symbols)
        self.names = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]
        step = 1
        while True:
            name = self.names[-1]
            # Only places whose stretch occurs elsewhere need a longer look.
            counts = np.bincount(name, minlength=n)
            first = np.cumsum(counts) - counts
            open_places = np.flatnonzero(counts[name] > 1)
            fresh = first[name].astype(np.int32)
            if len(open_places):
                # A repeated stretch never reaches the end of its document, so the next one exists.
                keys = name[open_places].astype(np.int64) * n + name[open_places + step]
                order = np.argsort(keys, kind="stable")
                ordered = keys[order]
                starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
                of_group = np.repeat(starts, np.diff(np.append(starts, len(ordered))))
                old = name[open_places[order]]
                begins = np.flatnonzero(np.append(True, old[1:] != old[:-1]))
                of_old = np.repeat(begins, np.diff(np.append(begins, len(old))))
                fresh[open_places[order]] += (of_group - of_old).astype(np.int32)
            if not len(open_places):
                self.names[-1] = fresh
                break
            self.names.append(fresh)
            step *= 2
        self.rank = self.names[-1]
        self.order = np.empty(n, np.int32)
        self.order[self.rank] = np.arange(n, dtype=np.int32)

    def shared_with_next(self) -> np.ndarray:
        """Symbols that each suffix, in order, shares with the one before it."""
        left, right = self.order[:-1].astype(np.int64), self.order[1:].astype(np.int64)
        shared = np.zeros(len(left), np.int32)
        for k in range(len(self.names) - 2, -1, -1):
            same = self.names[k][left] == self.names[k][right]
            shared[same] += 1 << k
            left[same] += 1 << k
            right[same] += 1 << k
        return np.append(np.int32(0), shared)

    def equal_before(self, start: np.ndarray, period: np.ndarray) -> np.ndarray:
        """How many places to the left of ``start`` equal the place one period after them."""
        at = start.copy()
        for k in range(len(self.names) - 2, -1, -1):
            back = at - (1 << k)
            inside = back >= 0
            inside[inside] = self.names[k][back[inside]] == self.names[k][back[inside] + period[inside]]
            at[inside] = back[inside]
        return start - at


def reaches(values: np.ndarray, strictly: bool) -> np.ndarray:
    """For each place, the first place of the stretch ending there whose values are all at least its own.

    ``strictly``: all but its own are greater.
    """
    lowest = [values]
    while 2 ** len(lowest) <= len(values):
        half = 2 ** (len(lowest) - 1)
        lowest.append(np.minimum(lowest[-1][:-half], lowest[-1][half:]))
    at = np.arange(len(values))
    for k in range(len(lowest) - 1, -1, -1):
        back = at - 2**k
        inside = back >= 0
        seen = lowest[k][back[inside]]
        own = values[inside]
        inside[inside] = seen > own if strictly else seen >= own
        at[inside] = back[inside]
    return at


def branching_squares(suffixes: SortedSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that can't be moved one place to the right."""
    shared = suffixes.shared_with_next()
    n = len(shared)
    # shared[b] parts two children of the interval of suffixes that share so many symbols.
    parts = np.flatnonzero(shared)
    backwards = shared[::-1]
    first = reaches(shared, False) - 1
    last = n - 1 - reaches(backwards, False)[::-1]
    child_first, child_last = reaches(shared, True) - 1, n - 1 - reaches(backwards, True)[::-1]
    # Each part ends one child; the rightmost part of an interval also begins the last child.
    rightmost = parts[child_last[parts] == last[parts]]
    part = np.append(parts, rightmost)
    low = np.append(child_first[parts], rightmost)
    high = np.append(parts - 1, last[rightmost])
    size = high - low + 1
    # The largest child of each interval need not look: its partners in the others do.
    by_interval = np.lexsort((size, shared[part], last[part], first[part]))
    of = part[by_interval]
    largest = np.append((first[of[1:]] != first[of[:-1]]) | (last[of[1:]] != last[of[:-1]])
                        | (shared[of[1:]] != shared[of[:-1]]), True) if len(of) else np.zeros(0, bool)
    looking = by_interval[~largest]
    starts, periods = [], []
    ends = np.cumsum(size[looking])
    at = 0
    while at < len(looking):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_AT_ONCE)))
        some = looking[at:stop]
        at = stop
        sizes = size[some]
        child = np.repeat(some, sizes)
        place = suffixes.order[np.arange(len(child)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[child]].astype(np.int64)
        depth = shared[part[child]].astype(np.int64)
        for direction in (1, -1):
            other = place + direction * depth
            inside = (other >= 0) & (other < n)
            where = suffixes.rank[np.where(inside, other, 0)]
            met = (inside & (where >= first[part[child]]) & (where <= last[part[child]])
                   & ((where < low[child]) | (where > high[child])))
            starts.append(np.minimum(place, other)[met])
            periods.append(depth[met])
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(documents: list[list]) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of the runs of each word list, in order.

    Runs have at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods.
    """
    symbols = np.empty(sum(map(len, documents)) + len(documents), np.int64)
    begins, n_symbols, at = [], 0, 0
    for words in documents:
        number: dict = {}
        begins.append(at)
        symbols[at:at + len(words)] = [number.setdefault(w, len(number)) + n_symbols for w in words]
        at += len(words) + 1
        symbols[at - 1] = n_symbols + len(number)
        n_symbols += len(number) + 1
    runs: list[list[tuple[int, int, int]]] = [[] for _ in documents]
    if not documents:
        return runs
    suffixes = SortedSuffixes(symbols)
    start, period = branching_squares(suffixes)
    end = start + 2 * period
    start = start - suffixes.equal_before(start, period)
    long_enough = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    found = np.unique(np.stack([start, end, period], axis=1)[long_enough], axis=0)
    # A multiple of a period gives the same stretch again; the smallest comes first.
    smallest = np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[:len(found)]
    found = found[smallest]
    owners = np.searchsorted(begins, found[:, 0], side="right") - 1
    for owner, (first, stop, every) in zip(owners.tolist(), found.tolist()):
        runs[owner].append((first - begins[owner], stop - first, every))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that a run only repeats, joined by single spaces."""
    if runs:
        change = [0] * (len(words) + 1)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [w for w, covered in zip(words, accumulate(change)) if not covered]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def describe(texts: list[str | None]) -> list[list]:
    """Runs, the most repetitive of them and the collapsed text, for each text."""
    documents = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    found = find_runs(documents)
    strongest = [min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else None for runs in found]
    fields = ("start", "length", "period")
    return [[[dict(zip(fields, r)) for r in runs] for runs in found],
            [dict(zip(fields, r)) if r else None for r in strongest],
            [collapse(words, runs) for words, runs in zip(documents, found)]]


def collapse_runs(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns, ``runs``, ``strongest`` run and ``collapsed`` text of every whole text.

    Words are split at ASCII white space and numbered from 0.  The strongest run
    has the greatest length in periods, then the lowest start.  A null or empty
    text has no runs (an empty list, and null for the strongest) and collapses to
    the empty text.  Rows are looked at one by one: repeated rows give equal results.
    """
    run = "struct<start:long,length:long,period:long>"
    return map_texts(docs, keep, text_col, f"runs array<{run}>, strongest {run}, collapsed string", describe)


def run_digests(found: DataFrame, keep: list[str]) -> DataFrame:
    """Numbers and digests of :func:`collapse_runs`, for comparing results without the texts."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("strongest")
    return found.select(
        *keep, F.size("runs").cast("long").alias("n_runs"), *(best[c].alias(c) for c in ("start", "length", "period")),
        F.floor(1000 * best["length"] / best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

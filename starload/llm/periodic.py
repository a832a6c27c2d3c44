"""Stretches of text that repeat one passage over and over: periodic runs of words.

A run of period q consists of words that equal those q places before.  Only runs that are
at least ``REPEATS`` periods and ``SHORTEST`` words long count.

1. In such a run every word lies in a window of ``WINDOW`` words that the run holds twice.  So only
   stretches made of windows that recur within the stretch are searched; ordinary text has none.
2. A stretch goes into a suffix automaton.  Its suffix links are a tree in which the path from the
   root to a prefix holds all the prefix's suffixes.
3. The prefixes are then taken in order.  Each one recolours its path with its own end, as the
   access operation of link-cut trees does, and so meets segments of the path that still carry the
   end at which those suffixes occurred last.  If that end is no further back than
   the suffix is long, the two occurrences touch or overlap and make a square.  Squares are extended to runs.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.words import Words, mix, slices
from starload.llm.workers import vectorized

SHORTEST = 24
REPEATS = 3
#: The least overlap of a run with itself, moved by its period: max(24, 3q) - q words.
WINDOW = 16

RUN = "struct<start: long, length: long, period: long>"


class SuffixAutomaton:
    """All substrings of a sequence; ``prefixes`` are the states of its prefixes, in order."""

    def __init__(self, items: list[int]):
        self.length, self.link, self.prefixes = [0], [-1], []
        length, link, follow = self.length, self.link, [{}]
        last = 0
        for item in items:
            new, at = len(length), last
            length.append(length[last] + 1)
            link.append(0)
            follow.append({})
            while at >= 0 and item not in follow[at]:
                follow[at][item] = new
                at = link[at]
            if at >= 0:
                target = follow[at][item]
                if length[target] != length[at] + 1:
                    copy = len(length)
                    length.append(length[at] + 1)
                    link.append(link[target])
                    follow.append(follow[target].copy())
                    link[target] = copy
                    while at >= 0 and follow[at].get(item) == target:
                        follow[at][item] = copy
                        at = link[at]
                    target = copy
                link[new] = target
            self.prefixes.append(new)
            last = new

    def chains(self) -> list[int]:
        """The top of each state's heavy path, so that any path to the root crosses few of them."""
        order = np.argsort(self.length, kind="stable").tolist()
        weight, heavy = [1] * len(order), [0] * len(order)
        for state in reversed(order[1:]):
            parent = self.link[state]
            weight[parent] += weight[state]
            if not heavy[parent] or weight[state] > weight[heavy[parent]]:
                heavy[parent] = state
        top = list(range(len(order)))
        for state in order[1:]:
            parent = self.link[state]
            if heavy[parent] == state:
                top[state] = top[parent]
        return top


def find_runs(items: list[int]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of a sequence, ordered."""
    automaton = SuffixAutomaton(items)
    length, link, top = automaton.length, automaton.link, automaton.chains()
    # Each heavy path's segments as (length of the deepest suffix, its last end), the shallowest on top.
    segments: list[list[tuple[int, int]]] = [[] for _ in top]
    runs, searched = [], {}
    for end, state in enumerate(automaton.prefixes):
        while state >= 0:
            chain, reach = segments[top[state]], length[state]
            met, covered = [], 0
            while chain and chain[-1][0] <= reach:
                met.append(chain.pop())
                covered = met[-1][0]
            if chain and covered < reach:
                met.append((reach, chain[-1][1]))
            chain.append((reach, end))
            for size, before in met:
                period = end - before
                if period > size or searched.get(period, -1) >= end:
                    continue
                start = before - size + 1
                # A run that is still too short is met again at its later words.
                if end - start + 1 >= max(SHORTEST, REPEATS * period):
                    stop = end + 1
                    while stop < len(items) and items[stop] == items[stop - period]:
                        stop += 1
                    searched[period] = stop - 1
                    runs.append((start, stop - start, period))
            state = link[top[state]]
    return sorted(runs)


def _stretches(words: Words) -> list[tuple[int, int]]:
    """First and past-the-end word of each stretch that windows recurring within it cover."""
    n = len(words.hash)
    if n < SHORTEST:
        return []
    h = words.hash
    for step in (1, 2, 4, 8):  # windows of 2, 4, 8 and 16 words
        h = mix(h[:-step] * np.uint64(0x9E3779B97F4A7C15) + h[step:])
    start = np.flatnonzero(words.text[:len(h)] == words.text[WINDOW - 1:])
    key, part = h[start], words.text[start]
    while len(start):
        order = np.lexsort((key, part))
        same = (key[order][1:] == key[order][:-1]) & (part[order][1:] == part[order][:-1])
        twice = np.zeros(len(start), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        left = start[twice]
        if not len(left):
            break
        new = np.ones(len(left), bool)
        new[1:] = (left[1:] > left[:-1] + WINDOW) | (words.text[left[1:]] != words.text[left[:-1]])
        if twice.all():
            cuts = np.flatnonzero(new)
            ends = np.append(left[cuts[1:] - 1], left[-1]) + WINDOW
            return [(int(a), int(b)) for a, b in zip(left[cuts], ends, strict=True)
                    if b - a >= SHORTEST]
        start, key, part = left, key[twice], np.cumsum(new)
    return []


def _runs_and_rest(texts: pa.Array) -> pa.Array:
    """Each text's runs, and its words without the repeats, joined by single spaces."""
    values, runs, sizes, rest = texts.to_pylist(), [], [], []
    for words in slices(texts):
        counts = words.per_text(words.text)
        first = np.cumsum(counts) - counts
        found: dict[int, list[tuple[int, int, int]]] = {}
        for a, b in _stretches(words):
            items = np.unique(words.hash[a:b], return_inverse=True)[1].tolist()
            text = int(words.text[a])
            found.setdefault(text, []).extend(
                (a - int(first[text]) + start, length, period) for start, length, period in find_runs(items))
        for i, n in enumerate(counts.tolist()):
            own = sorted(found.get(i, []))
            kept = (values[len(rest)] or "").encode().split()  # at the same six characters
            if own:
                keep = np.ones(n, bool)
                for start, length, period in own:
                    keep[start + period:start + length] = False
                kept = compress(kept, keep.tolist())
            rest.append(b" ".join(kept).decode())
            sizes.append(len(own))
            runs += own
    columns = np.array(runs, np.int64).reshape(-1, 3).T
    items = pa.StructArray.from_arrays([pa.array(c.copy()) for c in columns], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]).astype(np.int32)), items)
    return pa.StructArray.from_arrays([lists, pa.array(rest, pa.string())], ["runs", "rest"])


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The periodic runs of each text: ``doc_id, runs, rest``, one row for every row of ``docs``.

    Words are runs of characters other than the six ASCII white-space characters, compared exactly
    and numbered from 0.  ``runs`` holds ``start, length, period`` of every run that no neighbouring word
    extends, ordered by start, then period, which is always the smallest one.  ``rest`` is the text
    without the words that come after the first period of a run, joined by single spaces.  Null and empty
    texts have no runs and an empty rest.  Other columns are not read.
    """
    found = vectorized(_runs_and_rest, f"struct<runs: array<{RUN}>, rest: string>")
    return (docs.select(F.col(id_column).alias("doc_id"), found(F.col(text_column)).alias("f"))
            .select("doc_id", "f.runs", "f.rest"))


def strongest_run(runs: str):
    """The run that repeats most often for its period; ties go to the first. Null without runs."""
    return F.expr(f"""aggregate({runs}, get({runs}, 0), (best, r) ->
        if(r.length * best.period > best.length * r.period, r, best))""")

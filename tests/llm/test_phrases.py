"""Phrase mining against plain counting, on small texts made up for the test."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starload.llm import phrases
from starload.llm.phrases import collocations, passages


def plain(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                for i in range(len(words) - n + 1):
                    counts[lang][tuple(words[i:i + n])] += 1
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        ranked = []
        for p, a in often.items():
            if any(100 * b >= 50 * a for q, b in often.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, totals[lang], -s)
                  for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def made_up_rows():
    draw = np.random.default_rng(5)
    rows = [(None, None), ("en", ""), ("en", " \t\n,"), ("", "a b a b " * 9), ("und", "a b c"), (None, "A B c. " * 12)]
    for i in range(300):
        words = [f"W{x}é" if x % 7 == 0 else f"w{x}" for x in (draw.pareto(0.7, 40).astype(int) % 60)]
        for at in draw.integers(0, 40, 3):
            words[at] += ".,;:!?\n\r\v\f"[draw.integers(0, 10)]
        rows.append((("en", "de", None)[i % 3], "\t ".join(words) + " the fixed passage of eight words ends here"))
    return rows


def test_phrases_equal_plain_counting(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, w1 string")
    for top in (2000, 7):
        found = collocations(docs.repartition(5), top=top).drop("passage_words").collect()
        assert sorted(map(tuple, found)) == plain(rows, 10, top)
    assert not collocations(docs.limit(0)).collect()


def test_counts_of_parts_add_up(monkeypatch):
    rows = made_up_rows()
    table = pa.RecordBatch.from_pydict({"lang": [x or "und" for x, _ in rows], "text": [t for _, t in rows]})
    monkeypatch.setattr(phrases, "HELD", 500)
    parts = pa.Table.from_batches(phrases.count_triples([table.slice(0, 90), table.slice(90)]))
    order = [(c, "ascending") for c in ("w1", "w2", "w3")]
    whole = []
    for size in (3, 10_000):  # counts that go over the ends of batches stay whole
        batches = parts.sort_by(order).to_batches(max_chunksize=size)
        whole.append(pa.Table.from_batches(phrases.merge_counts(10)(batches)).sort_by(order))
    assert whole[0].equals(whole[1]) and len(whole[0]) > 100


def test_a_part_takes_little_memory_and_leaves_in_small_batches():
    words = np.random.default_rng(3).integers(0, 50_000, 200_000)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 100, "text": [
        " ".join(f"w{x}" for x in own) for own in words.reshape(100, -1)]})
    sent = [(x.num_rows, pc.sum(x["n"]).as_py()) for x in phrases.count_triples([batch])]
    assert sum(n for _, n in sent) == 3 * len(words)  # as triples, words and the language
    assert max(rows for rows, _ in sent) < len(words) / 4
    triples = [np.random.default_rng(i).integers(2, 50_000, (50_000, 3)) for i in range(4)]
    names = {int(i): ("en", "w") for i in range(50_000)}
    tracemalloc.start()
    for _ in phrases._part(triples, Counter({1: 1}), names):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 * len(words)


def test_unbranched_paths_are_compacted(spark):
    edges = [(1, 2, 3, 20), (2, 3, 4, 20), (3, 4, 5, 20), (4, 5, 6, 12), (4, 5, 7, 11),  # branches after (4, 5)
             (8, 8, 8, 30),  # closed loops
             (10, 11, 10, 15), (11, 10, 11, 15),
             (21, 22, 23, 10), (22, 23, 24, 10)]  # most of the flow leaves at (22, 23)
    nodes = [(2, 3, 20), (3, 4, 20), (4, 5, 23), (8, 8, 30), (11, 10, 15), (10, 11, 15), (22, 23, 50)]
    found = passages(spark.createDataFrame(edges, "w1 long, w2 long, w3 long, n long"),
                     spark.createDataFrame(nodes, "w1 long, w2 long, n long"))
    assert {tuple(r)[:3]: r[3] for r in found.collect()} == {
        (1, 2, 3): 5, (2, 3, 4): 5, (3, 4, 5): 5, (4, 5, 6): 3, (4, 5, 7): 3, (8, 8, 8): 3,
        (10, 11, 10): 3, (11, 10, 11): 3, (21, 22, 23): 3, (22, 23, 24): 3}

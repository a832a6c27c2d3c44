"""Periodic runs against trying every period, on texts made up for the test."""

from __future__ import annotations

import random

from starload.llm.periodic import find_runs, periodic_runs


def plain(w):
    """Every run of 3 periods and 24 words or more, and the words that no run repeats."""
    runs, keep = [], [True] * len(w)
    for q in range(1, len(w) // 3 + 1):
        i = q
        while i < len(w):
            first = i
            while i < len(w) and w[i] == w[i - q]:
                i += 1
            start, length = first - q, i - first + q
            if length >= max(24, 3 * q) and not any(
                    w[start + d:start + length] == w[start:start + length - d] for d in range(1, q)):
                runs.append((start, length, q))
                keep[start + q:start + length] = [False] * (length - q)
            i += 1
    return sorted(runs), " ".join(x for x, k in zip(w, keep, strict=True) if k)


def made_up_texts():
    draw = random.Random(4)
    for _ in range(400):
        words = []
        for _ in range(draw.randint(1, 4)):
            some = "abcdefghijklmnopqrstuvwxyzé"[:draw.choice([2, 3, 27])]
            passage = [draw.choice(some) for _ in range(draw.randint(1, 25))]
            words += (passage * 60)[:draw.randint(1, 90)] + [draw.choice("xyz") for _ in range(draw.randint(0, 4))]
        yield words


def test_runs_equal_every_period_tried(spark):
    texts = [" ".join(w) for w in made_up_texts()]
    texts += [None, "", " \n\t", "one", "A a " * 20, "no\xa0break " * 30, "\x1c x" * 30, *texts[:3]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = periodic_runs(docs).collect()
    assert len(found) == len(texts)
    for doc_id, runs, rest in found:
        words = (texts[doc_id] or "").encode().split()
        assert ([tuple(r) for r in runs], rest) == plain([w.decode() for w in words])
    assert not periodic_runs(docs.limit(0)).collect()


def test_long_runs_take_linear_time():
    assert find_runs([0] * 200_000) == [(0, 200_000, 1)]
    assert find_runs([i % 1000 for i in range(200_000)]) == [(0, 200_000, 1000)]

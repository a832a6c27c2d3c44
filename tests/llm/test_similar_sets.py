"""Joins of similar texts against all pairs, on texts made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm.near_duplicates import near_duplicates
from starload.llm.ngram_join import _parts, similar_texts
from starload.llm.parity import Sketches, parity_sketches
from starload.llm.similar_sets import likely_partners
from starload.llm.words import mix
from tests.llm.test_text_operators import ODD, groups


def family(draw, size, copies, changed):
    """Texts of ``size`` words, copied from one another with about ``changed`` words replaced in each."""
    words = [f"w{x}" for x in draw.integers(0, 5000, size)]
    for _ in range(copies):
        own = list(words)
        for at in draw.integers(0, size, draw.integers(0, changed + 1)):
            own[at] = f"x{draw.integers(0, 5000)}"
        yield " ".join(own)


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_join_equals_all_pairs(spark, n, percent):
    draw = np.random.default_rng(n)
    texts = [*ODD, "one", "two ONE", "a b c d", "A b c d e"]
    for size in (6, 15, 40, 90, 300):
        texts += family(draw, size, 25, max(1, size // 12))
    texts += texts[-3:]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    found = {r[0]: (r[1], r[2]) for r in similar_texts(docs, n, percent).collect()}
    assert found == {i: v[:2] for i, v in groups(rows, n, percent).items()}
    assert not similar_texts(docs.limit(0), n, percent).collect()


def test_distance_of_sketches_never_exceeds_the_difference():
    draw = np.random.default_rng(1)
    sets = [mix(np.sort(draw.choice(3000, size, replace=False)).astype(np.uint64)) for size in range(1, 2900, 50)]
    sizes = np.array([len(s) for s in sets])
    own = Sketches(parity_sketches(np.concatenate(sets), sizes), sizes)
    for percent in (20, 80, 95):
        possible = own.may_be_similar(own, percent)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                both = len(np.intersect1d(a, b))
                assert possible[i, j] or 100 * both < percent * (len(a) + len(b) - both)


def test_similar_sets_share_a_part():
    draw = np.random.default_rng(2)
    for size in [*range(1, 80), 400, 1000]:
        for _ in range(10):
            a = mix(draw.integers(0, 2**60, size).astype(np.uint64))
            lost = int(draw.integers(0, size * 15 // 100 + 1))  # the most that similarity 0.85 allows
            more = int(draw.integers(0, max(0, (100 * (size - lost) - 85 * size) // 85) + 1))
            b = np.append(a[lost:], mix(draw.integers(0, 2**60, more).astype(np.uint64), 3))
            assert 100 * (size - lost) >= 85 * (size + more)
            if lost + more:
                x, y = _parts(np.concatenate([a, b]), np.array([len(a), len(b)]), 85)
                assert len(np.intersect1d(x, y))


def test_almost_similar_texts_leave_few_candidates(spark):
    """Texts of similarity 0.7 to one another must not be confirmed pair by pair."""
    draw = np.random.default_rng(3)
    common = mix(np.arange(1, 701, dtype=np.uint64))
    for copies in (200, 400, 800):
        sets = [np.append(common, mix(draw.integers(2**30, 2**60, 150).astype(np.uint64))) for _ in range(copies)]
        sizes = np.full(copies, 850)
        rows = [(i, 850, s) for i, s in enumerate(parity_sketches(np.concatenate(sets), sizes))]
        nodes = spark.createDataFrame(rows, "node long, n long, parity binary")
        shared = nodes.select(F.lit(1).cast("long").alias("bucket"), "node")
        none = spark.createDataFrame([], "node long, component long")
        assert likely_partners(shared, none, nodes, 80).count() <= copies // 100


def test_chains_of_copies_stay_whole(spark):
    words = [f"w{i}" for i in range(100)]
    texts = []
    for i in range(60):  # each text differs from the one before in two words
        words[i] = f"x{i}"
        texts.append((i, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for join in (similar_texts, near_duplicates):
        assert {r["component_id"] for r in join(docs, 1, 90).collect()} == {0}

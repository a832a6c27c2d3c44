"""Corpus operators on whole tables, against their stated laws and brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starload.llm import top_k
from starload.llm.components import connected_components
from starload.llm.mixing import OTHER, fair_cycle, in_mixed_order, mix_sources, whole_weights
from starload.llm.near_duplicates import REGISTERS, _registers, likeliest_similarity, merge_registers
from starload.llm.sharding import shuffle_into_shards, write_shards
from starload.llm.top_k import SortedLists, exact_top_k, whole_components
from starload.llm.warc import audit, warc_records
from starload.llm.words import mix


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201),
                                                                                     (201, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 200: 200, 201: 200}


def test_registers_merge_and_estimate_similarity():
    hashes = mix(np.arange(1, 3001, dtype=np.uint64))
    a, b = hashes[:2000], hashes[400:2400]  # similarity 2/3
    ra, rb, union = (_registers(x, np.array([0])) for x in (a, b, hashes[:2400]))
    assert (merge_registers(ra, rb) == union).all()
    estimate = likeliest_similarity(ra, rb, np.array([2000]), np.array([2000]))[0]
    assert abs(estimate - 2 / 3) < 4 * (2 / 9 / REGISTERS) ** 0.5


def test_uneven_weights_make_a_short_cycle():
    weights = {"a": 0.31415, "b": 0.27182, "c": 0.14142, "d": 0.1732}
    whole = whole_weights(weights, 0.0987)
    total = sum(whole.values())
    assert total < 10_010
    assert all(abs(whole[s] / total - w / 0.99929) < 0.001 for s, w in weights.items())
    assert whole_weights({"a": 3, "b": 1}, 2) == {"a": 3, "b": 1, OTHER: 2}


def test_every_prefix_of_a_cycle_is_within_one_block():
    shares = {"a": 7, "b": 5, "c": 1, "d": 1}
    cycle, done = fair_cycle(shares), dict.fromkeys(shares, 0)
    for n, source in enumerate(cycle, 1):
        done[source] += 1
        assert all(abs(done[s] - n * w / 14) < 1 for s, w in shares.items())
    assert done == shares


def test_mix_keeps_every_row_and_the_weights_until_a_source_ends(spark):
    rows = [(i, "a" if i < 600 else "b" if i < 900 else None) for i in range(1000)] + [(None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, source string").withColumn("place", F.lit("x"))
    mixed = mix_sources(docs, {"a": 2, "b": 1.5}, rest=0.5, block=10).orderBy("place").collect()
    assert len(mixed) == 1001 and len({r.place for r in mixed}) == 1001
    blocks = [r.source_group for r in mixed][::10]
    for n in range(1, 80):
        for group, share in (("a", 0.5), ("b", 0.375), (OTHER, 0.125)):
            assert abs(blocks[:n].count(group) - n * share) < 1
    assert in_mixed_order(mix_sources(docs, {"a": 1}, 1)).columns == docs.columns
    assert mix_sources(docs.limit(0), {"a": 1}, 1).count() == 0


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark, scratch):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 50 = 0, null, repeat('é', id % 90)) as text", "1 as shard")
    rows = shuffle_into_shards(docs, 7, seed=5, bucket_bytes=4000).collect()
    assert sorted(r.document.doc_id for r in rows) == list(range(3000))
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r)
        assert r.grown_shard in (r.shard, 7)
        assert r["size"] == 16 + len((r.document.text or "").encode())
    assert set(by_shard) == set(range(7))
    for own in by_shard.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
        ids = [r.document.doc_id for r in sorted(own, key=lambda r: r.slot)]
        assert ids != sorted(ids)
    eight = {r.document.doc_id: r.shard for r in shuffle_into_shards(docs, 8, seed=5).collect()}
    assert all(eight[r.document.doc_id] == r.grown_shard for r in rows)
    again = shuffle_into_shards(docs.orderBy(F.desc("text")), 7, seed=5, bucket_bytes=4000)
    written = write_shards(again, f"{scratch}/shards").select("document.doc_id", "shard", "slot").collect()
    assert {tuple(r) for r in written} == {(r.document.doc_id, r.shard, r.slot) for r in rows}
    assert shuffle_into_shards(docs.limit(0), 7).count() == 0


def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in draw.normal(size=6)]) for i in range(600)]
    vectors += [(1000 + i, vectors[3][1]) for i in range(50)]  # copies, so ties
    vectors += [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [float("nan")] * 6), (2003, [0.0] * 6),
                (2004, [float("inf")] * 6), (2005, [1.0, 2.0]), (2006, [])]
    table = (spark.createDataFrame(vectors, "id long, x array<double>")
             .select("id", whole_components("x").alias("v")))
    found = {}
    for r in exact_top_k(table, table.where("id % 50 in (0, 3, 5)"), 4).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors if i < 2000 or i in (2003, 2005)}
    for q, own in whole.items():
        if q % 50 in (0, 3, 5):
            scores = [(-int(own @ v), i) for i, v in whole.items() if i != q and len(v) == len(own)]
            assert found.get(q, []) == [(i, -s) for s, i in sorted(scores)[:4]]


def test_reading_sorted_lists_leaves_few_vectors_to_score():
    vectors = np.floor(np.random.default_rng(2).normal(size=(2000, 32)) * 256).astype(int)
    lists = SortedLists(np.arange(2000), vectors)
    for i in range(0, 2000, 100):
        scores = vectors @ vectors[i]
        scores[i] = scores.min()
        left = lists.candidates(i, vectors[i], 5)
        assert len(left) <= 250 and {*np.argsort(-scores)[:5]} <= {*left}


def test_top_k_over_many_blocks_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK", 64)
    draw = np.random.default_rng(8).integers(-300, 300, (900, 5))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(draw)], "id long, v array<long>")
    found = exact_top_k(table, table.where("id % 3 = 0"), 3)
    # A row that crosses to a task must never hold a whole block.
    assert "collect_list" not in found._jdf.queryExecution().toString()
    rows = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    for q in range(0, 900, 3):
        scores = sorted((-int(draw[q] @ v), i) for i, v in enumerate(draw) if i != q)
        assert [rows[q, n] for n in (1, 2, 3)] == [(i, -s) for s, i in scores[:3]]


def test_audit_finds_exactly_the_damaged_records(spark):
    pages = spark.range(5000).selectExpr("id as page_id", "if(id = 9, null, concat('http://h/', id)) as url",
                                         "repeat('ab', cast(id % 700 as int)) as html")
    records = warc_records(pages, per_archive=2000)
    copy = (records.where("record_id <> 4321")
            .withColumn("record", F.expr("if(record_id in (17, 2500), concat(record, '!'), record)")))
    found = {(r.record_id, r.state) for r in audit(records, copy).collect()}
    assert found == {(17, "changed"), (2500, "changed"), (4321, "missing")}
    assert audit(records, records).count() == 0
    assert {r.state for r in audit(copy, records).collect()} == {"changed", "added"}
    assert audit(records.limit(0), records.limit(0)).count() == 0

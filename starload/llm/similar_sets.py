"""All links between texts with similar sets of word shingles, from buckets that similar texts share.

Texts with equal sets are one *class*, named by its smallest id, and only classes are compared.

1. Every bucket names a head, the member that shares most buckets.  Members are held against their heads,
   and what could reach the limit is confirmed on the full sets.  Confirmed links make groups.
2. Where a bucket still holds several groups, the members outside its largest one are held against all
   others in blocks, by parity sketches.  Those rule out nearly every pair that is no
   link, and never a link, so few pairs are left to confirm, however many texts are almost similar.
3. The connected components of all links are the groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.components import connected_components
from starload.llm.parity import Sketches
from starload.llm.words import shingles, slices
from starload.llm.workers import vectorizes
from starload.session import stored

#: Sets per block where members of a bucket are held against each other.
BLOCK = 64
DIGEST = ["n_shingles", "low", "high"]


def _sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    for words in slices(texts, lower=True):
        text, h = shingles(words, n_words)
        cuts = np.searchsorted(text, np.arange(words.n_texts + 1))
        yield from (h[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))


def _row_pairs(left: pa.Array, right: pa.Array) -> Iterator[tuple[list, list]]:
    """Values of two columns, one row at a time: a whole batch of blocks as objects is large."""
    for x, y in zip(left, right, strict=True):
        yield x.as_py(), y.as_py()


def _linked(percent: int, n_words: int):
    """A column function: whether the full sets of two texts reach the limit."""

    @vectorizes("boolean")
    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(_sets(a, n_words), _sets(b, n_words), strict=True):
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(found, pa.bool_())

    return of


def sketches_differ_little(percent: int):
    """A column function: whether two sets, by their parity sketches and sizes, can be similar."""

    @vectorizes("boolean")
    def of(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        found = [bool(Sketches([x.as_py()], np.array([n])).may_be_similar(
            Sketches([y.as_py()], np.array([m])), percent)[0, 0])
            for x, y, n, m in zip(a, b, n_a.to_pylist(), n_b.to_pylist(), strict=True)]
        return pa.array(found, pa.bool_())

    return of


def similar_classes(buckets: DataFrame, nodes: DataFrame, texts: DataFrame, n_words: int, percent: int,
                    could_link: Callable[[str, str, str, str], Column], sketch: str) -> DataFrame:
    """``(node, component)`` for every class that is linked with another.

    ``buckets`` holds ``bucket, node``, ``nodes`` has ``node, n, parity`` and the column ``sketch``,
    ``texts`` has ``doc_id, text``.  ``could_link`` says of two sketches and two set sizes
    whether a pair is worth confirming.
    """
    members = buckets.repartition("bucket")
    several = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(several.select("bucket"), "bucket"), "buckets")
    degrees = shared.groupBy("node").agg(F.count("*").alias("degree"))
    heads = (shared.join(degrees, "node").groupBy("bucket")
             .agg(F.max(F.struct("degree", (-F.col("node")).alias("back"))).alias("best"))
             .select("bucket", (-F.col("best.back")).alias("head")))
    stars = shared.join(heads, "bucket").where("node <> head").select("node", "head").distinct()

    own = nodes.select("node", "n", sketch)
    others = nodes.select(F.col("node").alias("head"), F.col("n").alias("head_n"),
                          F.col(sketch).alias("head_sketch"))
    likely = stored(stars.join(own, "node").join(others, "head")
                    .where(f"100 * least(n, head_n) >= {percent} * greatest(n, head_n)")
                    .where(could_link(sketch, "head_sketch", "n", "head_n"))
                    .select("node", "head"), "likely")
    wanted = _texts_of(texts, likely.select(F.explode(F.array("node", "head")).alias("node")))
    links = stored(likely.join(wanted, "node")
                   .join(wanted.select(F.col("node").alias("head"), F.col("text").alias("head_text")), "head")
                   .where(_linked(percent, n_words)("text", "head_text"))
                   .select(F.col("node").alias("a"), F.col("head").alias("b")), "links")
    rest = _remaining_links(shared, connected_components(links), nodes, texts, n_words, percent)
    return connected_components(links.unionByName(rest))


def with_groups(sketched: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``sketched``; empty sets stay alone."""
    named = classes.select(*DIGEST, "node").join(groups, "node", "left").select(
        *DIGEST, F.coalesce("component", "node").alias("component_id"))
    name = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (sketched.select("doc_id", *DIGEST).join(named, DIGEST, "left")
            .select("doc_id", "n_shingles", name.alias("component_id")))


def _texts_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    return texts.withColumnRenamed("doc_id", "node").join(nodes.distinct(), "node", "left_semi")


def _blocks(rows: DataFrame, key: str, item: list[str], size: int = BLOCK) -> DataFrame:
    """Rows of each key in lists of about ``size``, as ``(key, items)``."""
    counts = rows.groupBy(key).agg(F.ceil(F.count("*") / size).alias("blocks"))
    return (rows.join(counts, key)
            .withColumn("block", F.pmod(F.xxhash64(item[0]), F.col("blocks")))
            .groupBy(key, "block").agg(F.collect_list(F.struct(*item)).alias("items"))
            .select(key, "items"))


def likely_partners(shared: DataFrame, groups: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``(node, team)``: classes with the groups, other than their own, that may hold a link for them.

    ``team`` is a group's name, or a class's own where it has no group yet.
    """
    members = (shared.join(groups.select("node", F.col("component").alias("team")), "node", "left")
               .select("bucket", "node", F.coalesce("team", "node").alias("team")))
    teams = members.groupBy("bucket", "team").agg(F.count("*").alias("size"))
    mixed = (teams.groupBy("bucket").agg(F.count("*").alias("teams"), F.max(F.struct("size", "team")).alias("main"))
             .where("teams > 1").select("bucket", F.col("main.team").alias("main")))
    members = stored(members.join(mixed, "bucket").join(nodes.select("node", "n", "parity"), "node"), "mixed")
    item = ["node", "team", "n", "parity"]
    left = _blocks(members.where("team <> main"), "bucket", item).withColumnRenamed("items", "others")
    return (left.join(_blocks(members, "bucket", item), "bucket")
            .select(F.explode(_likely_teams(percent)("others", "items")).alias("t"))
            .select("t.node", "t.team").distinct())


def _remaining_links(shared: DataFrame, groups: DataFrame, nodes: DataFrame, texts: DataFrame,
                     n_words: int, percent: int) -> DataFrame:
    """Links between members of one bucket that are in different groups so far."""
    tasks = stored(likely_partners(shared, groups, nodes, percent), "tasks")
    named = groups.select("node", F.col("component").alias("team"))
    inside = (nodes.select("node").join(named, "node", "left")
              .select("node", F.coalesce("team", "node").alias("team"))
              .join(tasks.select("team").distinct(), "team", "left_semi"))
    wanted = _texts_of(texts, tasks.select("node").union(inside.select("node")))
    wanted = stored(wanted.select("node", _packed_sets(n_words)("text").alias("shingles")), "sets")
    size = BLOCK // 4
    asking = _blocks(tasks.join(wanted, "node"), "team", ["node", "shingles"], size)
    asked = _blocks(inside.join(wanted, "node"), "team", ["node", "shingles"], size)
    return (asking.withColumnRenamed("items", "others").join(asked, "team")
            .select(F.explode(_links_between(percent)("others", "items")).alias("l"))
            .select("l.a", "l.b"))


def _likely_teams(percent: int):
    """A column function over two blocks of one bucket: members of the first with the teams of
    the second in which some member could link with them."""

    @vectorizes("array<struct<node: long, team: long>>")
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for xs, ys in _row_pairs(left, right):
            a, b = (Sketches([r["parity"] for r in rows], np.array([r["n"] for r in rows])) for rows in (xs, ys))
            own, team = (np.array([r["team"] for r in rows]) for rows in (xs, ys))
            i, j = np.nonzero(a.may_be_similar(b, percent) & (own[:, None] != team[None, :]))
            pairs = {(xs[k]["node"], t) for k, t in zip(i.tolist(), team[j].tolist(), strict=True)}
            found.append([{"node": node, "team": t} for node, t in pairs])
        return pa.array(found, pa.list_(pa.struct([("node", pa.int64()), ("team", pa.int64())])))

    return of


def _packed_sets(n_words: int):
    """A column function: the shingle hashes of each text as bytes, made once for many comparisons."""

    @vectorizes("binary")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([x.tobytes() for x in _sets(texts, n_words)], pa.binary())

    return of


def _links_between(percent: int):
    """A column function over two blocks of full shingle sets: the links between them."""

    @vectorizes("array<struct<a: long, b: long>>")
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for xs, ys in _row_pairs(left, right):
            x_sets, y_sets = ([np.frombuffer(row["shingles"], np.uint64) for row in rows]
                              for rows in (xs, ys))
            every = np.concatenate(y_sets)
            owner = np.repeat(np.arange(len(y_sets)), [len(y) for y in y_sets])
            order = np.argsort(every)
            every, owner = every[order], owner[order]
            n_y = np.array([len(y) for y in y_sets])
            links = []
            for x, own in zip(xs, x_sets, strict=True):
                first, end = (np.searchsorted(every, own, side) for side in ("left", "right"))
                both = np.zeros(len(ys), np.int64)
                for k in range(int((end - first).max(initial=0))):
                    both += np.bincount(owner[first[end - first > k] + k], minlength=len(ys))
                for i in np.flatnonzero((both > 0) & (100 * both >= percent * (len(own) + n_y - both))):
                    links.append({"a": x["node"], "b": ys[i]["node"]})
            found.append(links)
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return of

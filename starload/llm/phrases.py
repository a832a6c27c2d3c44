"""Phrases of two and three words whose words belong together, from a weighted de Bruijn graph.

The nodes of the graph are pairs of neighbouring words and its edges are triples: each leads from
its first pair to its last.  Texts are read once, and only triples are counted.

1. Each task counts the triples that begin at its words.  Where a piece of text ends, ``END``
   stands for the missing words, so every word begins exactly one triple.
2. The counts of shorter phrases are flows out of nodes: a pair occurs as often as the
   triples that begin with it, those with ``END`` included, and a word as often as its pairs.
   Flows add up, so tasks sum those of words, which are few, before the shuffle and those of pairs after it.
3. Paths of frequent triples that neither branch nor lose their flow are compacted to passages.
   Their length tells set phrases from parts of copied text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.words import Words, mix, slices
from starload.llm.workers import find_package
from starload.session import stored

END = 0
#: Stands for the second and third word where a row holds the flow of a word.
ALL = 1
#: Characters that end a piece of text, besides line breaks.
MARKS = b".,;:!?"
#: Triples that a task holds before it counts them together.
HELD = 1 << 21
#: Rows that a task hands on at once; Spark holds a whole batch outside its heap.
SENT = 1 << 15
COUNTS = "w1 long, w2 long, w3 long, n long, lang string, word string"
_SCHEMA = pa.schema([(c, pa.int64()) for c in ("w1", "w2", "w3", "n")]
                    + [("lang", pa.string()), ("word", pa.string())])
_ENDS = np.zeros(256, bool)
_ENDS[list(MARKS + b"\n\v\f\r")] = True


def _triples(words: Words, own: np.ndarray) -> np.ndarray:
    """The triple that begins at each word; ``own`` holds the words' ids."""
    ends = np.cumsum(_ENDS[words.data])[words.start]
    together = np.zeros(len(own), bool)  # whether the next word is in the same piece
    together[:-1] = (ends[1:] == ends[:-1]) & (words.text[1:] == words.text[:-1])
    found = np.full((len(own), 3), END, np.int64)
    found[:, 0] = own
    found[:-1, 1] = np.where(together[:-1], own[1:], END)
    found[:-2, 2] = np.where(together[:-2] & together[1:-1], own[2:], END)
    return found


def _summed(rows: np.ndarray, keys: int) -> np.ndarray:
    """Ordered rows of ids and a count, with one row for equal ids in the first ``keys`` columns."""
    first = np.flatnonzero(np.append(True, (rows[1:, :keys] != rows[:-1, :keys]).any(1)))
    found = rows[first]
    found[:, 3] = np.add.reduceat(rows[:, 3], first)
    return found


def _batch(rows: np.ndarray, names: dict[int, tuple[str, str | None]]) -> pa.RecordBatch:
    """Rows as a batch in which the rows of words have their names."""
    named = rows[:, 1] == ALL
    at = pa.array(np.cumsum(named) - 1, mask=~named)
    langs, words = zip(*[names[w] for w in rows[named, 0].tolist()], strict=True) if named.any() else ((), ())
    w3 = pa.array(rows[:, 2].copy(), mask=rows[:, 2] == ALL)
    return pa.RecordBatch.from_arrays(
        [pa.array(rows[:, 0].copy()), pa.array(rows[:, 1].copy()), w3, pa.array(rows[:, 3].copy()),
         pa.array(langs, pa.string()).take(at), pa.array(words, pa.string()).take(at)], schema=_SCHEMA)


def _part(triples: list[np.ndarray], totals: Counter,
          names: dict[int, tuple[str, str | None]]) -> Iterator[pa.RecordBatch]:
    """The counts of one part of the input: distinct triples, the flows of words, and languages.

    Empties ``triples``, so that they are held only once, and hands on ``SENT`` rows at a time.
    """
    found = np.concatenate(triples)
    triples.clear()
    found = found[np.lexsort(found.T[::-1])]
    new = np.ones(len(found), bool)
    new[1:] = found[1:, 0] != found[:-1, 0]
    for k in (1, 2):
        new[1:] |= found[1:, k] != found[:-1, k]
    first = np.flatnonzero(new)
    rows = np.column_stack([found[first], np.diff(first, append=len(found))])
    del found
    words = _summed(rows, 1)
    words[:, 1:3] = ALL
    whole = np.array([(i, ALL, ALL, n) for i, n in totals.items()], np.int64)
    for counts in (rows, words, whole):
        for at in range(0, len(counts), SENT):
            yield _batch(counts[at:at + SENT], names)


def count_triples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the triples in batches of ``lang, text``, a part of the input at a time.

    Words of different languages have different ids.  A language has an id too, which
    counts all its words.
    """
    held, totals, names, size = [], Counter(), {}, 0
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        known = langs.dictionary.to_pylist()
        seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in known], np.uint64)
        lang, done = langs.indices.to_numpy(), 0
        for words in slices(batch.column("text"), lower=True, apart=MARKS):
            code = lang[done:done + words.n_texts][words.text]
            done += words.n_texts
            if not len(code):
                continue
            own = mix(words.hash ^ seeds[code]).view(np.int64)
            held.append(_triples(words, own))
            size += len(own)
            data = words.data.tobytes()
            places = dict(zip(*(x.tolist() for x in np.unique(own, return_index=True)), strict=True))
            for i in places.keys() - names.keys():
                start = int(words.start[at := places[i]])
                word = data[start:start + int(words.n_bytes[at])].lower().decode()
                names[i] = (known[code[at]], word)
            for k, n in enumerate(np.bincount(code).tolist()):
                i = int(seeds[k].view(np.int64))
                totals[i] += n
                names[i] = (known[k], None)
            if size >= HELD:
                yield from _part(held, totals, names)
                held, totals, names, size = [], Counter(), {}, 0
    if held:
        yield from _part(held, totals, names)


def merge_counts(least: int):
    """A function over ordered batches of counts: the sums of triples, pairs and words from ``least`` on.

    Only the triple and the pair that a batch may leave unfinished are carried on, so a pair with very
    many followers needs no more memory than others.
    """

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triple = pair = np.empty((0, 4), np.int64)
        names: dict[int, tuple[str, str | None]] = {}
        for batch in chain(batches, [None]):
            rows = triple
            if batch is not None:
                columns = [pc.fill_null(batch.column(c), ALL).to_numpy() for c in ("w1", "w2", "w3", "n")]
                rows = np.concatenate([triple, np.column_stack(columns)])
                at = np.flatnonzero(columns[1] == ALL)
                own = batch.take(pa.array(at))
                names.update(zip(own.column("w1").to_pylist(), zip(
                    own.column("lang").to_pylist(), own.column("word").to_pylist(), strict=True), strict=True))
            if not len(rows):
                continue
            triples = _summed(rows, 3)
            if batch is not None:
                triples, triple = triples[:-1], triples[-1:]
            pairs = np.concatenate([pair, triples])
            if len(pairs):
                pairs = _summed(pairs, 2)
                pairs[:, 2] = ALL
                if batch is not None:
                    pairs, pair = pairs[:-1], pairs[-1:]
            full = (triples[:, 1] != ALL) & (triples[:, 1] != END) & (triples[:, 2] != END)
            found = np.concatenate([triples[full], pairs[pairs[:, 1] != END]])
            yield _batch(found[found[:, 3] >= least], names)
            left = {int(x[0, 0]) for x in (triple, pair) if len(x)}
            names = {i: names[i] for i in left if i in names}

    return merge


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Triples, pairs and words that occur at least ``least`` times: ``w1, w2, w3, n, lang, word``.

    ``w3`` is null for pairs and words; for words, ``w2`` is ``ALL``, and they have names.
    """
    find_package()
    parts = docs.mapInArrow(count_triples, COUNTS).repartition("w1", "w2")
    return stored(parts.sortWithinPartitions("w1", "w2", "w3").mapInArrow(merge_counts(least), COUNTS),
                  "phrase-counts")


def passages(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compact the paths of the graph: ``w1, w2, w3, passage_words`` for each edge.

    A path runs through a pair if one frequent triple leads in, one leads out, and both carry at least
    half of the pair's count.  Paths are followed by doubling steps; a closed loop counts as one triple.
    """
    edges = edges.withColumn("id", F.xxhash64("w1", "w2", "w3"))
    into = edges.groupBy(F.col("w2").alias("w1"), F.col("w3").alias("w2")).agg(
        F.count("*").alias("ins"), F.min("id").alias("id"), F.min("n").alias("n_in"))
    out = edges.groupBy("w1", "w2").agg(
        F.count("*").alias("outs"), F.min("id").alias("ahead"), F.min("n").alias("n_out"))
    follow = (into.where("ins = 1").join(out.where("outs = 1"), ["w1", "w2"]).join(nodes, ["w1", "w2"])
              .where("2 * n_in >= n and 2 * n_out >= n").select("id", "ahead"))
    steps = stored(edges.select("id").join(follow, "id", "left")
                   .select("id", F.coalesce("ahead", "id").alias("ahead"),
                           F.expr("if(ahead is null, 0L, 1L)").alias("steps"),
                           F.expr("ahead is not null").alias("moving")), "paths")
    moving, before = steps.where("moving").count(), -1
    while moving not in (0, before):
        further = steps.select(F.col("id").alias("ahead"), F.col("ahead").alias("end"),
                               F.col("steps").alias("more"))
        steps = stored(steps.drop("moving").join(further, "ahead")
                       .selectExpr("id", "end as ahead", "steps + more as steps", "more > 0 as moving"), "paths")
        before, moving = moving, steps.where("moving").count()
    length = steps.groupBy("ahead").agg((F.max(F.expr("if(moving, 0, steps)")) + 3).alias("passage_words"))
    return edges.join(steps, "id").join(length, "ahead").select("w1", "w2", "w3", "passage_words")


def collocations(docs: DataFrame, least: int = 10, share: int = 50, top: int = 2000,
                 lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most exclusively.

    Texts are compared with A-Z in lower case and split at ``MARKS`` and line breaks into pieces,
    those at spaces and tabs into words.  A phrase has two or three words and occurs ``a >= least`` times.
    Cut in two, its parts occur ``l`` and ``r`` times, and its score is floor(1000000 a a / (l r)), for
    the cut with the lowest score, the first of equals.  A phrase is left out if a phrase of three words
    holds it in at least ``share`` percent of its occurrences.

    Returns ``lang, rank, phrase, a, l, r, n, score`` and ``passage_words``, the length of the
    unbranched passage that a phrase of three words lies on; ``n`` counts the language's words.  A null
    language counts as ``und``.  Null and empty texts hold nothing; other columns are not read.
    """
    counts = phrase_counts(docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"),
                                       F.col(text_column).alias("text")), least)
    edges = counts.where("w3 is not null").select("w1", "w2", "w3", "n")
    nodes = counts.where(f"w3 is null and w2 <> {ALL}").select("w1", "w2", "n")
    words = counts.where(f"w2 = {ALL}").select("w1", "n", "lang", "word")

    def word(i: int) -> DataFrame:
        return words.select(F.col("w1").alias(f"w{i}"), F.col("n").alias(f"n_w{i}"))

    inside = (edges.select("w1", "w2", "n").union(edges.select("w2", "w3", "n"))
              .groupBy("w1", "w2").agg(F.max("n").alias("longer")))
    pairs = (nodes.join(inside, ["w1", "w2"], "left")
             .where(f"longer is null or 100 * longer < {share} * n")
             .join(word(1), "w1").join(word(2), "w2")
             .select("w1", "w2", F.lit(None).cast("long").alias("w3"), F.col("n").alias("a"),
                     F.expr("array(struct(n_w1 as l, n_w2 as r))").alias("cuts"),
                     F.lit(2).cast("long").alias("passage_words")))
    triples = (edges.join(nodes.withColumnRenamed("n", "n_head"), ["w1", "w2"])
               .join(nodes.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"),
                                  F.col("n").alias("n_tail")), ["w2", "w3"])
               .join(word(1), "w1").join(word(3), "w3")
               .join(passages(edges, nodes), ["w1", "w2", "w3"])
               .select("w1", "w2", "w3", F.col("n").alias("a"),
                       F.expr("array(struct(n_w1 as l, n_tail as r), struct(n_head as l, n_w3 as r))").alias("cuts"),
                       "passage_words"))
    # Products pass 64 bits, so they are decimals without a fraction.
    score = """transform(cuts, (c, k) -> struct(
        (cast(1000000 * cast(a as decimal(16, 0)) * a as decimal(38, 0))
         div (cast(c.l as decimal(19, 0)) * c.r)) as score, k, c.l as l, c.r as r))"""
    scored = (pairs.unionByName(triples).withColumn("cut", F.array_min(F.expr(score)))
              .select("w1", "w2", "w3", "a", "cut.l", "cut.r", "cut.score", "passage_words"))

    named = scored.join(words.select("w1", "lang", F.col("word").alias("t1")), "w1")
    for i in (2, 3):
        other = words.select(F.col("w1").alias(f"w{i}"), F.col("word").alias(f"t{i}"))
        named = named.join(other, f"w{i}", "left")
    named = named.select("lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "a", "l", "r",
                         "score", "passage_words")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))  # first the best of each part, in parallel
    for keys in (["lang", part], ["lang"]):
        named = (named.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
                 .where(F.col("rank") <= top))
    totals = words.where("word is null").select("lang", "n")
    return named.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score",
                                             "passage_words")


def document_collocations(spark, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the whole documents table."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))

"""Interleaving sources so that every prefix of the corpus keeps their target weights."""

from __future__ import annotations

import json
import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The group of all sources without a weight of their own.
OTHER = "other sources"

#: The most slots that a cycle of the schedule may have; the driver plans them one by one.
LONGEST = 10_000

PHASES = ("array<struct<first: long, last: long, share: long, cycle: long, start: long, "
          "slots: array<long>>>")


def fair_cycle(shares: dict[str, int]) -> list[str]:
    """One cycle of the proportionally fair schedule, ``sum(shares)`` slots long.

    Block i of a source with weight w may not come before slot floor(i / w), its
    release, and must come before ceil((i + 1) / w), its deadline.  Of the released
    blocks the one with the earliest deadline comes first.  As the weights add up
    to 1, every deadline is met, and at any point each source is less than one
    block away from its exact share.
    """
    slots, done = sum(shares.values()), dict.fromkeys(shares, 0)
    order = []
    for now in range(slots):
        ready = [s for s in shares if done[s] < shares[s] and done[s] * slots // shares[s] <= now]
        best = min(ready, key=lambda s: (-(-(done[s] + 1) * slots // shares[s]), s))
        done[best] += 1
        order.append(best)
    return order


def fair_phases(blocks: dict[str, int], weights: dict[str, int]) -> dict[str, list[dict]]:
    """When each source's blocks come, as phases of repeated cycles.

    A phase ends when a source has no block left for its slot; the others go on
    by their weights among themselves.  There are at most as many phases as sources.
    """
    left = {s: n for s, n in blocks.items() if n}
    used, found, start = dict.fromkeys(left, 0), {s: [] for s in left}, 0
    while left:
        divisor = math.gcd(*(weights[s] for s in left))
        shares = {s: weights[s] // divisor for s in left}
        cycle = fair_cycle(shares)
        rounds = min(left[s] // shares[s] for s in left)
        taken = {s: rounds * shares[s] for s in left}
        length = rounds * len(cycle)
        for source in cycle:
            if taken[source] == left[source]:
                break
            taken[source] += 1
            length += 1
        for s in left:
            slots = [i for i, source in enumerate(cycle) if source == s]
            found[s].append({"first": used[s], "last": used[s] + taken[s], "share": shares[s],
                             "cycle": len(cycle), "start": start, "slots": slots})
            used[s] += taken[s]
        start += length
        left = {s: left[s] - taken[s] for s in left if left[s] > taken[s]}
    return found


def whole_weights(weights: dict[str, float | int], rest: float | int) -> dict[str, int]:
    """The weights as whole numbers in the same proportions, to within a thousandth.

    Weights without a small common denominator are rounded to parts of ``LONGEST``.
    """
    exact = {s: Fraction(w).limit_denominator(1000) for s, w in {**weights, OTHER: rest}.items()}
    if any(w <= 0 for w in exact.values()):
        raise ValueError("weights must be above 0: a source without a share would lose its documents")
    scale = min(math.lcm(*(w.denominator for w in exact.values())), LONGEST / sum(exact.values()))
    return {s: max(1, round(w * scale)) for s, w in exact.items()}


def mix_sources(docs: DataFrame, weights: dict[str, float | int], rest: float | int,
                block: int = 16, seed: int = 0, id_column: str = "doc_id",
                source_column: str = "source") -> DataFrame:
    """Every document with its place in the mix: ``document, source_group, slot, place``.

    ``weights`` names sources and their relative weights; all other sources, null
    included, share the weight ``rest``.  Documents of a source come in an order
    drawn by ``seed``, in blocks of ``block`` documents.  ``slot`` is a block's turn, ``place``
    the document's rank in the mix; behind a source's last block, if that is short, ranks are
    left out.  Each document comes exactly once: a source that runs out ends, and the
    others keep their proportions.  ``document`` holds all columns of the row.

    A source is numbered in about sqrt(rows) parts at once, so a large one has no
    task of its own.  The driver sees one count per weighted source.
    """
    whole = whole_weights(weights, rest)
    named = F.col(source_column).cast("string")
    group = F.when(named.isin(list(weights)), named).otherwise(F.lit(OTHER))
    draw = F.xxhash64(F.lit(seed), F.col(id_column))
    counts = {r["g"]: r["count"] for r in docs.groupBy(group.alias("g")).count().collect()}
    parts = max(1, math.isqrt(sum(counts.values())))
    part = F.pmod(draw, F.lit(parts))

    sizes = docs.groupBy(group.alias("source_group"), part.alias("part")).count()
    before = sizes.selectExpr("source_group", "part", "sum(count) over (partition by source_group "
                              "order by part rows unbounded preceding) - count as before")
    phases = fair_phases({s: -(-n // block) for s, n in counts.items()}, whole)
    schedule = docs.sparkSession.range(1).select(F.explode(F.from_json(
        F.lit(json.dumps(phases)), f"map<string, {PHASES}>")).alias("source_group", "phases"))

    rows = docs.select(F.struct("*").alias("document"), group.alias("source_group"),
                       part.alias("part"), draw.alias("draw"), F.col(id_column).alias("id"))
    return (rows.selectExpr("document", "source_group", "part", "row_number() over (partition by "
                            "source_group, part order by draw, id) - 1 as nth")
            .join(before, ["source_group", "part"])
            .join(F.broadcast(schedule), "source_group")  # one row per weighted source
            .withColumn("nth", F.col("before") + F.col("nth"))
            .withColumn("b", F.expr(f"nth div {block}"))
            .withColumn("p", F.expr("filter(phases, p -> p.first <= b and b < p.last)[0]"))
            .withColumn("slot", F.expr("p.start + (b - p.first) div p.share * p.cycle"
                                       " + p.slots[cast((b - p.first) % p.share as int)]"))
            .select("document", "source_group", "slot",
                    F.expr(f"slot * {block} + nth % {block}").alias("place")))


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The documents of `mix_sources`, sorted by place over all partitions."""
    return mixed.sort("place").select("document.*")


#: Target weights: the largest source is held to 15 in 100, the others are near even.
WEIGHTS = {"src0": 15, **{f"src{i}": 4 for i in range(1, 20)}}
REST = 9


def mixed_documents(spark, root: str) -> DataFrame:
    """The whole documents table with every document's place in the mix of its sources."""
    found = mix_sources(spark.read.parquet(f"{root}/documents.parquet"), WEIGHTS, REST)
    return found.select("document.*", "source_group", "slot", "place")

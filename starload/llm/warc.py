"""WARC archives of web pages, and audits that find damaged records by comparing hash trees.

A record's leaf is the hash of its place and bytes.  The first level of nodes covers ranges of
``SPAN`` bytes of an archive, each further level ``FANOUT`` ranges of the level below; a node is the
hash of what it covers, in order.  Two copies of an archive are equal if their roots are.  Where they
aren't, an audit descends into the nodes that differ and reads no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import stored

SPAN = 1 << 18
FANOUT = 16


def warc_records(pages: DataFrame, per_archive: int = 1000) -> DataFrame:
    """Pages as WARC response records: ``archive, offset, length, record_id, record``.

    An archive takes the pages of ``per_archive`` consecutive ids, in their order; ``offset`` is a
    record's first byte.  A null page is a record without content.  Rows with a null id are left out, and
    ids should be unique, as an archive is put together by one task.
    """
    content = "coalesce(html, '')"
    header = ("concat('WARC/1.0\\r\\nWARC-Type: response\\r\\nWARC-Record-ID: <urn:page:', page_id, "
              "'>\\r\\nWARC-Target-URI: ', coalesce(url, ''), '\\r\\nContent-Length: ', "
              f"octet_length({content}), '\\r\\n\\r\\n', {content}, '\\r\\n\\r\\n')")
    return (pages.where("page_id is not null")
            .selectExpr(f"page_id div {per_archive} as archive", "page_id as record_id",
                        f"{header} as record")
            .withColumn("length", F.octet_length("record").cast("long"))
            .selectExpr("archive", "sum(length) over (partition by archive order by record_id "
                        "rows unbounded preceding) - length as offset", "length", "record_id", "record"))


def leaves(records: DataFrame) -> DataFrame:
    """``archive, offset, record_id, hash`` of every record; null bytes count as none."""
    return records.select("archive", "offset", "record_id", F.sha2(F.concat_ws(
        "\n", "offset", "length", F.coalesce(F.col("record").cast("string"), F.lit(""))), 256).alias("hash"))


def _parents(nodes: DataFrame, place: str, width: int) -> DataFrame:
    """The nodes one level up: ``archive, node, hash``."""
    return (nodes.groupBy("archive", F.expr(f"{place} div {width}").alias("node"))
            .agg(F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(place, "hash"))),
                                                 lambda x: x["hash"]), ""), 256).alias("hash")))


def hash_tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """The tree of each archive: its leaves, then ``levels`` levels of nodes up to the roots."""
    tree = [stored(leaves(records), "leaves")]
    for level in range(levels):
        place, width = ("offset", SPAN) if level == 0 else ("node", FANOUT)
        tree.append(stored(_parents(tree[-1], place, width), "nodes"))
    return tree


def levels_for(*copies: DataFrame) -> int:
    """How many levels of nodes lead to a single root for the longest archive."""
    last = max(c.agg(F.max("offset")).first()[0] or 0 for c in copies)
    levels, nodes = 1, last // SPAN
    while nodes:
        levels, nodes = levels + 1, nodes // FANOUT
    return levels


def audit(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Records in which ``copy`` differs: ``archive, offset, record_id, state, expected, found``.

    Both tables hold ``archive, offset, length, record_id, record``.  ``state`` is ``changed``,
    ``missing`` from the copy or ``added`` to it; the hashes are null where there is no record.  Records at one
    offset of an archive count as one place each, by id.
    """
    levels = levels_for(original, copy)
    ours, theirs = hash_tree(original, levels), hash_tree(copy, levels)
    suspects = _differing(ours[-1], theirs[-1], ["archive", "node"]).select("archive", "node")
    for level in range(levels - 1, 0, -1):
        below = [_under(t[level], suspects, "node", FANOUT) for t in (ours, theirs)]
        suspects = stored(_differing(*below, ["archive", "node"]).select("archive", "node"), "suspects")
    below = [_under(t[0], suspects, "offset", SPAN) for t in (ours, theirs)]
    state = "case when found is null then 'missing' when expected is null then 'added' else 'changed' end"
    return (_differing(*below, ["archive", "offset", "record_id"])
            .select("archive", "offset", "record_id", F.expr(state).alias("state"), "expected", "found"))


def _under(nodes: DataFrame, suspects: DataFrame, place: str, width: int) -> DataFrame:
    """The nodes or leaves that suspected nodes cover."""
    parents = suspects.withColumnRenamed("node", "parent")
    return (nodes.withColumn("parent", F.expr(f"{place} div {width}"))
            .join(parents, ["archive", "parent"], "left_semi").drop("parent"))


def _differing(ours: DataFrame, theirs: DataFrame, key: list[str]) -> DataFrame:
    return (ours.withColumnRenamed("hash", "expected")
            .join(theirs.withColumnRenamed("hash", "found"), key, "full")
            .where("not (expected <=> found)"))

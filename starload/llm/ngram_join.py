"""Exact Jaccard self-join of texts on their word n-grams, by parity sketches.

Two sets of a and b members with a similarity of s percent differ in at most
D = (100 - s) (a + b) / (100 + s) members, and each differing member changes one part of a sketch.

1. A text's set is XOR-hashed into a parity sketch of P parts, where P is the power of two for its
   size band.  Texts near the end of a band get a second sketch, with the parts of the next band.
2. Pigeonhole: sketches of similar sets agree in at least P - D parts.  Put all parts in one fixed
   order, and the first D + 1 parts of both texts must have one in common.  The fullest parts come first,
   since those are least likely to agree by chance.  Texts that share such a part meet in a bucket.
3. `similar_sets` finds the links within buckets: the Hamming distance of whole sketches rules pairs
   out, full sets confirm the others.  No link is lost at any step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.parity import most_difference, parity_sketches
from starload.llm.similar_sets import DIGEST, similar_classes, sketches_differ_little, with_groups
from starload.llm.words import mix, shingles, slices
from starload.llm.workers import vectorizes
from starload.session import stored

#: Bits of a part, as a power of two.
PART_BITS = 10
#: Parts beyond the D + 1 that pigeonholing needs, so that the emptiest ones can be left aside.
ROOM = 1.25

SKETCH = "struct<n_shingles: long, low: long, high: long, parity: binary, parts: array<long>>"


def _level(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The power of two of parts for pairs whose larger set has the given size."""
    return np.ceil(np.log2(ROOM * (most_difference(percent, 2 * sizes) + 1))).astype(np.int64)


def _first_parts(hashes: np.ndarray, owner: np.ndarray, level: np.ndarray,
                 wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Set and key of the first ``wanted`` parts of each set's sketch with ``2 ** level`` parts.

    ``owner`` names the set of each hash.
    """
    parts = 1 << level
    begin = np.cumsum(parts) - parts
    part = begin[owner] + (hashes & (parts[owner] - 1).astype(np.uint64)).astype(np.int64)
    bit = (hashes >> level[owner].astype(np.uint64)) & np.uint64((1 << PART_BITS) - 1)
    place, flips = np.unique((part.astype(np.uint64) << np.uint64(PART_BITS)) | bit, return_counts=True)
    place = place[flips % 2 == 1]
    part = (place >> np.uint64(PART_BITS)).astype(np.int64)
    total = int(parts.sum())
    full, value = np.bincount(part, minlength=total), np.zeros(total, np.uint64)
    if len(part):
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        bits = mix((place & np.uint64((1 << PART_BITS) - 1)) + np.uint64(1))
        value[part[first]] = np.bitwise_xor.reduceat(bits, first)
    owner = np.repeat(np.arange(len(parts)), parts)
    number = np.arange(total) - begin[owner]
    key = mix(value + mix((number << 6 | level[owner]).astype(np.uint64), 1))
    order = np.lexsort((key, -full, owner))
    kept = order[number < np.minimum(wanted, parts)[owner]]
    return owner[kept], key[kept]


def _parts(h: np.ndarray, sizes: np.ndarray, percent: int) -> list[np.ndarray]:
    """The keys under which each set can meet every similar one."""
    largest = 100 * sizes // percent  # a partner
    wanted = most_difference(percent, sizes + largest) + 1
    low, high = _level(sizes, percent), _level(largest, percent)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    owners, keys = [], []
    for step in range(int((high - low).max(initial=0)) + 1):
        # Sets that may not differ at all are equal, and so of one class.
        now = np.flatnonzero((low + step <= high) & (wanted > 1))
        if len(now):
            own = np.full(len(sizes), -1)
            own[now] = np.arange(len(now))
            mine = own[owner] >= 0
            found, key = _first_parts(h[mine], own[owner[mine]], low[now] + step, wanted[now])
            owners.append(now[found])
            keys.append(key)
    if not keys:
        return [np.empty(0, np.int64)] * len(sizes)
    owners, keys = np.concatenate(owners), np.concatenate(keys).view(np.int64)
    order = np.argsort(owners, kind="stable")
    return np.split(keys[order], np.searchsorted(owners[order], np.arange(1, len(sizes))))


def sketch(n_words: int, percent: int):
    """A column function: text to set size, set digest, parity sketch and keys of sketch parts."""

    @vectorizes(SKETCH)
    def of(texts: pa.Array) -> pa.Array:
        rows = []
        for words in slices(texts, lower=True):
            text, h = shingles(words, n_words)
            n = words.per_text(text)
            full = np.flatnonzero(n)
            own = [{"n_shingles": 0, "low": 0, "high": 0, "parity": None, "parts": None}] * words.n_texts
            if len(h):
                first = (np.cumsum(n) - n)[full]
                low, high = (np.add.reduceat(mix(h, k), first).view(np.int64) for k in (1, 2))
                for row in zip(full, n[full], low, high, parity_sketches(h, n[full]),
                               _parts(h, n[full], percent), strict=True):
                    own[row[0]] = dict(zip(("n_shingles", "low", "high", "parity", "parts"), row[1:], strict=True))
            rows += own
        fields = [("n_shingles", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("parity", pa.binary()),
                  ("parts", pa.list_(pa.int64()))]
        return pa.array(rows, pa.struct(fields))

    return of


def similar_texts(docs: DataFrame, n_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Join texts whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id`` for every row; ``component_id`` is the smallest id
    reachable over links.  Words are compared with A-Z in lower case.  A text with fewer than
    ``n_words`` words has its whole sequence as its only n-gram.  Null and empty texts, and texts
    of white space, have an empty set and link with nothing.  Rows that share an id are
    one document with several texts.  Other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    sketched = stored(texts.select("doc_id", sketch(n_words, percent)("text").alias("s"))
                      .select("doc_id", "s.*"), "sketches")
    classes = stored(sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*DIGEST).agg(
        F.min("doc_id").alias("node"), F.first("parity").alias("parity"),
        F.first("parts").alias("parts")), "classes")
    nodes = classes.select("node", F.col("n_shingles").alias("n"), "parity")
    groups = similar_classes(classes.select(F.explode("parts").alias("bucket"), "node"), nodes, texts,
                             n_words, percent, sketches_differ_little(percent), "parity")
    return with_groups(sketched, classes, groups)


def similar_by_four_words(spark, root: str) -> DataFrame:
    """Groups of the whole documents table that share 85% of their 4-word shingles."""
    return similar_texts(spark.read.parquet(f"{root}/documents.parquet"), n_words=4, percent=85)

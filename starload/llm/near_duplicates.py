"""Near-duplicate documents: SetSketch registers find candidates, full sets confirm them.

1. Every document becomes the set of its distinct word shingles.  Documents with
   equal sets are one *class*, named by its smallest id, and only classes are compared.
2. A class gets ``BANDS * ROWS`` SetSketch registers: exponentially spaced, truncated
   logarithms of the smallest hash under as many exponential hash functions.  The
   registers of a union are the elementwise maxima (`merge_registers`), and equal
   registers grow likelier with the Jaccard similarity.
3. Classes that agree in a band of registers share a bucket.  `similar_sets` finds the links within
   buckets: registers estimate the similarity with a bucket's head by maximum likelihood, and full
   sets confirm what could reach the limit.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.parity import parity_sketches
from starload.llm.similar_sets import DIGEST, similar_classes, with_groups
from starload.llm.words import mix, shingles, slices
from starload.llm.workers import vectorizes
from starload.session import stored

ROWS = 4
#: Two sets of similarity 0.8 share no band in 4 cases of ten million.
BANDS = 28
REGISTERS = ROWS * BANDS
SPACING = 1.001
RATE = 20.0
LARGEST = 2**16 - 1

SKETCH = "struct<n_shingles: long, low: long, high: long, registers: binary, parity: binary>"


@cache
def _multipliers() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2**64, REGISTERS, dtype=np.uint64) | np.uint64(1)


def _registers(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers of consecutive sets of hashes that begin at ``first``."""
    smallest = np.empty((len(first), REGISTERS), np.uint32)
    for i, a in enumerate(_multipliers()):
        smallest[:, i] = np.minimum.reduceat(((hashes * a) >> np.uint64(32)).astype(np.uint32), first)
    exponential = -np.log1p(-(smallest + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SPACING)), 0, LARGEST).astype("<u2")


def merge_registers(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def sketch(n_words: int):
    """A column function: text to set size, set digest, registers and parity sketch (null for an empty set)."""

    @vectorizes(SKETCH)
    def of(texts: pa.Array) -> pa.Array:
        sizes, digests, registers, parity = [], [], [], []
        for words in slices(texts, lower=True):
            text, h = shingles(words, n_words)
            n = words.per_text(text)
            full = np.flatnonzero(n)
            first = (np.cumsum(n) - n)[full]
            digest = np.zeros((words.n_texts, 2), np.int64)
            rows, bits = ([None] * words.n_texts for _ in range(2))
            if len(h):
                for k in range(2):
                    digest[full, k] = np.add.reduceat(mix(h, k + 1), first).view(np.int64)
                for i, r, b in zip(full, _registers(h, first), parity_sketches(h, n[full]), strict=True):
                    rows[i], bits[i] = r.tobytes(), b
            sizes.append(n)
            digests.append(digest)
            registers += rows
            parity += bits
        digest = np.concatenate(digests)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(sizes)), pa.array(digest[:, 0].copy()),
             pa.array(digest[:, 1].copy()), pa.array(registers, pa.binary()), pa.array(parity, pa.binary())],
            ["n_shingles", "low", "high", "registers", "parity"])

    return of


def likeliest_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sets with known sizes.

    ``a`` and ``b`` hold registers by row.  A register of the first set is the
    larger with probability p(u - v J), of the second with p(v - u J), where u and
    v are the sets' shares of n_a + n_b and p(x) = -log_s(1 - x (s - 1) / s) for
    registers spaced by s; otherwise they are equal.
    """
    total = np.maximum(n_a + n_b, 1).astype(float)
    u, v = (n_a / total)[:, None], (n_b / total)[:, None]
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - more - less
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    p = lambda x: np.clip(-np.log1p(-np.clip(x, 0, 1) * (SPACING - 1) / SPACING) / np.log(SPACING),
                          1e-12, 1)
    up, down = p(u - v * j), p(v - u * j)
    score = more * np.log(up) + less * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-12, 1))
    return np.take_along_axis(j, score.argmax(1)[:, None], 1)[:, 0]


def _least_estimate(percent: int) -> float:
    """Four and a half standard errors below the limit: one true link in 300,000 falls short."""
    j = percent / 100
    return j - 4.5 * (j * (1 - j) / REGISTERS) ** 0.5


def _matrix(registers: pa.Array | list) -> np.ndarray:
    rows = registers.to_pylist() if isinstance(registers, pa.Array) else registers
    return np.frombuffer(b"".join(rows), "<u2").reshape(-1, REGISTERS)


def _could_link(percent: int):
    @vectorizes("boolean")
    def of(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        if not len(a):
            return pa.array([], pa.bool_())
        return pa.array(likeliest_similarity(_matrix(a), _matrix(b), n_a.to_numpy(), n_b.to_numpy())
                        >= _least_estimate(percent))

    return of


def _bands() -> Column:
    """One bucket key for each band of registers."""
    return F.expr(f"transform(sequence(0, {BANDS - 1}), i -> "
                  f"xxhash64(i, substring(registers, i * {2 * ROWS} + 1, {2 * ROWS})))")


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row.
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    that document.  Words are compared with A-Z in lower case.  A text with fewer
    than ``n_words`` words has its whole sequence as its only shingle.  Null and
    empty texts, and texts of white space, have an empty set, link with nothing and are kept.  Rows that share an id are
    one document with several texts.  Other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    sketched = stored(texts.select("doc_id", sketch(n_words)("text").alias("s")).select("doc_id", "s.*"),
                      "sketches")
    classes = stored(sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*DIGEST).agg(
        F.min("doc_id").alias("node"), F.first("registers").alias("registers"),
        F.first("parity").alias("parity")), "classes")
    nodes = classes.select("node", F.col("n_shingles").alias("n"), "registers", "parity")
    groups = similar_classes(classes.select(F.explode(_bands()).alias("bucket"), "node"), nodes, texts,
                             n_words, percent, _could_link(percent), "registers")
    return with_groups(sketched, classes, groups).withColumn(
        "kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))


def near_duplicates_by_word_pairs(spark, root: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table on 2-word shingles at 0.8."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), n_words=2, percent=80)

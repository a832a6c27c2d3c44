"""Byte-level BPE encoding and decoding of whole texts.

A text is first cut into pre-tokens by a split pattern; each is then encoded on its own.  Texts longer than ``CHUNK`` characters are cut
into overlapping chunks, which are pre-tokenised in parallel.  A chunk may begin inside a
pre-token.  But the pattern looks only ahead: once a chunk's boundaries meet one of the
chunk before it, both continue alike.  At the first common boundary in the overlap the two are
stitched, and the pre-tokens between two stitches are encoded.  Where an overlap has no common
boundary, as within a very long word, the chunks are joined and cut as one text.

Token ids are packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.workers import vectorized

#: How GPT-2 and many later tokenizers cut text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern looks at most so many characters beyond the first of a match, or one beyond its last.
REACH = 3
CHUNK = 1 << 15
OVERLAP = 1 << 9
#: The library's own cutting fails on white space of several hundred thousand characters.
SAFE = 1 << 17


def read_ranks(path: str) -> bytes:
    """The content of a rank file: per line, a token's bytes in base64 and its id."""
    with open(path, "rb") as file:
        return file.read()


class Codec:
    """Encodes pre-tokens and decodes ids."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.pattern = regex.compile(PATTERN)

    def boundaries(self, text: str) -> list[int]:
        """The boundaries of pre-tokens that what follows ``text`` can't move."""
        found = [0]
        for match in self.pattern.finditer(text):
            if max(match.start() + REACH, match.end() + 1) > len(text):
                break
            found.append(match.end())
        return found

    def encode(self, text: str) -> bytes:
        """The packed ids of a text that begins at a boundary and ends where the whole text does."""
        if len(text) <= SAFE:
            return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()
        pieces = (self.encoding._encode_single_piece(m[0]) for m in self.pattern.finditer(text))
        return b"".join([np.array(ids, "<u4").tobytes() for ids in pieces])

    def encode_chunks(self, chunks: list[tuple[str, list[int]]], size: int) -> bytes:
        """The packed ids of a text given as chunks that begin ``size`` characters apart, each with its
        boundaries."""
        found = []
        text, cuts = chunks[0]
        for n, (following, own) in enumerate(chunks[1:], 1):
            trusted = set(cuts)
            stitch = next((c for c in own if c + size in trusted), None)
            if stitch is None:
                text = text[:size] + "".join(t[:size] for t, _ in chunks[n:-1]) + chunks[-1][0]
                break
            found.append(self.encode_pieces(text, [c for c in cuts if c <= stitch + size]))
            text, cuts = following, [c for c in own if c >= stitch]
        found.append(self.encode(text[cuts[0]:]))
        return b"".join(found)

    def encode_pieces(self, text: str, cuts: list[int]) -> bytes:
        pieces = (text[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))
        return b"".join([self.encode(piece) for piece in pieces])

    def decode(self, ids: bytes) -> bytes:
        """The tokens' bytes, one after the other; single ids need not be valid UTF-8."""
        return self.encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> Codec:
    """A worker's codec, which keeps its tables between batches."""
    return Codec(ranks)


ENCODED = "struct<ids: binary, exact: boolean>"


def _encoded(own: Codec, ids: list[bytes], texts: Iterable[str], confirm: bool) -> pa.Array:
    exact = ([own.decode(i) == t.encode() for i, t in zip(ids, texts, strict=True)] if confirm
             else [None] * len(ids))
    return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(exact, pa.bool_())],
                                      ["ids", "exact"])


def encoded(text: str, ranks: bytes, confirm: bool = False) -> Column:
    """``ids, exact`` of a text column: its packed ids, none for null, and, to ``confirm`` them,
    whether they decode to the text."""

    def encode(texts: pa.Array) -> pa.Array:
        own = codec(ranks)
        return _encoded(own, [own.encode(t.as_py() or "") for t in texts],
                        (t.as_py() or "" for t in texts), confirm)

    return vectorized(encode, ENCODED)(text)


def decoded(ids: str, ranks: bytes) -> Column:
    """The bytes that a column of packed ids stands for; null for null."""

    def decode(rows: pa.Array) -> pa.Array:
        own = codec(ranks)
        return pa.array([None if r.as_py() is None else own.decode(r.as_py()) for r in rows], pa.binary())

    return vectorized(decode, "binary")(ids)


def encode_documents(docs: DataFrame, ranks: bytes, text_column: str = "text",
                     chunk: int = CHUNK, overlap: int = OVERLAP, confirm: bool = False) -> DataFrame:
    """``document, ids, exact`` for every row: all its columns, and the packed ids of its whole text.

    With ``confirm``, ``exact`` says whether the ids decode to the text; otherwise it is null.

    Null and empty texts have no ids.  What looks like a special token is ordinary text.  Only texts
    longer than ``chunk`` characters are shuffled; equal ones are encoded once.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col(text_column).alias("text"))
    long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = rows.where(~long).select("document", encoded("text", ranks, confirm).alias("e"))
    keyed = rows.where(long).withColumn("key", F.sha2("text", 256))
    in_chunks = _encoded_in_chunks(keyed.select("key", "text"), ranks, chunk, overlap, confirm)
    return short.unionByName(keyed.join(in_chunks, "key").select("document", "e")).select("document", "e.*")


def _encoded_in_chunks(texts: DataFrame, ranks: bytes, chunk: int, overlap: int,
                       confirm: bool) -> DataFrame:
    """``key, e`` of long texts, where ``e`` is as by `encoded`."""

    def cut(pieces: pa.Array) -> pa.Array:
        own = codec(ranks)
        return pa.array([own.boundaries(p.as_py()) for p in pieces], pa.list_(pa.int32()))

    def stitch(rows: pa.Array) -> pa.Array:
        own = codec(ranks)
        ids = [own.encode_chunks([(c["piece"], c["cuts"]) for c in r.as_py()], chunk) for r in rows]
        whole = ("".join(c["piece"][:chunk] for c in r.as_py()) for r in rows)
        return _encoded(own, ids, whole, confirm)

    pieces = F.posexplode(F.expr(f"transform(sequence(0, length(text) - 1, {chunk}), "
                                 f"s -> substring(text, s + 1, {chunk + overlap}))"))
    return (texts.select("key", pieces.alias("nth", "piece"))
            .withColumn("cuts", vectorized(cut, "array<int>")("piece"))
            .groupBy("key").agg(F.sort_array(F.collect_set(F.struct("nth", "piece", "cuts"))).alias("chunks"))
            .select("key", vectorized(stitch, ENCODED)("chunks").alias("e")))


def document_token_ids(spark, root: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of the token ids, and of the bytes decoded from them, of the whole documents table.

    ``ranks_path`` defaults to the 50,000 ranks in the folder ``TOKENIZER_DIR``.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = encode_documents(spark.read.parquet(f"{root}/documents.parquet"), ranks)
    return found.select("document.doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(decoded("ids", ranks), 256).alias("decoded_sha256"))

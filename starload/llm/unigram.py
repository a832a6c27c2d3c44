"""Token counts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.workers import vectorized

SPACE = "▁"
#: An unknown character scores this much less than the vocabulary's worst piece.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a worker remembers.
REMEMBERED = 1 << 20


def read_vocabulary(path: str) -> tuple[tuple[str, float], ...]:
    """Pieces and scores of a SentencePiece model, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                         or model.is_unused(i)))


class PieceCounter:
    """Counts the pieces of the best segmentation of texts.

    The best segmentation has the highest sum of scores.  Between equal sums, each end position
    keeps the path whose last piece begins first, as unigram tokenizers do.  A character that no
    one-character piece covers may stand alone as unknown and then counts one token for each of its
    UTF-8 bytes.
    """

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        # Where no piece reaches over a place, every segmentation is cut there, so the stretches
        # between such places can be counted, and remembered, one by one.
        inner = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in vocabulary)
        alone = "".join(c for c in "\n\r\t" if not any(c in piece for piece, _ in vocabulary))
        own = f"[{re.escape(alone)}]|" if alone else ""
        self.stretches = re.compile("(?s).+" if inner else
                                    f"{own}{SPACE}*[^{SPACE}{re.escape(alone)}]+|{SPACE}+")
        self.known: dict[str, tuple[int, float]] = {}

    def count(self, text: str) -> tuple[int, float]:
        """Number of pieces and score of a text; spaces become marks, one is put in front."""
        if not text:
            return 0, 0.0
        pieces, score, known = 0, 0.0, self.known
        for stretch in self.stretches.findall(SPACE + text.replace(" ", SPACE)):
            found = known.get(stretch)
            if found is None:
                found = self.best(stretch)
                if len(known) >= REMEMBERED:
                    known.clear()
                if len(stretch) <= 64:
                    known[stretch] = found
            pieces += found[0]
            score += found[1]
        return pieces, score

    def best(self, text: str) -> tuple[int, float]:
        """The Viterbi recursion over end positions; it carries only score and count."""
        if not self.single.issuperset(text):
            return self.best_with_unknown(text)
        scores, counts = [0.0] + [float("-inf")] * len(text), [0] * (len(text) + 1)
        for last, (length, score) in self.automaton.iter(text):  # by end, the longest match first
            end = last + 1
            total = scores[end - length] + score
            if total > scores[end]:
                scores[end] = total
                counts[end] = counts[end - length] + 1
        return counts[-1], scores[-1]

    def best_with_unknown(self, text: str) -> tuple[int, float]:
        """The same, where characters may have to stand alone as unknown."""
        scores, counts = [0.0], [0]
        matches = self.automaton.iter(text)
        match = next(matches, None)
        for end, char in enumerate(text):
            best, pieces, single = None, 0, False
            while match is not None and match[0] == end:
                length, score = match[1]
                total = scores[end + 1 - length] + score
                if best is None or total > best:
                    best, pieces = total, counts[end + 1 - length] + 1
                single = single or length == 1
                match = next(matches, None)
            if not single and (best is None or scores[end] + self.unknown > best):
                best, pieces = scores[end] + self.unknown, counts[end] + len(char.encode())
            scores.append(best)
            counts.append(pieces)
        return counts[-1], scores[-1]


@lru_cache(maxsize=2)
def counter(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounter:
    """A worker's counter, which keeps its automaton and known words between batches."""
    return PieceCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: tuple[tuple[str, float], ...], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id, n_tokens, score`` of every text; null and empty texts have no token."""

    def count(texts: pa.Array) -> pa.Array:
        own = counter(vocabulary)
        found = [own.count(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in found], pa.int64()),
                                           pa.array([s for _, s in found], pa.float64())],
                                          ["n_tokens", "score"])

    counted = vectorized(count, "struct<n_tokens: long, score: double>")(text_column)
    return docs.select(F.col(id_column).alias("doc_id"), counted.alias("c")).select("doc_id", "c.*")


def document_token_counts(spark, root: str, model: str | None = None) -> DataFrame:
    """Token counts of the whole documents table; ``model`` defaults to the 32,000 pieces in
    the folder ``TOKENIZER_DIR``."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), read_vocabulary(model))

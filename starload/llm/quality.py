"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Every rule rejects a document when one measure of its text, in thousandths,
exceeds a cutoff.  The cutoffs of all rules tighten together, in fixed proportions, so
one level states them all.  It is chosen on documents labelled as good, separately
in every stratum (by default, language): starting from the most lenient level
and becoming stricter, each is accepted as long as an exact binomial test shows,
at the given confidence, that all rules together reject at most the allowed share of good
documents.  Testing in this fixed order needs no correction; testing several strata
does, so the error probability is divided by their number (Bonferroni).  A stratum
with too few labels gets no cutoffs: with the default limits and four strata, under 217.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.words import Words, slices
from starload.llm.workers import find_package, vectorized
from starload.session import stored

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_capitals")
#: The measures that rules compare with cutoffs, in thousandths.
RULES = {
    "symbols": "n_symbols * 1000 div greatest(word_chars, 1)",
    "capitals": "n_capitals * 1000 div greatest(word_chars, 1)",
    "repeated words": "n_repeat_words * 1000 div greatest(n_words, 1)",
    "repeated lines": "n_dup_lines * 1000 div greatest(n_lines, 1)",
}
#: A rule's cutoff at level 1.  Good texts repeat words and lines far more than they use symbols.
SCALES = {"symbols": 1, "capitals": 2, "repeated words": 10, "repeated lines": 10}
#: The rules reject a document at every level below this one.
LEVEL = "greatest({})".format(", ".join(
    f"({value} + {SCALES[name] - 1}) div {SCALES[name]}" for name, value in RULES.items()))
STEP = 10

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A"):ord("Z") + 1] = True


def _repeated_words(words: Words) -> np.ndarray:
    """By text, the words that lie in a 3-word window found twice or more in it."""
    start, h = words.windows(3)
    order = np.lexsort((h, words.text[start]))
    text, h = words.text[start][order], h[order]
    same = (text[1:] == text[:-1]) & (h[1:] == h[:-1])
    twice = np.zeros(len(h), bool)
    twice[1:] |= same
    twice[:-1] |= same
    covered = np.zeros(len(words.hash), bool)
    for i in range(3):
        covered[start[order[twice]] + i] = True
    return words.per_text(words.text[covered])


def _lines(text: str | None) -> tuple[int, int]:
    """Lines with a word, and those of them equal to an earlier line."""
    seen, n, repeated = set(), 0, 0
    for line in (text or "").split("\n"):
        if line in seen:
            n += 1
            repeated += 1
        elif line.strip(WHITE_SPACE):
            n += 1
            seen.add(line)
    return n, repeated


def measures(texts: pa.Array) -> pa.Array:
    """The counts in ``MEASURES`` of every text; a null text has none of anything."""
    found = {m: [np.empty(0, np.int64)] for m in MEASURES}
    for words in slices(texts):
        def chars(mask: np.ndarray, w: Words = words) -> np.ndarray:
            total = np.append(0, np.cumsum(mask, dtype=np.int64))
            return total[w.offsets[1:]] - total[w.offsets[:-1]]

        white = np.isin(words.data, np.frombuffer(WHITE_SPACE.encode(), np.uint8))
        found["n_words"].append(words.per_text(words.text))
        found["word_chars"].append(chars(~white & (words.data & 0xC0 != 0x80)))
        found["n_symbols"].append(chars(_SYMBOL[words.data]))
        found["n_capitals"].append(chars(_CAPITAL[words.data]))
        found["n_repeat_words"].append(_repeated_words(words))
    lines = np.array([_lines(t.as_py()) for t in texts], np.int64).reshape(-1, 2)
    found["n_lines"], found["n_dup_lines"] = [lines[:, 0]], [lines[:, 1]]
    return pa.StructArray.from_arrays(
        [pa.array(np.ascontiguousarray(np.concatenate(found[m]))) for m in MEASURES], list(MEASURES))


def measured_text(column: str) -> Column:
    """`measures` of a text column, as a struct column."""
    return vectorized(measures, "struct<" + ", ".join(f"{m}: long" for m in MEASURES) + ">")(column)


def at_most(k: int, n: int, p: float) -> float:
    """The exact probability of ``k`` or fewer successes in ``n`` trials of probability ``p``."""
    if k >= n:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    total = term
    while k > 0 and term > total * 1e-17:
        term *= k * (1 - p) / ((n - k + 1) * p)
        total += term
        k -= 1
    return min(total, 1.0)


def strictest_cutoff(values: np.ndarray, counts: np.ndarray, share: float,
                     error: float) -> int | None:
    """The strictest cutoff proven to reject at most ``share``, from a histogram of good documents."""
    n, best = int(counts.sum()), None
    for cutoff in range(1000 - STEP, -1, -STEP):
        k = int(counts[values > cutoff].sum())
        if k > n * share or at_most(k, n, share) > error:
            break
        best = cutoff
    return best


def _base_failed() -> Column:
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


def learn_cutoffs(measured: DataFrame, labels: DataFrame, false_rejections: float = 0.02,
                  error: float = 0.05) -> DataFrame:
    """One row per stratum: ``stratum, cutoff``, the strictest level proven for all rules.

    ``measured`` holds ``doc_id, stratum`` and the measures; ``labels`` holds
    ``doc_id, quality``, 1 for good.  An id labelled both ways is not good.  With
    probability ``1 - error``, in every stratum at once, all rules together reject
    at most the share ``false_rejections`` of the good documents that pass the base rules.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    counts = stored(measured.where(~_base_failed()).join(good, "doc_id", "left_semi")
                    .groupBy("stratum", F.expr(LEVEL).alias("level")).count(), "level-counts")
    strata = max(1, counts.select("stratum").distinct().count())

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        cutoff = strictest_cutoff(rows["level"].to_numpy(), rows["count"].to_numpy(),
                                  false_rejections, error / strata)
        return pd.DataFrame({"stratum": [key[0]], "cutoff": pd.array([cutoff], "Int64")})

    find_package()
    return (counts.groupBy("stratum").applyInPandas(choose, "stratum string, cutoff long")
            .where("cutoff is not null"))


def _verdict() -> Column:
    return ~(_base_failed() | F.expr(f"coalesce({LEVEL} > cutoff, false)"))


def _measured(docs: DataFrame, id_column: str, text_column: str, stratum_column: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("doc_id"),
                       F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"),
                       measured_text(text_column).alias("m")).select("doc_id", "stratum", "m.*")


def quality_verdicts(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text", stratum_column: str = "lang", **limits) -> DataFrame:
    """Measures and verdict of every document: ``doc_id``, ``MEASURES``, ``base_failed``, ``kept``.

    A text under 50 words, or with more than half of its words in repeated 3-word
    windows, fails the base rules; so null and empty texts do.  The others are kept unless a learnt
    cutoff of their stratum rejects them.  A null stratum is one of its own.
    """
    measured = stored(_measured(docs, id_column, text_column, stratum_column), "measures")
    cutoffs = stored(learn_cutoffs(measured, labels, **limits), "cutoffs")
    return (measured.join(cutoffs, "stratum", "left")
            .select("doc_id", *MEASURES, _base_failed().alias("base_failed"), _verdict().alias("kept")))


def keep_good(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
              text_column: str = "text", stratum_column: str = "lang", **limits) -> DataFrame:
    """The documents that `quality_verdicts` keeps, with their own columns.

    Texts are measured a second time with the cutoffs at hand, which costs less than
    a shuffle of all texts.
    """
    measured = stored(_measured(docs, id_column, text_column, stratum_column), "measures")
    cutoffs = stored(learn_cutoffs(measured, labels, **limits), "cutoffs")
    whole = docs.select(
        F.struct("*").alias("document"), measured_text(text_column).alias("m"),
        F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"))
    return (whole.select("document", "stratum", "m.*").join(cutoffs, "stratum", "left")
            .where(_verdict()).select("document.*"))


def document_quality(spark, root: str) -> DataFrame:
    """Quality verdicts of the whole documents table, with cutoffs learnt on its labels."""
    return quality_verdicts(spark.read.parquet(f"{root}/documents.parquet"),
                            spark.read.parquet(f"{root}/labels.parquet"))

"""Corpus operators on texts, against plain Python versions on small rows made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from starload.llm import byte_bpe, quality, unigram
from starload.llm.boilerplate import drop_boilerplate_lines
from starload.llm.licenses import TEMPLATES, find_licenses, license_templates
from starload.llm.near_duplicates import near_duplicates
from starload.session import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "One TWO", "a\xa0b   é", "x" * 5000, "\U0001f600 \x1c ''s  'll\n\n a"]


def shingles(text, n):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    if 0 < len(words) < n:
        return {tuple(words)}
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def groups(texts, n, percent):
    sets, parent = {i: shingles(t, n) for i, t in texts}, {i: i for i, _ in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if j < i and both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, n):
    draw = np.random.default_rng(3)
    texts = list(enumerate(ODD)) + [(8, "one"), (9, "two ONE")]
    for family in range(12):  # made-up texts with copies that differ ever more
        words = [f"w{x}" for x in draw.integers(0, 400, 60)]
        for copy in range(12):
            texts.append((len(texts), " ".join(words)))
            for at in draw.integers(0, 60, 1 + family % 3):
                words[at] = f"w{draw.integers(0, 400)}"
    docs = spark.createDataFrame([(i, t, "other") for i, t in texts], "doc_id long, text string, node string")
    found = {r[0]: tuple(r)[1:] for r in near_duplicates(docs, n, 80).collect()}
    assert found == groups(texts, n, 80)


def test_empty_texts_under_shared_ids_link_nothing(spark):
    words = [f"w{i}" for i in range(60)]
    other = [f"x{i}" if i % 12 == 5 else w for i, w in enumerate(words)]  # similarity 49 / 69
    rows = [(i, t) for i, text in enumerate([words, other]) for t in (" ".join(text), None, "")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2, 80).collect()
    assert len(found) == 6 and all(r["component_id"] == r["doc_id"] and r["kept"] for r in found)


def test_near_duplicates_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0


def test_boilerplate_counts_pages_of_a_site_and_distinct_texts_once(spark):
    rows = [(i, f" Menu \nunique {i}\n\nend", "a") for i in range(20)]
    rows += [(100 + i, "copy one\ncopy two", "a") for i in range(20)]  # one text, many times
    rows += [(200, "Menu\nelsewhere", "b"), (201, None, "a"), (202, "Menu", None), (203, "Menu\nend", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string").withColumn("body", F.lit(1))
    found = {r["doc_id"]: r["text"] for r in drop_boilerplate_lines(
        docs, ratio=0.5, least_pages=3, site_column="site").collect()}
    assert found == {**{i: f"unique {i}\n" for i in range(20)}, **{100 + i: "copy one\ncopy two" for i in range(20)},
                     200: "Menu\nelsewhere", 201: None, 202: "Menu", 203: "Menu\nend"}


def test_near_copies_of_a_page_keep_the_lines_they_share(spark):
    # Made-up pages: 60 own ones, and 40 copies of one page with a word changed in a line of each.
    own = ["The menu\n" + "\n".join(f"own line {i} {k}" for k in range(8)) for i in range(60)]
    copies = ["The menu\n" + "\n".join(f"copied line {k}" + f" but {i}" * (k == i % 9) for k in range(9)) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(own + copies)], "doc_id long, text string, source string")
    found = {r["doc_id"]: r["text"] for r in drop_boilerplate_lines(docs, ratio=0.1, least_pages=3).collect()}
    assert found == {i: t.removeprefix("The menu\n") for i, t in enumerate(own + copies)}


def test_lines_within_code_stay(spark):
    # Made-up site: 10 pages of code among 200, all with a menu.
    code = "\n".join(f"int f{{0}}_{k}() {{{{\n  if (x{{0}} == {k}) {{{{\n    return null;\n  }}}}\n}}}}" for k in range(6))
    texts = [code.format(i) if i < 10 else f"own text {i}\nmore of text {i}" for i in range(200)]
    docs = spark.createDataFrame([(i, f"Menu\n{t}\nAbout us", "a") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string")
    assert {r["doc_id"]: r["text"] for r in drop_boilerplate_lines(docs).collect()} == dict(enumerate(texts))


def test_each_header_of_a_site_in_several_languages_is_boilerplate(spark):
    # Made-up site: every header and footer is on 4 in 100 pages; a small site has one menu.
    frames = [("Home and news", "All about us"), ("Startseite und Neues", "Über uns"), ("Accueil", "À propos de nous")]
    rows = [(i, f"own text {i}\nmore of text {i}", "a", frames[i % 25] if i % 25 < 3 else None) for i in range(200)]
    rows += [(1000 + i, f"own text {i}\nmore of text {i}", "b", ("Menu", "End")) for i in range(4)]
    docs = spark.createDataFrame([(i, "\n".join([f[0], t, f[1]]) if f else t, s) for i, t, s, f in rows],
                                 "doc_id long, text string, source string")
    found = {r["doc_id"]: r["text"] for r in drop_boilerplate_lines(docs).collect()}
    assert found == {i: t for i, t, _, _ in rows}


def test_measures_equal_plain_counts():
    texts = ODD + ["a b c a b c d", "x\ny z\nx\n \n \nx", "A #1 | É\n" * 3]
    import pyarrow as pa
    for text, got in zip(texts, quality.measures(pa.array(texts)).to_pylist(), strict=True):
        words, lines = WORD.findall(text or ""), (text or "").split("\n")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        many = {w for w, n in Counter(windows).items() if n > 1}
        assert got == {
            "n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": sum(1 for i, line in enumerate(lines) if WORD.search(line) and line in lines[:i]),
            "n_repeat_words": len({i + k for i, w in enumerate(windows) if w in many for k in range(3)}),
            "n_lines": sum(1 for line in lines if WORD.search(line)),
            "n_capitals": len(re.findall("[A-Z]", text or ""))}


def test_cutoffs_are_proven_and_need_enough_labels():
    values, counts = np.array([0, 100, 900]), np.array([5000, 10, 3])
    cutoff = quality.strictest_cutoff(values, counts, share=0.01, error=0.01)
    assert cutoff == 0
    assert quality.at_most(13, 5013, 0.01) <= 0.01
    assert quality.strictest_cutoff(values, counts, share=0.001, error=0.01) == 900
    assert quality.strictest_cutoff(np.array([0]), np.array([50]), 0.01, 0.01) is None
    assert quality.at_most(1, 3, 0.5) == pytest.approx(0.5)


def test_quality_keeps_columns_and_rejects_what_only_bad_documents_have(spark):
    good, shouting = " ".join(f"w{i}" for i in range(60)), " ".join(f"W{i}ABC" for i in range(60))
    rows = [(i, good, "en") for i in range(3000)] + [(5000 + i, shouting, "en") for i in range(50)]
    docs = spark.createDataFrame([*rows, (9000, shouting, None), (9001, None, "en")],
                                 "doc_id long, text string, lang string").withColumn("cutoffs", F.lit(7))
    labels = docs.select("doc_id", (F.col("doc_id") < 5000).cast("int").alias("quality"))
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r[0] for r in kept.select("doc_id").collect()} == {*range(3000), 9000}


def test_a_few_hundred_labels_suffice_for_cutoffs_in_every_language(spark):
    # Made-up texts: some good ones repeat lines, bad ones hold symbols.
    good, lines = " ".join(f"w{i}" for i in range(60)), "\n".join(f"a{i % 45} b{i % 45} c" for i in range(60))
    bad = " ".join(f"w{i}#" if i % 3 == 0 else f"w{i}" for i in range(60))
    rows = [(1000 * n + i, bad if i >= 300 else lines if i < 3 else good, lang)
            for n, lang in enumerate(("de", "en", "es", "fr")) for i in range(320)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 1000 < 300).cast("int").alias("quality"))
    kept = {r[0] for r in quality.keep_good(docs, labels).select("doc_id").collect()}
    assert kept == {1000 * n + i for n in range(4) for i in range(300)}


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_very_long_white_space_is_encoded(ranks):
    codec = byte_bpe.Codec(ranks)
    for text in ("a" + " " * 2_000_000 + "b's", "word  " * 40_000 + "\n\n" * 9):
        assert codec.decode(codec.encode(text)) == text.encode()
    assert codec.encode(text) == np.array(codec.encoding.encode_ordinary(text), "<u4").tobytes()


def test_encoding_in_chunks_equals_the_library_and_decodes_to_the_text(spark, ranks):
    texts = ODD + ["it's   a\n\n\n  test 'll " * 40, "word " * 90, "x" * 300 + " end", "  \n" * 100 + "a", "é" * 200]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "ids long, text string")
    found = byte_bpe.encode_documents(docs, ranks, chunk=50, overlap=12, confirm=True)
    rows = found.select("document.ids", F.col("ids").alias("packed"),
                        byte_bpe.decoded("ids", ranks).alias("bytes"), "exact").collect()
    library: tiktoken.Encoding = byte_bpe.codec(ranks).encoding
    assert sorted(r[0] for r in rows) == list(range(2 * len(texts)))
    for number, packed, decoded, exact in rows:
        text = texts[number % len(texts)] or ""
        assert np.frombuffer(packed, "<u4").tolist() == library.encode_ordinary(text)
        assert decoded == text.encode() and exact


def test_token_ids_keep_the_order_of_the_source_mix(spark):
    docs = spark.range(400).selectExpr("id as doc_id", "repeat('some words ', if(id % 40 = 0, 4000, 5)) as text",
                                       "concat('src', id % 3) as source", "'en' as lang")
    mixed = stored(corpus_pipeline.mixed_sources(spark, docs, ""), "mix")
    found = stored(corpus_pipeline.token_ids(spark, mixed, ""), "ids")
    order = [r[0] for r in mixed.orderBy("place").select("doc_id").collect()]
    assert [r[0] for r in found.orderBy("place").select("doc_id").collect()] == order
    rows = found.select("_metadata.file_name", "_metadata.row_index", "doc_id").collect()
    assert [r.doc_id for r in sorted(rows)] == order


def test_token_counts_equal_a_unigram_tokenizer(spark):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece_model_pb2.ModelProto.FromString(open(path, "rb").read())
    model.trainer_spec.model_type = 1  # the same pieces and scores, searched as a unigram model
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = ODD[:6] + ODD[7:] + ["The  quick brown fox", "naïve — 你好 \n\tx", "aaaa bbbb  ", "unbelievable"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = unigram.count_tokens(docs, unigram.read_vocabulary(path))
    assert {r[0]: r[1] for r in found.collect()} == {
        i: len(tokenizer.encode(t or "")) for i, t in enumerate(texts)}


def test_best_segmentation_equals_all_segmentations():
    pieces = {"▁": -1.0, "a": -2.0, "b": -2.0, "ab": -4.0, "ba": -3.0, "▁a": -3.0, "aab": -5.0}
    counter = unigram.PieceCounter(tuple(pieces.items()))

    def scores(text):
        if not text:
            yield 0.0
        for n in range(1, len(text) + 1):
            own = pieces.get(text[:n], min(pieces.values()) - 10 if n == 1 else None)
            if own is not None:
                yield from (own + rest for rest in scores(text[n:]))

    for text in ("abab", "aabba", "ba ab", "acb"):
        assert counter.count(text)[1] == max(scores("▁" + text.replace(" ", "▁")))


def test_license_notices_are_found_by_line(spark):
    docs = spark.createDataFrame(
        [(1, "Some words stand before the notice.\n  RELEASED under the MIT license!\nmore"), (2, "Licensed under CC BY-NC 4.0."),
         (3, "This has nothing of the kind."), (4, None), (5, ""), (6, "Licensed\nunder the Apache License, Version 2.0.")],
        "doc_id long, text string").withColumn("n", F.lit(1))
    found = {(r.doc_id, r.line, r.license) for r in find_licenses(docs, license_templates(spark)).collect()}
    assert found == {(1, 1, "MIT"), (2, 0, "CC-BY-NC-4.0"), (6, -1, "Apache-2.0"), (6, 1, "Apache-2.0")}


def test_wrapped_embedded_and_whole_licenses_are_found(spark):
    notices = [(name, text) for name, text in TEMPLATES if len(text) > 1000]
    mit = dict(notices)["MIT"].replace("<year> <copyright holders>", "2020 Some Body")
    inside = "The tool is old. Released under the MIT License. It still works, and many people use it every day."
    wrapped = "one\ntwo words\nRedistribution and use in source and binary forms, with or\nwithout modification, are " \
              "permitted provided\nthat the following conditions are met:\n" + "and more text follows here\n" * 3 + " ".join(f"w{i}" for i in range(40))
    rows = [(100, mit), (101, inside), (102, wrapped), (103, "Text.\nAll rights reserved.")]
    docs = spark.createDataFrame(rows + [(i, t) for i, (_, t) in enumerate(notices)], "doc_id long, text string")
    found = {(r.doc_id, r.license): r.line for r in find_licenses(docs, license_templates(spark)).collect()}
    assert {(i, name) for i, (name, _) in enumerate(notices)} <= set(found)
    assert {k: v for k, v in found.items() if k[0] > 100} == {
        (101, "MIT"): 0, (102, "BSD-3-Clause"): 2, (103, "All rights reserved"): 1}
    assert (100, "MIT") in found

"""Licence notices found in texts by the Dice coefficient of their word bigrams."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.session import stored

#: Templates with more bigrams are compared with runs of words only.
LONGEST_LINE = 200
#: Public licence notices, and usual file headers, by licence.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                   "file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without "
            "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom "
            "the Software is furnished to do so, subject to the following conditions:"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or "
                "neighboring rights to this work."),
    ("All rights reserved", "All rights reserved."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                "the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation; either version 2 of "
                "the License, or (at your option) any later version."),
    *((path.stem, path.read_text()) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))),
]


def license_templates(spark: SparkSession) -> DataFrame:
    """``license, notice`` of the built-in notices."""
    return spark.range(1).select(F.explode(F.array(*(
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("notice"))
        for name, text in TEMPLATES))).alias("t")).select("t.*")


def _bigrams(column: str) -> str:
    """Distinct pairs of neighbouring words: runs of letters and digits in lower case."""
    words = f"array_remove(split(lower({column}), '[^\\\\p{{L}}\\\\p{{N}}]+'), '')"
    return (f"transform(array({words}), w -> array_distinct(zip_with(slice(w, 1, size(w) - 1), "
            f"slice(w, 2, size(w)), (a, b) -> concat(a, ' ', b))))[0]").replace(
                "slice(w, 1, size(w) - 1)", "slice(w, 1, greatest(size(w) - 1, 0))").replace(
                "slice(w, 2, size(w))", "slice(w, 2, greatest(size(w) - 1, 0))")


def _runs(docs: DataFrame, templates: DataFrame, percent: int) -> DataFrame:
    """``doc_id, first, last, license, dice, text``: the best run of words for each passage and template.

    A match holds at least the share ``percent / (200 - percent)`` of a template's bigrams, so one of any
    larger number than the others.  A text without one of those, the longest of each template, is left out.
    """
    words = "array_remove(split(lower({}), '[^\\\\p{{L}}\\\\p{{N}}]+'), '')"
    pairs = ("zip_with(slice(words, 1, greatest(size(words) - 1, 0)), slice(words, 2, greatest(size(words) - 1, 0)), "
             "(a, b) -> {})")
    wanted = (templates.select("license", F.expr(words.format("notice")).alias("words")).where("size(words) > 1")
              .select("license", F.expr("size(words) - 1").alias("length"), F.expr(f"array_distinct({pairs.format(
                  'struct(-length(a) - length(b) as short, xxhash64(a, b) as pair)')})").alias("w"))
              .select("license", "length", F.expr("w.pair").alias("wanted"), F.expr(
                  f"slice(array_sort(w).pair, 1, size(w) - size(w) * {percent} div {200 - percent} + 1)").alias("rare")))
    rare = wanted.agg(F.flatten(F.collect_list("rare")).alias("rare"))
    # Stored, since functions of array elements would compute these columns anew for each element.
    texts = (docs.select("doc_id", "text", F.expr(words.format("text")).alias("words"))
             .withColumn("found", F.expr(pairs.format("xxhash64(a, b)")))
             .join(F.broadcast(rare), F.expr("arrays_overlap(found, rare)"), "left_semi"))
    texts = stored(texts, "license-texts")
    enough = f"size(array_intersect(found, wanted)) * {200 - percent} >= size(wanted) * {percent}"
    # Runs begin at a pair of the template; long templates are tried at every fiftieth of their length.
    hits = "filter(sequence(0, size(found) - 1), i -> array_contains(wanted, found[i]))"
    starts = "filter(hits, (s, i) -> i = 0 or s div (length div 50 + 1) <> hits[i - 1] div (length div 50 + 1))"
    run = "slice(found, s + 1, length)"
    dice = f"200 * size(array_intersect({run}, wanted)) / (size(array_distinct({run})) + size(wanted))"
    line = ("aggregate(transform(split(text, '\\n'), l -> size(" + words.format("l") + ")), "
            "struct(0L as n, 0 as line), (a, x) -> if(a.n + x <= at, struct(a.n + x as n, a.line + 1 as line), "
            "struct(1L << 40 as n, a.line as line)), a -> a.line)")
    likely = stored(texts.join(F.broadcast(wanted), F.expr(enough)).withColumn("hits", F.expr(hits)), "license-hits")
    return (likely
            .withColumn("best", F.expr(f"array_max(transform({starts}, s -> struct({dice} as dice, -s as start)))"))
            .where(f"best.dice >= {percent}").withColumn("start", -F.col("best.start"))
            .select("doc_id", F.expr(line.replace("<= at", "<= start")).alias("first"),
                    F.expr(line.replace("<= at", "<= least(start + length, size(words) - 1)")).alias("last"), "license",
                    "best.dice",
                    F.expr("array_join(slice(words, start + 1, length + 1), ' ')").alias("text")))


def find_licenses(docs: DataFrame, templates: DataFrame, percent: int = 80,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Lines of texts that match a licence notice: ``doc_id, line, license, dice, text``.

    Lines and templates are compared as sets of word bigrams, by twice the number they share over
    the sum of their sizes, in hundredths; the best template of a line counts, the first by name
    among equals.  ``line`` counts from 0.  Null and empty texts, and lines of fewer than two
    words, match nothing.  A text of several lines is also compared as a whole, as line -1.

    Notices wrapped over lines, standing within a paragraph, or as long as a whole licence are found as
    runs of as many words as the template has.  ``line`` is then the run's first, ``text`` its words.  A run
    counts if no match that shares a line with it is better or of the same licence.

    The coefficient of sets of m and n bigrams is at most 2 min(m, n) / (m + n).  So each
    template meets only lines of an admissible size, by an equality join on the size.
    """
    fitting = (templates.select("license", F.expr(_bigrams("notice")).alias("wanted"))
               .where(f"size(wanted) between 1 and {LONGEST_LINE}")
               .withColumn("n", F.explode(F.expr(
                   f"sequence(cast(ceil(size(wanted) * {percent} / {200 - percent}) as int), "
                   f"cast(floor(size(wanted) * {200 - percent} / {percent}) as int))")))
               .groupBy("n").agg(F.collect_list(F.struct("license", "wanted")).alias("fitting")))
    whole = f"if(instr({{0}}, '\\n') > 0, array({{0}}), array())".format(f"`{text_column}`")
    lines = (docs.select(F.col(id_column).alias("doc_id"), F.posexplode(F.expr(
                 f"concat({whole}, split(`{text_column}`, '\\n'))")).alias("at", "text"),
                 F.expr(f"if(instr(`{text_column}`, '\\n') > 0, 1, 0)").alias("shift"))
             .select("doc_id", (F.col("at") - F.col("shift")).alias("line"), "text",
                     F.expr(_bigrams("text")).alias("found")))
    dice = "200 * size(array_intersect(found, t.wanted)) / (size(found) + size(t.wanted))"
    best = (f"array_min(transform(fitting, t -> struct(-({dice}) as worse, t.license as license)))")
    alone = stored(lines.join(fitting, F.size("found") == F.col("n"))
                   .withColumn("best", F.expr(best)).where(f"best.worse <= -{percent}")
                   .select("doc_id", "line", "best.license", (-F.col("best.worse")).alias("dice"), "text"),
                   "license-lines")
    runs = stored(_runs(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")),
                        templates, percent), "license-runs")
    every = alone.select("doc_id", F.greatest("line", F.lit(0)).alias("first"),
                         F.expr("if(line < 0, 1 << 30, line)").alias("last"), "license", "dice", F.lit(0).alias("size"))
    every = every.unionByName(runs.select("doc_id", "first", "last", "license", "dice", F.length("text").alias("size")))
    better = F.expr("""r.doc_id = o.doc_id and r.first <= o.last and o.first <= r.last and if(r.license = o.license,
        o.size = 0 or (o.dice, o.size, -o.first) > (r.dice, length(r.text), -r.first),
        (o.dice, o.size = 0, o.size, r.license) > (r.dice, false, length(r.text), o.license))""")
    return alone.unionByName(runs.alias("r").join(every.alias("o"), better, "left_anti")
                             .select("doc_id", F.col("first").alias("line"), "license", "dice", "text"))


def licensed_documents(spark, root: str) -> DataFrame:
    """Every licence notice in the whole documents table."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet"), license_templates(spark))

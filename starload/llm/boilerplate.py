"""Lines that a site repeats on many of its pages: menus, footers, notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import stored

WHITE_SPACE = "' \\t\\u000B\\f\\r'"
#: Where repeated lines (b) frame a page: from its ends on, with one other line (o) between, or three in a row.
FRAME = ("(?<=^[ b]{0,9}o?[ b]{0,9})b|b(?=[ b]{0,9}o?[ b]{0,9}$)|"
         "b(?= ?b ?b)|(?<=b ?)b(?= ?b)|(?<=b ?b ?)b")


def _boilerplate(texts: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """``site, boilerplate`` (hashes of its lines) from ``site, text_key, lines`` of every page."""
    size = "aggregate(lines, 0L, (n, l) -> n + l.size)"
    lines = stored(texts.select("site", "text_key", F.expr(size).alias("total"), F.explode_outer("lines").alias("l"))
                   .select("site", "text_key", "total", "l.*").distinct(), "page-lines")
    repeated = stored(lines.where("line is not null").groupBy("site", "line").agg(F.count("*").alias("n"))
                      .where("n > 1"), "repeated-lines")
    # Going from a page's rarest lines to its most frequent, a quarter of its text is passed at
    # a line that about as many pages have as there are copies of the page.
    copies = (f"aggregate(lines, struct(total - {size} as seen, 1L as n), (a, l) -> "
              "if(4 * a.seen >= total, a, struct(a.seen + l.size as seen, l.n as n)), a -> a.n)")
    pages = stored(lines.join(repeated, ["site", "line"]).groupBy("site", "text_key", "total")
                   .agg(F.sort_array(F.collect_list(F.struct("n", "size", "line"))).alias("lines"))
                   .select("site", F.expr(f"1 / {copies}").alias("share"), "lines.line"), "page-shares")
    totals = (lines.groupBy("site").agg(F.count_distinct("text_key").alias("texts"))
              .join(pages.groupBy("site").agg(F.sum(1 - F.col("share")).alias("copies")), "site", "left")
              .select("site", F.expr("texts - coalesce(copies, 0)").alias("pages")))
    return (pages.select("site", "share", F.explode("line").alias("line"))
            .groupBy("site", "line").agg(F.round(F.sum("share"), 6).alias("n"))
            .where(F.col("n") >= least_pages)
            .join(totals, "site").where(F.col("n") >= F.round(F.col("pages") * ratio, 6))
            .groupBy("site").agg(F.collect_list("line").alias("boilerplate")))


def drop_boilerplate_lines(docs: DataFrame, ratio: float = 0.01, least_pages: int = 3,
                           text_column: str = "text", site_column: str = "source",
                           counts: bool = False) -> DataFrame:
    """``docs`` without the lines found on at least ``ratio`` of their site's pages.

    Lines are compared without white space around them.  Copies of a page count as
    about one page, so that they don't turn its lines into boilerplate, and a line must be on
    ``least_pages`` pages.  Only lines that frame a page go: those with at most one line of
    content between them and its start or end, and three or more repeated lines in a row.  So a common line
    within the content stays, and so do lines without a letter or digit, such as the closing braces of
    code.  Copies may differ: pages are copies if more than three quarters of
    their text is in lines that they share.  Blank lines stay.  A
    page that would lose all its lines stays as it is: it is a copy, not a frame
    around content.  Null texts and pages without a site stay as they are.

    All columns are kept.  With ``counts``, the rows are ``page`` (the cleaned row), ``n_lines``
    (lines that aren't blank) and ``n_dropped``.

    Only hashes and lengths of lines are shuffled.  A line is counted by partial sums,
    so one that a large site has on every page is no special case.  What joins the
    pages is one row per site; it holds at most (lines of a page / ratio) hashes.
    """
    line = f"trim(BOTH {WHITE_SPACE} FROM l)"
    keys = f"transform(filter(split(body, '\\n'), l -> {line} <> ''), l -> xxhash64({line}))"
    sized = keys.replace(f"xxhash64({line})", f"struct(xxhash64({line}) as line, length({line}) as size)")
    pages = docs.select(F.struct("*").alias("page"), F.col(site_column).alias("site"),
                        F.col(text_column).alias("body"))
    texts = pages.where("site is not null and body is not null").select(
        "site", F.xxhash64("body").alias("text_key"), F.expr(f"array_distinct({sized})").alias("lines"))
    # Stored, so that Spark knows its size: a small table reaches the pages without moving them.
    frequent = stored(_boilerplate(texts, ratio, least_pages), "boilerplate")
    marks = (f"transform(split(body, '\\n'), l -> case when {line} = '' then ' ' "
             f"when array_contains(boilerplate, xxhash64({line})) and l rlike '[\\\\p{{L}}\\\\p{{N}}]' then 'b' "
             "else 'o' end)")
    left = (f"filter(zip_with(split(body, '\\n'), split(regexp_replace(array_join({marks}, ''), '{FRAME}', 'x'), ''), "
            "(l, mark) -> if(mark = 'x', null, l)), l -> l is not null)")
    some = f"exists(rest, l -> {line} <> '')"
    cleaned = (pages.join(frequent, "site", "left")
               .withColumn("rest", F.expr(f"if(boilerplate is null, null, {left})"))
               .withColumn("cleaned", F.expr(f"if({some}, array_join(rest, '\\n'), body)")))
    page = F.col("page").withField(f"`{text_column}`", F.col("cleaned"))
    if not counts:
        return cleaned.select(page.alias("page")).select("page.*")
    n = "coalesce(size({}), 0)".format(keys)
    return (cleaned.select(page.alias("page"), F.expr(n).cast("long").alias("n_lines"),
                           F.expr(n.replace("body", "cleaned")).cast("long").alias("n_left"))
            .select("page", "n_lines", (F.col("n_lines") - F.col("n_left")).alias("n_dropped")))


def documents_without_boilerplate(spark, root: str) -> DataFrame:
    """Every document with its site's boilerplate lines removed, and how many those were."""
    found = drop_boilerplate_lines(spark.read.parquet(f"{root}/documents.parquet"), counts=True)
    return found.select("page.doc_id", "page.source", "page.text", "n_lines", "n_dropped")

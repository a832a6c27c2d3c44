"""Film dimension: dated film snapshots flattened with language and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.hashing import row_hash
from starload.functions.money import to_cents
from starload.functions.text import clean_text
from starload.operators.scd2 import latest_versions, scd2_changes, version_history
from starload.sources.tables import as_date
from starload.spec import FILM_ATTRS

FILM_COLUMNS = ["film_id", *FILM_ATTRS, "insert_date"]


def built_film_rows(film: DataFrame, film_language: DataFrame, film_category: DataFrame,
                    category: DataFrame) -> DataFrame:
    """Flattened rows per snapshot, before the one-row-per-film rule.

    Inner joins to language and, through film_category, to category: films
    without either, or linked only to unknown categories, drop out.  Rates
    and costs are rounded to the cent; text is trimmed.
    """
    f = film.select("film_id", "title", "description", "release_year", "language_id",
                    "rental_duration", "rental_rate", "length", "replacement_cost", "rating",
                    "snapshot_date").distinct()
    lang = film_language.select("language_id", F.col("name").alias("language"))
    fc = film_category.select("film_id", "category_id").distinct()
    cat = category.select("category_id", F.col("name").alias("category"))
    joined = f.join(lang, "language_id").join(fc, "film_id").join(cat, "category_id")
    return joined.select(
        "film_id",
        clean_text(F.col("title")).alias("title"),
        clean_text(F.col("description")).alias("description"),
        F.col("release_year").cast("int").alias("release_year"),
        F.col("rental_duration").cast("int").alias("rental_duration"),
        to_cents(F.col("rental_rate")).alias("rental_rate"),
        F.col("length").cast("int").alias("length"),
        to_cents(F.col("replacement_cost")).alias("replacement_cost"),
        clean_text(F.col("rating")).alias("rating"),
        clean_text(F.col("language")).alias("language"),
        clean_text(F.col("category")).alias("category"),
        "snapshot_date")


def lost_films(film: DataFrame, film_language: DataFrame, film_category: DataFrame,
               category: DataFrame) -> DataFrame:
    """Film rows that the language or category joins drop, per snapshot, with the reason."""
    f = film.select("film_id", "language_id", "snapshot_date").distinct()
    has_lang = f.join(film_language.select("language_id"), "language_id", "left_semi")
    linked = (film_category.select("film_id", "category_id").distinct()
              .join(category.select("category_id"), "category_id", "left_semi")
              .select("film_id").distinct())
    no_lang = f.join(has_lang, ["film_id", "language_id", "snapshot_date"], "left_anti")
    no_cat = has_lang.join(linked, "film_id", "left_anti")
    return (no_lang.select("snapshot_date", "film_id", F.lit("no_language").alias("reason"))
            .unionByName(no_cat.select("snapshot_date", "film_id",
                                       F.lit("no_category").alias("reason"))))


def split_ambiguous(built: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, rejected rows): a film with several built rows in a snapshot
    would break the dimension's key and is rejected for that snapshot."""
    w = Window.partitionBy("film_id", "snapshot_date")
    counted = built.withColumn("_n", F.count(F.lit(1)).over(w))
    return (counted.where(F.col("_n") == 1).drop("_n"),
            counted.where(F.col("_n") > 1).drop("_n"))


def built_films(film: DataFrame, film_language: DataFrame, film_category: DataFrame,
                category: DataFrame) -> DataFrame:
    """Loadable built rows, one per film and snapshot, with their ``row_hash``."""
    loadable, _ = split_ambiguous(built_film_rows(film, film_language, film_category, category))
    return loadable.withColumn("row_hash", row_hash(FILM_ATTRS))


def film_versions(built: DataFrame, seed: DataFrame | None = None, by_hash: bool = False
                  ) -> DataFrame:
    """Versions written by loading every snapshot of ``built`` in date order.

    With ``by_hash`` only the stored row hash is compared, one column instead
    of ten; the delta is the same.
    """
    seed_rows = None
    if seed is not None:
        seed_rows = seed.select("film_id", *FILM_ATTRS, "row_hash",
                                F.col("insert_date").alias("snapshot_date"))
    if by_hash:
        changes = scd2_changes(built, ["film_id"], ["row_hash"], "snapshot_date",
                               seed=seed_rows, payload=FILM_ATTRS)
    else:
        changes = scd2_changes(built, ["film_id"], FILM_ATTRS, "snapshot_date",
                               seed=seed_rows, payload=["row_hash"])
    return changes.select("film_id", *FILM_ATTRS, "row_hash",
                          F.col("snapshot_date").alias("insert_date"))


def load_dim_film(built: DataFrame, batch_date, by_hash: bool = False) -> DataFrame:
    """Versions batch ``batch_date`` appends when every earlier day was loaded."""
    b = as_date(batch_date)
    upto = built.where(F.col("snapshot_date") <= F.lit(b))
    return film_versions(upto, by_hash=by_hash).where(F.col("insert_date") == F.lit(b))


def current_films(versions: DataFrame) -> DataFrame:
    """The newest version of every film ever loaded."""
    return latest_versions(versions, ["film_id"]).select(*FILM_COLUMNS)


def film_history(versions: DataFrame) -> DataFrame:
    """Film versions as validity intervals; a withdrawn film keeps its last one open."""
    return version_history(versions.select(*FILM_COLUMNS), ["film_id"])


def film_category_conflicts(film: DataFrame, film_category: DataFrame,
                            category: DataFrame) -> DataFrame:
    """Films that would break the film key or vanish from the dimension."""
    films = film.select("film_id").distinct()
    known = category.select("category_id").distinct().withColumn("_known", F.lit(True))
    links = (film_category.select("film_id", "category_id").distinct()
             .join(known, "category_id", "left"))
    per_film = links.groupBy("film_id").agg(
        F.count_if(F.col("_known").isNotNull()).alias("n_categories"),
        F.count_if(F.col("_known").isNull()).alias("n_unknown"))
    joined = films.join(per_film, "film_id", "left")
    n = F.coalesce(F.col("n_categories"), F.lit(0)).cast("bigint")
    issue = (F.when(F.coalesce(F.col("n_unknown"), F.lit(0)) > 0, F.lit("unknown_category"))
             .when(n >= 2, F.lit("several_categories"))
             .when(n == 0, F.lit("no_category")))
    out = joined.select("film_id", issue.alias("issue"), n.alias("n_categories"))
    return out.where(F.col("issue").isNotNull())


def film_rate_change_log(film: DataFrame) -> DataFrame:
    """Each change of a film's rental rate between consecutive snapshots containing it.

    ``reverted`` marks a new rate seen in an earlier snapshot before the
    previous one.  The window per film spans at most one row per snapshot.
    """
    rates = (film.select("film_id", "snapshot_date", to_cents(F.col("rental_rate")).alias("rate"))
             .distinct())
    w = Window.partitionBy("film_id").orderBy("snapshot_date")
    older = w.rowsBetween(Window.unboundedPreceding, -2)
    marked = rates.select(
        "film_id", "snapshot_date", F.lag("rate").over(w).alias("old_rate"),
        F.col("rate").alias("new_rate"), F.collect_set("rate").over(older).alias("_seen"))
    changed = marked.where(F.col("old_rate").isNotNull()
                           & ~F.col("old_rate").eqNullSafe(F.col("new_rate")))
    return changed.select("film_id", "snapshot_date", "old_rate", "new_rate",
                          F.coalesce(F.array_contains("_seen", F.col("new_rate")), F.lit(False))
                          .alias("reverted"))


# Reference SQL (DuckDB dialect) for the film dimension.

BUILT_FILMS_SQL = """
SELECT film_id, title, description, release_year, rental_duration, rental_rate, length,
       replacement_cost, rating, language, category, snapshot_date FROM (
  SELECT f.film_id, trim(f.title) AS title, trim(f.description) AS description,
         f.release_year, f.rental_duration,
         CAST(round(CAST(f.rental_rate AS DOUBLE), 2) AS DECIMAL(10,2)) AS rental_rate,
         f.length,
         CAST(round(CAST(f.replacement_cost AS DOUBLE), 2) AS DECIMAL(10,2)) AS replacement_cost,
         trim(f.rating) AS rating, trim(l.name) AS language, trim(c.name) AS category,
         f.snapshot_date,
         count(*) OVER (PARTITION BY f.film_id, f.snapshot_date) AS n_built
  FROM (SELECT DISTINCT film_id, title, description, release_year, language_id,
               rental_duration, rental_rate, length, replacement_cost, rating, snapshot_date
        FROM film) f
  JOIN film_language l ON l.language_id = f.language_id
  JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = f.film_id
  JOIN category c ON c.category_id = fc.category_id) b
WHERE n_built = 1
"""

_FILM_ATTRS = ["title", "description", "release_year", "rental_duration", "rental_rate",
               "length", "replacement_cost", "rating", "language", "category"]
_FILM_CHANGED = " OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in _FILM_ATTRS)

FILM_VERSIONS_SQL = f"""
SELECT film_id, {", ".join(_FILM_ATTRS)}, snapshot_date AS insert_date FROM (
  SELECT *, row_number() OVER w = 1 OR {_FILM_CHANGED} AS changed
  FROM ({BUILT_FILMS_SQL}) b
  WINDOW w AS (PARTITION BY film_id ORDER BY snapshot_date)) x
WHERE changed
"""

LOAD_DIM_FILM_SQL = f"""
SELECT * FROM ({FILM_VERSIONS_SQL}) v WHERE insert_date = DATE '2026-03-15'
"""

DIM_FILM_CURRENT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY insert_date DESC) AS rn
  FROM ({FILM_VERSIONS_SQL}) v) x
WHERE rn = 1
"""

DIM_FILM_HISTORY_SQL = f"""
SELECT film_id, {", ".join(_FILM_ATTRS)}, insert_date AS valid_from,
       lead(insert_date) OVER w AS valid_to, lead(insert_date) OVER w IS NULL AS is_current
FROM ({FILM_VERSIONS_SQL}) v
WINDOW w AS (PARTITION BY film_id ORDER BY insert_date)
"""

FILM_CATEGORY_CONFLICTS_SQL = """
WITH links AS (
  SELECT fc.film_id, count(c.category_id) AS n_known,
         count(*) - count(c.category_id) AS n_unknown
  FROM (SELECT DISTINCT film_id, category_id FROM film_category) fc
  LEFT JOIN category c ON c.category_id = fc.category_id GROUP BY fc.film_id),
films AS (SELECT DISTINCT film_id FROM film)
SELECT f.film_id,
       CASE WHEN coalesce(n_unknown, 0) > 0 THEN 'unknown_category'
            WHEN coalesce(n_known, 0) >= 2 THEN 'several_categories'
            WHEN coalesce(n_known, 0) = 0 THEN 'no_category' END AS issue,
       coalesce(n_known, 0) AS n_categories
FROM films f LEFT JOIN links l ON l.film_id = f.film_id
WHERE coalesce(n_unknown, 0) > 0 OR coalesce(n_known, 0) <> 1
"""

FILM_RATE_CHANGE_LOG_SQL = """
SELECT film_id, snapshot_date, old_rate, new_rate,
       coalesce(list_contains(older, new_rate), false) AS reverted FROM (
  SELECT film_id, snapshot_date, rate AS new_rate,
         lag(rate) OVER w AS old_rate,
         list(rate) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS older
  FROM (SELECT DISTINCT film_id, snapshot_date,
               CAST(round(CAST(rental_rate AS DOUBLE), 2) AS DECIMAL(10,2)) AS rate
        FROM film) f
  WINDOW w AS (PARTITION BY film_id ORDER BY snapshot_date)) x
WHERE old_rate IS NOT NULL AND old_rate <> new_rate
"""

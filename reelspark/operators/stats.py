"""Rating statistics and catalog lookups.

All aggregates here are decomposable (count, sum, max of a struct), so Spark
combines them map-side before the shuffle; a movie holding a large share of all
ratings costs one partial row per map task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.functions.genres import GENRES
from reelspark.functions.text import trim_ws
from reelspark.functions.time import epoch_to_timestamp, yearmonth_of_epoch
from reelspark.operators.ranking import global_row_number, global_top_k, top_k_per_group

MOVIE_TEXT_COLUMNS = ["name", "descri", "timelong", "issue", "shoot", "language",
                      "genres", "actors", "directors"]
MOVIE_COLUMNS = ["mid", *MOVIE_TEXT_COLUMNS]


# ---------------------------------------------------------------- cleaning

def trim_movies(movies: DataFrame) -> DataFrame:
    """Movie rows with every text field trimmed; repeated rows kept."""
    return movies.select("mid", *[trim_ws(c).alias(c) for c in MOVIE_TEXT_COLUMNS])


def trim_tags(tags: DataFrame) -> DataFrame:
    """Tag rows with the tag text trimmed; case and inner text kept."""
    return tags.select("uid", "mid", trim_ws("tag").alias("tag"), "timestamp")


def scored_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings that carry a score and a movie id."""
    return ratings.filter(F.col("score").isNotNull() & F.col("mid").isNotNull())


# ---------------------------------------------------------------- per-movie aggregates

def rating_counts(ratings: DataFrame) -> DataFrame:
    """``(mid, n)``: rows per movie, null scores and repeated rows included."""
    return ratings.filter(F.col("mid").isNotNull()).groupBy("mid").agg(F.count(F.lit(1)).alias("n"))


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """``(yearmonth, mid, count)`` per UTC month of the rating time; ratings at no possible date are left out."""
    return (ratings.filter(F.col("mid").isNotNull()).select("mid", yearmonth_of_epoch("timestamp").alias("yearmonth"))
            .filter(F.col("yearmonth").isNotNull()).groupBy("yearmonth", "mid")
            .agg(F.count(F.lit(1)).alias("count")))


def average_scores(ratings: DataFrame) -> DataFrame:
    """``(mid, avg_score)``: plain mean of the non-null scores, no minimum count."""
    return scored_ratings(ratings).groupBy("mid").agg(F.avg("score").alias("avg_score"))


def item_tags(tags: DataFrame) -> DataFrame:
    """``(mid, tags)``: distinct non-empty trimmed tags per movie, sorted by code point, '|'-joined."""
    t = trim_tags(tags).filter(F.col("tag").isNotNull() & (F.col("tag") != ""))
    return (t.groupBy("mid")
            .agg(F.array_join(F.array_sort(F.collect_set("tag")), "|").alias("tags")))


# ---------------------------------------------------------------- genres

def movies_by_genre(movies: DataFrame, genres: list[str] | None = None) -> DataFrame:
    """Distinct ``(mid, genre)``: genre words contained, ignoring case, in any genres value of the movie.

    The vocabulary is a literal array, so matching is a generate-and-filter in
    the scan stage with no join; only the final distinct shuffles.
    """
    vocab = F.array(*[F.lit(g) for g in (genres or GENRES)])
    m = movies.select("mid", F.lower("genres").alias("g")).filter(F.col("g").isNotNull()).distinct()
    matched = m.select("mid", F.explode(F.filter(vocab, lambda w: F.instr(F.col("g"), F.lower(w)) > 0))
                       .alias("genre"))
    return matched.distinct()


def genre_lists_from_means(movies: DataFrame, averages: DataFrame, k: int = 10,
                           genres: list[str] | None = None) -> DataFrame:
    """``(genre, rank, mid, avg_score)`` from per-movie means: the k best catalog movies per genre, ties by mid."""
    scored = movies_by_genre(movies, genres).join(averages.select("mid", "avg_score"), "mid")
    ranked = top_k_per_group(scored, ["genre"], [F.col("avg_score").desc(), F.col("mid").asc()], k)
    return ranked.select("genre", F.col("rank").cast("int"), "mid", "avg_score")


def genre_top_items(movies: DataFrame, ratings: DataFrame, k: int = 10,
                    genres: list[str] | None = None) -> DataFrame:
    """``(genre, rank, mid, avg_score)``: per genre, the k movies of highest mean score (ties by mid)."""
    return genre_lists_from_means(movies, average_scores(ratings), k, genres)


def pack_ranked_lists(ranked: DataFrame, key: str, item: str = "mid", score: str = "score") -> DataFrame:
    """One row per key with ``recs``: array of ``(mid, score)`` structs in rank order."""
    packed = ranked.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank").alias("r"),
                                             F.col(item).alias("mid"),
                                             F.col(score).cast("double").alias("score")))).alias("_l"))
    return packed.select(key, F.transform("_l", lambda e: F.struct(e["mid"].alias("mid"),
                                                                   e["score"].alias("score"))).alias("recs"))


def genre_monthly_trends(movies: DataFrame, ratings: DataFrame,
                         genres: list[str] | None = None) -> DataFrame:
    """``(genre, yearmonth, n, avg_score)`` over ratings of catalog movies.

    Ratings are first reduced to one row per (movie, month) with a count and a
    score sum; only those rows meet the (up to twenty-fold) genre expansion.
    """
    r = ratings.filter(F.col("score").isNotNull() & F.col("mid").isNotNull()) \
        .select("mid", "score", yearmonth_of_epoch("timestamp").alias("yearmonth")).filter(F.col("yearmonth").isNotNull())
    per_movie = (r.groupBy("mid", "yearmonth")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s")))
    joined = per_movie.join(movies_by_genre(movies, genres), "mid")
    return (joined.groupBy("genre", "yearmonth")
            .agg(F.sum("n").alias("n"), (F.sum("s") / F.sum("n")).alias("avg_score")))


# ---------------------------------------------------------------- lists served to pages

def hot_movies(ratings: DataFrame, n: int = 10) -> DataFrame:
    """``(rank, yearmonth, mid, count)``: first n monthly counts, newest month, most ratings, then mid."""
    monthly = monthly_rating_counts(ratings)
    order = [F.col("yearmonth").desc(), F.col("count").desc(), F.col("mid").asc()]
    return global_top_k(monthly, order, n).select(F.col("rank").cast("int"), "yearmonth", "mid", "count")


def most_rated_movies(ratings: DataFrame, n: int = 10) -> DataFrame:
    """``(rank, mid, count)``: the n movies with most rating rows, ties by mid."""
    counts = rating_counts(ratings).withColumnRenamed("n", "count")
    order = [F.col("count").desc(), F.col("mid").asc()]
    return global_top_k(counts, order, n).select(F.col("rank").cast("int"), "mid", "count")


def best_rated_movies(ratings: DataFrame, n: int | None = None) -> DataFrame:
    """``(rank, mid, avg_score)``: movies by descending mean score, ties by mid; all of them by default."""
    avg = average_scores(ratings)
    order = [F.col("avg_score").desc(), F.col("mid").asc()]
    ranked = global_top_k(avg, order, n) if n is not None else global_row_number(avg, order)
    return ranked.select(F.col("rank").cast("int"), "mid", "avg_score")


def release_dates(movies: DataFrame) -> DataFrame:
    """``(mid, release)``: latest parseable release date per movie ("May 3, 2019"), null when none."""
    parsed = F.try_to_timestamp(trim_ws("issue"), F.lit("MMMM d, yyyy")).cast("date")
    return movies.groupBy("mid").agg(F.max(parsed).alias("release"))


def mean_score_or_zero(ids: DataFrame, ratings: DataFrame) -> DataFrame:
    """``ids`` with ``avg_score``: mean non-null score of the movie, 0 when unrated.

    Only the ratings of the requested movies are aggregated: a semi join with
    the (usually small) id list runs before the aggregate.
    """
    wanted = ratings.join(ids.select("mid").distinct(), "mid", "left_semi")
    return (ids.join(average_scores(wanted), "mid", "left")
            .withColumn("avg_score", F.coalesce(F.col("avg_score"), F.lit(0.0))))


def newest_movies(movies: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """``(rank, mid, release, avg_score)``: n latest releases (unknown dates last), ties by mid."""
    order = [F.col("release").desc_nulls_last(), F.col("mid").asc()]
    top = global_top_k(release_dates(movies), order, n)
    return mean_score_or_zero(top, ratings).select(F.col("rank").cast("int"), "mid", "release",
                                                   "avg_score")


def item_details(ids: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movie rows (repeats kept) for distinct ``ids.mid`` with their mean score, 0 when unrated."""
    keys = ids.select("mid").filter(F.col("mid").isNotNull()).distinct()
    rows = movies.join(keys, "mid", "left_semi").select("mid", "name", "genres")
    return mean_score_or_zero(rows, ratings).select("mid", "name", "genres", "avg_score")


def latest_scores(ratings: DataFrame) -> DataFrame:
    """``(uid, mid, rated_at, score, timestamp)``: the latest scored rating of each user and movie.

    Latest by instant (seconds or milliseconds), unknown times last, ties by the
    higher score; ``max`` of a struct keeps the aggregate partial.
    """
    r = scored_ratings(ratings).filter(F.col("uid").isNotNull())
    latest = F.max(F.struct(epoch_to_timestamp("timestamp").alias("rated_at"), "score", "timestamp"))
    return r.groupBy("uid", "mid").agg(latest.alias("_m")).select("uid", "mid", "_m.*")


def rated_items(users: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``(uid, mid, name, score)``: each user's rated movies with the score of the latest rating."""
    names = movies.groupBy("mid").agg(F.max("name").alias("name"))
    known = latest_scores(ratings).join(users.select("uid").distinct(), "uid", "left_semi")
    return known.join(names, "mid").select("uid", "mid", "name", "score")


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """``(uid, bucket, n)``: ten half-star buckets per user, zero-filled.

    bucket = score / 0.5 rounded half up; scores outside buckets 1..10 are not
    counted. One aggregate per user builds all ten counts, so no join is needed
    to zero-fill.
    """
    bucket = F.round(F.col("score") / 0.5)  # a double: scores of any size, NaN included, fall outside
    counts = ratings.filter(F.col("uid").isNotNull()).groupBy("uid").agg(
        F.array(*[F.count_if(bucket == b) for b in range(1, 11)]).alias("_c"))
    return counts.select("uid", F.posexplode("_c").alias("_p", "n")) \
        .select("uid", (F.col("_p") + 1).cast("int").alias("bucket"), F.col("n").cast("bigint"))


# ---------------------------------------------------------------- page details and activity

def movie_pages(movies: DataFrame, ratings: DataFrame, tags: DataFrame, similar: DataFrame) -> DataFrame:
    """One row per movie id: its text fields, mean score, rating count, tag string and similar movies.

    A movie listed several times shows the greatest non-null value of each field. ``similar`` holds ranked
    neighbours ``(mid, rank, other_mid)``.
    """
    fields = movies.filter(F.col("mid").isNotNull()).groupBy("mid").agg(*[F.max(c).alias(c) for c in MOVIE_TEXT_COLUMNS])
    scores = scored_ratings(ratings).groupBy("mid").agg(F.avg("score").alias("avg_score"), F.count("score").alias("n_ratings"))
    lists = similar.groupBy("mid").agg(F.array_sort(F.collect_list(F.struct("rank", "other_mid"))).alias("_l")) \
        .select("mid", F.col("_l.other_mid").alias("similar"))
    return (fields.join(scores, "mid", "left").join(item_tags(tags), "mid", "left").join(lists, "mid", "left")
            .select(*MOVIE_COLUMNS, F.coalesce("avg_score", F.lit(0.0)).alias("avg_score"),
                    F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "tags",
                    F.coalesce("similar", F.array().cast("array<bigint>")).alias("similar")))


def own_opinions(pairs: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """``(uid, mid, score, tags)``: for each distinct pair, the user's latest score and sorted own tags."""
    keys = pairs.select("uid", "mid").dropna().distinct()
    scores = latest_scores(ratings.join(keys, ["uid", "mid"], "left_semi")).select("uid", "mid", "score")
    own = tags.join(keys, ["uid", "mid"], "left_semi").groupBy("uid", "mid") \
        .agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    return keys.join(scores, ["uid", "mid"], "left").join(own, ["uid", "mid"], "left").select(
        "uid", "mid", "score", F.coalesce("tags", F.array().cast("array<string>")).alias("tags"))


def user_activity(users: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """``(uid, n_ratings, avg_score, first_month, last_month, n_tags)`` of everyone registered, rating or tagging.

    The three tables are stacked and aggregated once, so each user meets in a single shuffle.
    """
    rated = ratings.filter(F.col("score").isNotNull()).select("uid", "score", yearmonth_of_epoch("timestamp").alias("month"))
    rows = (rated.unionByName(tags.select("uid", F.lit(1).alias("tagged")), allowMissingColumns=True)
            .unionByName(users.select("uid"), allowMissingColumns=True))
    return rows.filter(F.col("uid").isNotNull()).groupBy("uid").agg(
        F.count("score").alias("n_ratings"), F.avg("score").alias("avg_score"), F.min("month").alias("first_month"),
        F.max("month").alias("last_month"), F.count("tagged").alias("n_tags"))

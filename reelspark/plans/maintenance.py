"""Jobs that merge batches of API requests and rating events into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelspark.operators import maintenance as m
from reelspark.operators import stats
from reelspark.plans.common import Inputs, Outputs
from reelspark.plans.events import RATING_EVENTS_SQL
from reelspark.session import materialize, work_dir
from reelspark.sources.buckets import BucketedTable
from reelspark.sources.rating_log import distinct_events, rating_events

REQUEST_COLUMNS = ("request_id", "ts", "route", "uid", "username", "mid", "tag", "genres")


def append_tags(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Append tag requests to the tag table and extend each movie's stored tag string."""
    read = Inputs(spark, tables_dir)
    out = Outputs(spark, "append_tags", output_dir)
    tags = read("tags", "uid", "mid", "tag", "timestamp")
    extended, new_rows = m.append_tags(tags, read("api_requests", *REQUEST_COLUMNS))
    new_rows = out.write_read("new_tag_rows", new_rows)
    documents = stats.trim_movies(read("movies")).join(stats.item_tags(tags), "mid", "left")
    out.write("movie_documents", m.extend_tag_strings(documents, new_rows))
    return out.write_read("tags", extended)


def register_users(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Register new usernames; write the extended user table and the rejected requests."""
    read = Inputs(spark, tables_dir)
    out = Outputs(spark, "register_users", output_dir)
    users = read("users", "uid", "username", "first", "timestamp", "prefgenres")
    accepted, rejected = m.register_users(users, read("api_requests", *REQUEST_COLUMNS))
    accepted = out.write_read("accepted_users", accepted)
    out.write("rejected_registrations", rejected)
    out.write("users", users.unionByName(accepted))
    return accepted


def add_preferences(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Append requested genres to users' preferences; write the updated user table."""
    read = Inputs(spark, tables_dir)
    out = Outputs(spark, "add_preferences", output_dir)
    users = read("users", "uid", "username", "first", "timestamp", "prefgenres")
    changed = out.write_read("changed_users", m.add_preferences(users, read("api_requests", *REQUEST_COLUMNS)))
    out.write("users", m.with_preferences(users, changed))
    return changed


def delete_ratings(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Remove the ratings named by rating-delete requests; write the remaining table."""
    read = Inputs(spark, tables_dir)
    remaining = m.delete_ratings(read("ratings", "uid", "mid", "score", "timestamp"),
                                 read("api_requests", *REQUEST_COLUMNS))
    return Outputs(spark, "delete_ratings", output_dir).write_read("ratings", remaining)


def delete_tags(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Remove the tags named by tag-delete requests; write the remaining table."""
    read = Inputs(spark, tables_dir)
    remaining = m.delete_tags(read("tags", "uid", "mid", "tag", "timestamp"),
                              read("api_requests", *REQUEST_COLUMNS))
    return Outputs(spark, "delete_tags", output_dir).write_read("tags", remaining)


def apply_requests_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply a batch of service requests of every kind in the order they were sent.

    Writes the user, tag and rating tables afterwards and the rejected registrations; returns the number of rows that
    each request changed.
    """
    read = Inputs(spark, tables_dir)
    out = Outputs(spark, "apply_requests_job", output_dir)
    after = m.apply_requests(read("users", "uid", "username", "first", "timestamp", "prefgenres"), read("tags", "uid", "mid", "tag", "timestamp"),
                             read("ratings", "uid", "mid", "score", "timestamp"), read("api_requests", *REQUEST_COLUMNS))
    for name in ("users", "tags", "ratings"):
        out.write(name, getattr(after, name))
    out.write("rejected_registrations", after.rejected)
    return out.write_read("changes", after.changes)


def withdraw_movies(movies: DataFrame, withdrawn: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Remove every row of the movies listed in ``withdrawn``; write the remaining catalog."""
    out = Outputs(movies.sparkSession, "withdraw_movies", output_dir)
    return out.write_read("movies", m.delete_by_key(movies, withdrawn, ["mid"]))


def close_accounts(users: DataFrame, closed: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Remove the users listed in ``closed``; write the remaining user table."""
    out = Outputs(users.sparkSession, "close_accounts", output_dir)
    return out.write_read("users", m.delete_by_key(users, closed, ["uid"]))


def upsert_ratings(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the logged rating events into the rating table, kept in buckets under ``output_dir``.

    The first run writes the whole table. With the same folder, later runs rewrite only the buckets that their events fall
    into, and a repeated run changes nothing.
    """
    read = Inputs(spark, tables_dir)
    stored = BucketedTable(spark, Outputs(spark, "upsert_ratings", output_dir).path("ratings"), ["uid", "mid"])
    events = distinct_events(rating_events(read("rating_log", "offset", "arrival", "value")))
    if stored.exists():
        stored.change(materialize(events, work_dir(spark, "rating-events")), m.upsert_ratings)
    else:
        stored.create(m.upsert_ratings(read("ratings", "uid", "mid", "score", "timestamp"), events))
    return stored.read()


# ---------------------------------------------------------------- reference SQL (DuckDB, views named as tables)

_REQUESTS = "(SELECT * FROM api_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)"

DELETE_RATINGS_SQL = f"""
SELECT uid, mid, score, timestamp FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM {_REQUESTS} q WHERE q.route = 'delrate' AND q.uid = r.uid AND q.mid = r.mid)
"""

DELETE_TAGS_SQL = f"""
SELECT uid, mid, tag, timestamp FROM tags t
WHERE NOT EXISTS (SELECT 1 FROM {_REQUESTS} q
                  WHERE q.route = 'deltag' AND q.uid = t.uid AND q.mid = t.mid AND q.tag = t.tag)
"""

APPEND_TAGS_SQL = f"""
SELECT uid, mid, tag, timestamp FROM tags
UNION ALL
SELECT uid, mid, tag, CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS timestamp FROM {_REQUESTS}
WHERE route = 'newtag' AND uid IS NOT NULL AND mid IS NOT NULL AND tag IS NOT NULL
"""

ADD_PREFERENCES_SQL = f"""
WITH q AS (SELECT uid, ts, request_id,
                  list_filter(list_transform(string_split(coalesce(genres, ''), ','),
                                             lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))),
                              lambda x: x <> '') AS parts
           FROM {_REQUESTS} WHERE route = 'pref' AND uid IS NOT NULL),
a AS (SELECT uid, flatten(list(parts ORDER BY ts, request_id)) AS added FROM q GROUP BY uid)
SELECT u.uid, list_concat(coalesce(u.prefgenres, []), a.added) AS prefgenres, false AS first
FROM users u JOIN a USING (uid)
"""

UPSERT_RATINGS_SQL = f"""
WITH e AS (SELECT * FROM ({RATING_EVENTS_SQL}) QUALIFY row_number() OVER (PARTITION BY "offset") = 1),
p AS (SELECT uid, mid, arg_max(score, "offset") AS s, arg_min(event_time, "offset") AS t0 FROM e GROUP BY uid, mid)
SELECT r.uid, r.mid, coalesce(p.s, r.score) AS score, r.timestamp FROM ratings r LEFT JOIN p USING (uid, mid)
UNION ALL
SELECT p.uid, p.mid, p.s AS score, CAST(floor(epoch_us(p.t0) / 1000000) AS BIGINT) AS timestamp FROM p
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.uid = p.uid AND r.mid = p.mid)
"""

"""Rating records inside application log lines.

The web service logs each accepted rating as a line holding the marker
``MOVIE_RATING_PREFIX:`` followed by ``uid|mid|score|time``. These helpers turn
log records ``(offset, arrival, value)`` into typed rating events and keep the
malformed ones aside. They are plain column expressions, so the same functions
serve batch tables and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions.text import trim_ws
from reelspark.functions.time import epoch_to_timestamp

# Marker that introduces a rating payload in a log line.
RATING_MARKER = "MOVIE_RATING_PREFIX:"

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def rating_payloads(records: DataFrame) -> DataFrame:
    """``(offset, arrival, payload)`` of records holding the marker.

    The payload is the text after the first marker, up to any later marker, trimmed.
    """
    return (records.filter(F.col("value").contains(RATING_MARKER))
            .select("offset", "arrival",
                    trim_ws(F.split_part(F.col("value"), F.lit(RATING_MARKER), F.lit(2))).alias("payload")))


def _parsed_columns(payload: Column) -> list[Column]:
    parts = F.split(payload, r"\|")
    f = [trim_ws(F.get(parts, i)) for i in range(4)]
    ok = ((F.size(parts) == 4)
          & f[0].rlike(INTEGER) & f[1].rlike(INTEGER) & f[3].rlike(INTEGER)
          & f[2].rlike(DECIMAL))
    uid = f[0].try_cast("bigint")
    mid = f[1].try_cast("bigint")
    score = f[2].try_cast("double")
    t = f[3].try_cast("bigint")
    valid = (ok & uid.isNotNull() & mid.isNotNull() & score.isNotNull() & t.isNotNull()
             & epoch_to_timestamp(t).isNotNull() & ~F.isnan(score) & (F.abs(score) != F.lit(float("inf"))))
    return [valid.alias("_valid"), uid.alias("uid"), mid.alias("mid"), score.alias("score"),
            epoch_to_timestamp(t).alias("event_time")]


def classify_rating_records(records: DataFrame) -> DataFrame:
    """Rating records with ``_valid`` and the typed fields (null where invalid)."""
    p = rating_payloads(records)
    return p.select("offset", "arrival", "payload", *_parsed_columns(F.col("payload")))


def rating_events(records: DataFrame) -> DataFrame:
    """Valid events ``(offset, arrival, uid, mid, score, event_time)``; repeated records kept."""
    c = classify_rating_records(records)
    return c.filter("_valid").select("offset", "arrival", "uid", "mid", "score", "event_time")


def rating_rejects(records: DataFrame) -> DataFrame:
    """Malformed rating records ``(offset, arrival, payload)``."""
    c = classify_rating_records(records)
    return c.filter(~F.col("_valid")).select("offset", "arrival", "payload")


def distinct_events(events: DataFrame) -> DataFrame:
    """One event per offset: redelivered records (same offset) count once."""
    return events.dropDuplicates(["offset"])

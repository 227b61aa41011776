"""Structured Streaming jobs over rating log records.

Sources are any streaming DataFrame of ``(offset, arrival, value)`` records:
a Kafka topic in production (``value`` cast to string), Parquet files here.

Delivery is at least once: a record can be redelivered with the same offset,
and a micro-batch can be retried after a failure. Events are therefore counted
by offset in the state that Spark keeps per key, and every sink is keyed by the
batch id, so that a retry overwrites its own output. State has no watermark:
late events of any age count.

Stored ratings enter the state once, as a second stream that is read in the
first batch. No later batch reads the rating table.
"""

from __future__ import annotations

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from reelspark.operators.realtime import recommend
from reelspark.operators.similarity import MovieSimilarity
from reelspark.sources import rating_log

RECORD_SCHEMA = "offset bigint, arrival timestamp, value string"
RATING_SCHEMA = "uid bigint, mid bigint, score double"


def record_stream(spark: SparkSession, folder: str, file_glob: str = "rating_log.parquet",
                  max_files_per_trigger: int | None = None, schema: str = RECORD_SCHEMA) -> DataFrame:
    """A file stream of log records: Parquet files, or folders of them, matching ``file_glob`` under ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # a pattern may match a single file or a folder, where a plain path must name a folder
    pattern = file_glob if any(c in file_glob for c in "*?[{") else f"[{file_glob[0]}]{file_glob[1:]}"
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def stored_rating_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rating table as a stream: all of it in the first batch, nothing afterwards."""
    return record_stream(spark, folder, "ratings.parquet", schema=RATING_SCHEMA)


def kafka_record_stream(spark: SparkSession, servers: str, topic: str,
                        starting_offsets: str = "latest") -> DataFrame:
    """A Kafka topic as log records (needs the Kafka connector on the classpath).

    Topic offsets repeat in every partition, so the partition number becomes part of the record's offset.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(topic_offset("offset", "partition").alias("offset"), F.col("timestamp").alias("arrival"), F.col("value").cast("string").alias("value"))


def topic_offset(offset: str, partition: str) -> Column:
    """One number per record of a topic with up to 4096 partitions, rising within each partition."""
    return F.col(offset) * 4096 + F.col(partition)


def run_available(query_builder, checkpoint: str):
    """Start a query that processes everything available now, and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# ---------------------------------------------------------------- relay

def relay_rating_payloads(records: DataFrame, sink_path: str, checkpoint: str,
                          fmt: str = "parquet", options: dict | None = None):
    """Relay rating lines as ``(offset, payload)`` to a sink (a topic or files), resuming from the checkpoint."""
    payloads = rating_log.rating_payloads(records).select("offset", "payload")
    writer = payloads.writeStream.format(fmt).options(**(options or {})).outputMode("append")
    if fmt != "kafka":
        writer = writer.option("path", sink_path)
    return run_available(writer, checkpoint)


def start_rejects(records: DataFrame, path: str, checkpoint: str):
    """Start a query that sets malformed rating records aside under ``path``."""
    return (rating_log.rating_rejects(records).writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ---------------------------------------------------------------- latest rows by key

class LatestRows:
    """Rows of a stream by key, where a later batch replaces all rows of the keys it touched.

    Batches are kept in generations of ``every`` batches. A generation starts with one table of everything
    that was current before it, so reading the latest rows takes at most that table and ``every`` batches,
    however long the stream has run. Writing a batch again replaces it.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], every: int = 20):
        self.spark, self.folder, self.keys, self.every = spark, folder.rstrip("/"), keys, every

    def _generation(self) -> int:
        """The newest generation whose first table is complete."""
        try:
            return self.spark.read.parquet(f"{self.folder}/started").agg(F.max("generation")).first()[0]
        except AnalysisException:  # none but the first, which has no such table
            return 0

    def _read(self, name: str, generation: int, before: int | None) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.folder}/{name}/{generation}")
        return rows if before is None else rows.filter(F.col("batch_id") < before)

    def _put(self, rows: DataFrame, touched: DataFrame | None, generation: int, batch_id: int) -> None:
        path = f"{self.folder}/rows/{generation}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        if touched is None:  # the keys of the written rows, so that the batch is not computed again
            touched = self.spark.read.schema(rows.schema).parquet(path)
        touched.select(*self.keys).distinct().write.mode("overwrite").parquet(f"{self.folder}/touched/{generation}/batch_id={batch_id}")

    def write(self, rows: DataFrame, batch_id: int, touched: DataFrame | None = None) -> None:
        """Store the rows of a batch. Keys in ``touched`` without rows lose those they had."""
        generation = batch_id // self.every
        if generation > self._generation():
            current = self.latest()
            self._put(current, None, generation, generation * self.every - 1)
            self.spark.range(1).write.mode("overwrite").parquet(f"{self.folder}/started/generation={generation}")
        self._put(rows, touched, generation, batch_id)

    def latest(self, before: int | None = None) -> DataFrame:
        """The current rows, or those that were current before batch ``before`` of the newest generation."""
        generation = self._generation()
        last = self._read("touched", generation, before).groupBy(*self.keys).agg(F.max("batch_id").alias("batch_id"))
        return self._read("rows", generation, before).join(last, [*self.keys, "batch_id"], "left_semi").drop("batch_id")


# ---------------------------------------------------------------- windowed aggregates

def window_totals(events: DataFrame, duration: str, slide: str | None, by_movie: bool) -> DataFrame:
    """Number of events and sum of scores per event-time window (and movie): ``(window_start, window_end, [mid], n, s)``."""
    w = F.window("event_time", duration, slide) if slide else F.window("event_time", duration)
    keys = [w.alias("w")] + (["mid"] if by_movie else [])
    agg = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *(["mid"] if by_movie else []), "n", "s")


def window_rows(events: DataFrame, duration: str, slide: str) -> DataFrame:
    """Every event once per sliding window that contains it."""
    w = F.window("event_time", duration, slide)
    return events.select(w.alias("w"), "offset", "uid", "mid", "score", "event_time").select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "offset", "uid", "mid", "score", "event_time")


def run_window_totals(records: DataFrame, folder: str, checkpoint: str, duration: str, slide: str | None, by_movie: bool) -> DataFrame:
    """Keep ``window_totals`` of all valid events current under ``folder`` and return them."""
    totals = window_totals(rating_log.distinct_events(rating_log.rating_events(records)), duration, slide, by_movie)
    store = LatestRows(records.sparkSession, folder, ["window_start", "window_end"] + (["mid"] if by_movie else []))
    run_available(totals.writeStream.outputMode("update").foreachBatch(store.write), checkpoint)
    return store.latest()


def run_window_rows(records: DataFrame, path: str, checkpoint: str, duration: str, slide: str) -> DataFrame:
    """Append ``window_rows`` of all valid events to ``path`` and return them."""
    rows = window_rows(rating_log.distinct_events(rating_log.rating_events(records)), duration, slide)
    run_available(rows.writeStream.format("parquet").option("path", path), checkpoint)
    return records.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- per-user recent events (keyed state)

RECENT_KEEP = 40
RECENT_STATE = "offsets array<bigint>, mids array<bigint>, scores array<double>, times array<bigint>"
RECENT_OUT = "uid bigint, rank int, mid bigint, score double, event_us bigint, offset bigint"


def _timed_events(records: DataFrame) -> DataFrame:
    """Valid events with their time in microseconds, since pandas timestamps end in the year 2262."""
    return rating_log.rating_events(records).select("offset", "uid", "mid", "score", F.unix_micros("event_time").alias("event_us"))


def _keep_latest(key, batches, state):
    """Merge a user's new events into their kept list (at most RECENT_KEEP, newest first)."""
    events = {}
    if state.exists:
        offsets, mids, scores, times = state.get
        events = {o: (t, o, m, sc) for o, m, sc, t in zip(offsets, mids, scores, times)}
    for pdf in batches:
        for o, m, sc, t in zip(pdf["offset"].tolist(), pdf["mid"].tolist(), pdf["score"].tolist(),
                               pdf["event_us"].tolist()):
            events[o] = (t, o, m, sc)
    kept = sorted(events.values(), reverse=True)[:RECENT_KEEP]
    state.update(([e[1] for e in kept], [e[2] for e in kept], [e[3] for e in kept], [e[0] for e in kept]))
    yield pd.DataFrame({"uid": key[0], "rank": range(1, len(kept) + 1), "mid": [e[2] for e in kept],
                        "score": [e[3] for e in kept], "event_us": [e[0] for e in kept],
                        "offset": [e[1] for e in kept]})


def recent_events_stream(records: DataFrame) -> DataFrame:
    """Each touched user's current latest-40 list, emitted per micro-batch (update mode)."""
    kept = _timed_events(records).groupBy("uid").applyInPandasWithState(
        _keep_latest, RECENT_OUT, RECENT_STATE, "update", GroupStateTimeout.NoTimeout)
    return kept.select("uid", "rank", "mid", "score", F.timestamp_micros("event_us").alias("event_time"), "offset")


# ---------------------------------------------------------------- real-time recommendations

RECENT_FOR_SCORING = 20


def user_history_stream(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Per micro-batch, the history of every user it touched: ``(uid, last_mid, recent, rated)``.

    ``last_mid`` is the movie of the latest event, ``recent`` holds the latest 20 events and ``rated`` every movie that
    the user rated, in the stream or in the ``stored`` ratings. Both streams meet in one aggregation by user, whose
    state is the user's own history. Sets make redelivered events count once. Users without events are left out.
    """
    events = _timed_events(records).select("uid", F.struct("offset", "mid", "score", "event_us").alias("event"))
    known = stored.select("uid", "mid").filter("uid is not null")
    histories = events.unionByName(known, allowMissingColumns=True).groupBy("uid").agg(
        F.collect_set("event").alias("events"), F.collect_set("mid").alias("stored"))
    by_time = F.transform("events", lambda e: F.struct(e["event_us"].alias("t"), e["offset"].alias("o"), e["mid"].alias("mid"), e["score"].alias("score")))
    return histories.filter(F.size("events") > 0).select(
        "uid", F.array_max("events")["mid"].alias("last_mid"),
        F.transform(F.slice(F.sort_array(by_time, asc=False), 1, RECENT_FOR_SCORING), lambda e: F.struct(
            e["mid"].alias("r_mid"), e["score"].alias("r_score"))).alias("recent"),
        F.array_union(F.transform("events", lambda e: e["mid"]), "stored").alias("rated"))


class RecommenderSink:
    """foreachBatch sink of the real-time recommender, fed by ``user_history_stream``.

    It re-ranks the candidates of each touched user and stores the list with the touched users, so a user
    whose new list is empty still loses the old one. Work per batch grows with the batch, not with the
    stream or the rating table.
    """

    def __init__(self, spark: SparkSession, folder: str, sims: MovieSimilarity):
        self.spark, self.folder, self.sims = spark, folder.rstrip("/"), sims
        self.lists = LatestRows(spark, f"{self.folder}/lists", ["uid"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        path = f"{self.folder}/histories/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        users = self.spark.read.parquet(path)
        lists = recommend(users.select("uid", F.col("last_mid").alias("mid")), users.select("uid", F.inline("recent")),
                          users.select("uid", F.explode("rated").alias("mid")), self.sims)
        self.lists.write(lists, batch_id, touched=users)


def run_recommender(records: DataFrame, stored: DataFrame, sink: RecommenderSink, checkpoint: str, rejects_path: str) -> DataFrame:
    """Run the recommender on everything available: malformed records to ``rejects_path``, lists via ``sink``.

    The two sinks are independent streaming queries over the same source, each with its own checkpoint;
    they run side by side. Returns the latest lists.
    """
    rejects = start_rejects(records, rejects_path, f"{checkpoint}/rejects")
    run_available(user_history_stream(records, stored).writeStream.outputMode("update").foreachBatch(sink), f"{checkpoint}/histories")
    rejects.awaitTermination()
    return sink.lists.latest()


# ---------------------------------------------------------------- live movie statistics

def rated_pair_stream(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Per micro-batch, what each touched pair of user and movie adds to its movie: ``(mid, n, s)``.

    A pair counts with the score of its event of greatest offset, once per stored row, and with its stored scores
    while it has no event. Everything carries the time of the batch that brought it, which a retried batch
    keeps. What the pair counted for before is therefore known from its own state, and is taken back.
    """
    now = F.current_timestamp()
    events = rating_log.rating_events(records).select("uid", "mid", F.struct("offset", "score", now.alias("seen")).alias("event"))
    known = stored.select("uid", "mid", F.struct("score", now.alias("seen")).alias("row"))
    pairs = events.unionByName(known, allowMissingColumns=True).groupBy("uid", "mid").agg(
        F.collect_set("event").alias("events"), F.count("row").alias("copies"), F.count("row.score").alias("n"),
        F.sum("row.score").alias("s"), F.min("row.seen").alias("stored_at"))
    pairs = pairs.withColumn("now", now)
    old_events = F.filter("events", lambda e: e["seen"] < F.col("now"))

    def counted(events: Column, stored_yet: Column, of_event: Column, of_rows: Column) -> Column:
        return F.when(F.size(events) > 0, of_event).when(stored_yet, of_rows).otherwise(0)

    was_stored = F.coalesce(F.col("stored_at") < F.col("now"), F.lit(False))
    copies = F.greatest("copies", F.lit(1))
    copies_before = F.when(was_stored, copies).otherwise(1)
    rows_sum = F.coalesce("s", F.lit(0.0))
    return pairs.select(
        "mid",
        (counted(F.col("events"), F.lit(True), copies, F.col("n")) - counted(old_events, was_stored, copies_before, F.col("n"))).alias("n"),
        (counted(F.col("events"), F.lit(True), copies * F.array_max("events")["score"], rows_sum)
         - counted(old_events, was_stored, copies_before * F.array_max(old_events)["score"], rows_sum)).alias("s"))


def run_movie_stats(records: DataFrame, stored: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Keep each movie's rating count and mean score current; malformed records go to ``folder/rejects``.

    A batch rewrites the totals of the movies it touched. Returns ``(mid, n, avg_score)``.
    """
    store = LatestRows(records.sparkSession, f"{folder}/stats", ["mid"])

    def add(batch: DataFrame, batch_id: int) -> None:
        changes = batch.groupBy("mid").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        if batch_id > 0:
            changes = changes.withColumn("touched", F.lit(True)).unionByName(
                store.latest(before=batch_id).withColumn("touched", F.lit(False)))
            changes = changes.groupBy("mid").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.max("touched").alias("touched"))
            changes = changes.filter("touched").drop("touched")
        store.write(changes, batch_id)

    rejects = start_rejects(records, f"{folder}/rejects", f"{checkpoint}/rejects")
    run_available(rated_pair_stream(records, stored).writeStream.outputMode("update").foreachBatch(add), f"{checkpoint}/pairs")
    rejects.awaitTermination()
    return store.latest().filter("n > 0").select("mid", "n", (F.col("s") / F.col("n")).alias("avg_score"))

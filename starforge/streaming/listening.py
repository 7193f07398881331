"""Structured Streaming jobs over the listening log.

The log arrives as files; each job reads them as a stream, keeps its result
current, and records progress in a checkpoint folder so a stopped job resumes
where it left off without losing or repeating input.  Results are written
from ``foreachBatch`` into per-batch folders or whole-table overwrites, so a
micro-batch replayed after a failure rewrites exactly what it wrote before.

Each job runs until the files present at start are processed
(``availableNow``); a deployment would run the same query with a processing-
time trigger instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.time import epoch_to_timestamp
from starforge.operators.dedupe import latest_per_key
from starforge.operators.ids import dense_ids
from starforge.plans import listening as L
from starforge.schemas import ACTIVITY_LOG
from starforge.session import scratch_dir, use_defaults
from starforge.sources.files import write_parquet
from starforge.sources.tables import table_path

# Ids of one micro-batch: batch id in the high bits, row number in the low 40.
BATCH_ID_SHIFT = 40

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on executor disks instead of executor memory.

    The newest-play state grows with the number of users, so it must not be bounded by heap size.  Applied only while
    the session still uses the in-memory default; a provider chosen by the user
    is kept.  A checkpoint records its provider on first start, so restarts
    keep using the same one.
    """
    if spark.conf.get(STATE_STORE_CONF, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
        spark.conf.set(ROCKSDB_CHANGELOG_CONF, "true")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def log_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
               source_dir: str | None = None) -> DataFrame:
    """The activity log as a stream of Parquet files.

    ``source_dir`` names a folder of log files; otherwise the data folder's
    ``activity_log.parquet`` is used, whether it is a folder or a single file.
    """
    use_defaults(spark)
    use_disk_state(spark)
    reader = spark.readStream.schema(ACTIVITY_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source_dir:
        return reader.parquet(source_dir)
    path = table_path(data_dir, "activity_log")
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "activity_log.parquet").parquet(data_dir.rstrip("/"))


def _run(query_builder) -> None:
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()


def plays_by_hour_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running plays per UTC hour of day.

    The 24 running counts live in the streaming state; after each micro-batch
    the whole (tiny) result table is rewritten, so a replayed batch leaves the
    same table.  Late and repeated rows are counted like any other.
    """
    out = out_dir or scratch_dir(spark, "plays_by_hour_stream")
    plays = L.plays(log_stream(spark, data_dir, max_files_per_trigger, source_dir))
    counts = (plays.select(F.hour(epoch_to_timestamp("ts", "ms")).alias("hour"))
              .groupBy("hour").agg(F.count(F.lit(1)).alias("plays")))
    result = f"{out}/plays_by_hour"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{out}/checkpoint"))
    if not _is_dir(spark, result):  # no file has arrived yet
        return spark.createDataFrame([], "hour int, plays bigint")
    return spark.read.parquet(result).orderBy("hour")


USER_SCHEMA = "user_id bigint, first_name string, last_name string, gender string, level string"


def user_level_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the user table current from streamed plays, each user as of their newest play.

    The newest play per user is kept in streaming state with ``max_by`` over
    ``(ts, sessionId, itemInSession)``, so an older play arriving late never
    replaces a newer one.  Each micro-batch writes the users it changed as
    Parquet under its own batch id, so a replayed batch rewrites its own rows
    only.  After the run the table is each user's last change.
    """
    out = out_dir or scratch_dir(spark, "user_level_stream")
    plays = L.identified(L.plays(log_stream(spark, data_dir, max_files_per_trigger, source_dir)))
    newest = plays.groupBy(L.user_number().alias("user_id")).agg(F.max_by(
        F.struct(F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level"),
        F.struct(*L.PLAY_ORDER)).alias("_u"))

    changes = f"{out}/user_changes"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("user_id", "_u.*").write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    _run(newest.writeStream.outputMode("update").foreachBatch(publish)
         .option("checkpointLocation", f"{out}/checkpoint"))
    if not _is_dir(spark, changes):  # no file has arrived yet
        return spark.createDataFrame([], USER_SCHEMA)
    stored = spark.read.schema(f"{USER_SCHEMA}, batch_id bigint").parquet(changes)
    return latest_per_key(stored, ["user_id"], ["batch_id"]).drop("batch_id")


SONGPLAYS_SCHEMA = ("songplay_id bigint, start_time timestamp, user_id bigint, level string, song_id string, "
                    "artist_id string, session_id bigint, location string, user_agent string")
NO_DAY = dt.date(1970, 1, 1)  # for a play without time


def songplays_stream_load(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the row-store songplays fact from streamed log files.

    Identical play rows collapse however late they arrive: a micro-batch drops
    the plays whose digest is already stored under the days that it touches, so
    the stream keeps no state.  Each new play is matched to the catalog like
    ``songplays_exact``.  A micro-batch writes its rows, with ids of batch id
    and row number, into its own folder and looks only at earlier ones, so a
    replay rewrites the same rows.
    """
    out = out_dir or scratch_dir(spark, "songplays_stream_load")
    # The catalog is static: reduce it to one song per match key once and store
    # it, so a micro-batch only joins instead of re-aggregating the catalog.
    write_parquet(L.song_lookup(L.read_catalog(spark, data_dir)), f"{out}/song_lookup")
    plays = L.plays(log_stream(spark, data_dir, max_files_per_trigger, source_dir))
    table = f"{out}/songplays"
    schema = f"{SONGPLAYS_SCHEMA}, _digest binary, batch_id bigint, day date"

    def append(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        session.conf.set("spark.sql.adaptive.enabled", "true")  # off in streams; splits the join of a hit song
        digest = F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in batch.columns])), 256))
        day = F.coalesce(F.to_date(epoch_to_timestamp("ts", "ms")), F.lit(NO_DAY))
        new = batch.distinct().select("*", digest.alias("_digest"), day.alias("day"))
        if _is_dir(session, table):
            days = [r["day"] for r in new.select("day").distinct().collect()]
            known = session.read.schema(schema).parquet(table).where(
                (F.col("batch_id") < batch_id) & F.col("day").isin(days))
            new = new.join(known.select("day", "_digest"), ["day", "_digest"], "left_anti")
        matched = L.match_song(new, session.read.parquet(f"{out}/song_lookup"))
        numbered = dense_ids(L._fact_columns(matched, "ms", "_digest", "day"), ["start_time", "session_id"], "_n", start=0)
        rows = numbered.select(
            (F.lit(batch_id).cast("long") * F.lit(1 << BATCH_ID_SHIFT) + F.col("_n")).alias("songplay_id"),
            *L._FACT_COLUMNS, "_digest", "day")
        rows.write.mode("overwrite").partitionBy("day").parquet(f"{table}/batch_id={batch_id}")

    _run(plays.writeStream.outputMode("append").foreachBatch(append)
         .option("checkpointLocation", f"{out}/checkpoint"))
    if not _is_dir(spark, table):
        return spark.createDataFrame([], SONGPLAYS_SCHEMA)
    return spark.read.schema(schema).parquet(table).drop("_digest", "batch_id", "day")

"""Viewer totals per game, streamer and language, updated incrementally as polls arrive.

Running totals are held in Spark's state store. Each micro-batch writes only new or updated totals, to a partition
labelled with the batch ID, and readers take each key from its latest partition. Replays are idempotent: a replayed
batch overwrites its own partition with the same totals, so nothing is double-counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludolake.operators.dedupe import keep_best
from ludolake.operators.shape import conform_to_schema, union_all
from ludolake.operators.skew import broadcast_if_small, lookup_join
from ludolake.plans.streams import clean_streams
from ludolake.runtime import checkpointed, session_settings, get_shuffle_partitions
from ludolake.sources.zone import Zone
from ludolake.streaming.append import read_observation_stream

TOTALS_SCHEMA = """
    app_id bigint, title string, user_name string, language string, viewer_count bigint, observations bigint,
    last_seen timestamp"""

# Compact all totals into one partition at this interval, so that readers never merge more partitions than this.
BATCHES_PER_FULL_SNAPSHOT = 24

_DATASET = "totals"
_FULL_SNAPSHOT_SUFFIX = "-full"

# Stateful streams have no adaptive query execution (AQE) to handle skew, so the join on title is salted.
_NUM_SALT_BUCKETS = 16

# Keys never expire, so keep the state on disk in RocksDB and upload only its changelog with each batch.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return the latest totals per key. Observations are append-only, so the latest row has the highest count."""
    return keep_best(totals, ["app_id", "user_name", "language"], "observations DESC")


def update_audience(
    spark: SparkSession,
    input_dir: str,
    target_dir: str,
    games: DataFrame,
    files_per_batch: int | None = None,
    batches_per_full_snapshot: int = BATCHES_PER_FULL_SNAPSHOT,
    state_partitions: int | None = None,
    form: str = "rows",
) -> StreamingQuery:
    """Add new observations from `input_dir` (see `read_observation_stream`) to the totals in `target_dir`, then stop.

    `games` is a persisted game master table. Observations of other games, or without a viewer count, are filtered out
    before they reach the state store. `state_partitions` defaults to the session's shuffle partition count and cannot
    be changed after the first run.
    """
    zone = Zone(spark, target_dir)
    titles = games.select("app_id", "title")

    def write_batch(updated_totals: DataFrame, batch_id: int) -> None:
        # Keep `titles` on the left: a join runs in its left side's session, and the stream's session has AQE disabled.
        totals = conform_to_schema(
            lookup_join(titles, checkpointed(updated_totals), "title", "inner"),
            TOTALS_SCHEMA,
        )
        label = f"{batch_id:012d}"
        compacted_partitions = ()
        if (batch_id + 1) % batches_per_full_snapshot == 0:
            label = label + _FULL_SNAPSHOT_SUFFIX
            compacted_partitions = zone.parts(_DATASET)
            totals = _get_latest_totals(
                union_all(zone.read_parts(_DATASET, TOTALS_SCHEMA), totals)
            )
        zone.replace_parts(_DATASET, totals, F.lit(label), retired=compacted_partitions)

    observations = clean_streams(
        read_observation_stream(spark, input_dir, form, files_per_batch)
    )
    salts = F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1))).alias("salt")
    salted_titles = broadcast_if_small(
        games.select(F.col("title").alias("game_name"), salts)
    )
    running_totals = (
        observations.dropna(subset=["game_name", "viewer_count"])
        .withColumn("salt", F.pmod(F.hash("id"), F.lit(_NUM_SALT_BUCKETS)))
        .join(salted_titles, ["game_name", "salt"], "semi")
        .groupBy(F.col("game_name").alias("title"), "user_name", "language")
        .agg(
            F.sum("viewer_count").alias("viewer_count"),
            F.count("*").alias("observations"),
            F.max("snapshot_ts").alias("last_seen"),
        )
    )
    writer = (
        running_totals.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": state_partitions
        or get_shuffle_partitions(spark)
    }
    with session_settings(
        running_totals.sparkSession, _STATE_STORE_CONF | shuffle_conf
    ):
        return writer.start(checkpointLocation=f"{target_dir}/progress")


def read_audience(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the current totals maintained by `update_audience`."""
    return _get_latest_totals(
        Zone(spark, target_dir).read_parts(_DATASET, TOTALS_SCHEMA)
    )

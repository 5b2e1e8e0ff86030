"""Structured Streaming over the daily feed.

The source is a folder that receives the feed's lines as Parquet files (the
box_score_lines layout), one file per arrival, read in arrival order.  Both
streams keep their progress and state in a checkpoint folder, and every sink
write is keyed by the micro-batch id, so a replayed batch after a restart
overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from courtstat.functions.values import read_number
from courtstat.operators.analysis import player_season_analysis
from courtstat.schema import ANALYSIS_COLUMNS, BOX_SCORE_COLUMNS, SEASON_KEYS, empty_box_scores
from courtstat.sources import feed
from courtstat.sources.sinks import overwrite_partitions

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


#: So many waiting files are taken up at once. Each micro-batch has a fixed cost, and one reads what earlier ones stored.
FILES_PER_BATCH = 1000


def read_feed_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The feed folder as a stream, oldest file first."""
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def _batch_id(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- season totals


@dataclass
class SeasonStreamStore:
    """Folders of the streaming season table: state, changelog, checkpoint."""

    root: str

    @property
    def deliveries(self) -> str:
        return f"{self.root}/deliveries"

    @property
    def rows(self) -> str:
        return f"{self.root}/rows"

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("batch", T.StringType()),
    ]
)


ROWS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BOX_SCORE_COLUMNS] + LINES_SCHEMA.fields[:3] + DELIVERY_SCHEMA.fields[2:]
)


def _latest(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("file_name").agg(
        F.max_by(F.struct("received_at", "batch"), F.struct("received_at", "batch")).alias("_d")
    ).select("file_name", "_d.received_at", "_d.batch")


def _season_batch(store: SeasonStreamStore):
    def process(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        batch = _batch_id(batch_id)
        known = _read_or_empty(spark, store.deliveries, DELIVERY_SCHEMA)
        before = _latest(known.where(F.col("batch") < batch))
        # Deliveries of this batch that are newer than what earlier batches hold.
        arrived = feed.latest_deliveries(lines)
        newer = arrived.join(
            before.select("file_name", F.col("received_at").alias("_prev")), "file_name", "left"
        ).where(F.col("_prev").isNull() | (F.col("received_at") > F.col("_prev"))).drop("_prev")
        # The micro-batch can be recomputed from the source after a failure, so
        # persisting (not checkpointing) it is enough to read it several times.
        newer = newer.persist()
        new_deliveries = newer.select("file_name", "received_at").distinct().withColumn(
            "batch", F.lit(batch)
        )
        rows = feed.feed_rows(newer).withColumn("batch", F.lit(batch))
        overwrite_partitions(rows, store.rows, ["batch"])

        # Player-seasons touched by the new rows or by the rows they replace.
        all_rows = _read_or_empty(spark, store.rows, ROWS_SCHEMA)
        replaced = before.join(new_deliveries.select("file_name"), "file_name", "left_semi")
        touched = (
            all_rows.join(
                new_deliveries.unionByName(replaced), ["file_name", "received_at", "batch"], "left_semi"
            )
            .select(*SEASON_KEYS)
            .distinct()
            .persist()
        )
        current = _latest(before.unionByName(new_deliveries))
        live = all_rows.join(current, ["file_name", "received_at", "batch"], "left_semi")
        affected = live.join(
            touched, [live[k].eqNullSafe(touched[k]) for k in SEASON_KEYS], "left_semi"
        ).select(*BOX_SCORE_COLUMNS)
        recomputed = player_season_analysis(affected).withColumn("deleted", F.lit(False))
        gone = touched.join(
            recomputed, [touched[k].eqNullSafe(recomputed[k]) for k in SEASON_KEYS], "left_anti"
        )
        tombstones = gone.select(
            *SEASON_KEYS,
            *[F.lit(None).cast(recomputed.schema[c].dataType).alias(c) for c in ANALYSIS_COLUMNS[2:]],
            F.lit(True).alias("deleted"),
        )
        changes = recomputed.unionByName(tombstones).withColumn("batch", F.lit(batch))
        overwrite_partitions(changes, store.changes, ["batch"])
        # Record the deliveries last; a replay of this batch rewrites the same
        # partitions and finds the same earlier state.
        overwrite_partitions(new_deliveries, store.deliveries, ["batch"])
        touched.unpersist()
        newer.unpersist()

    return process


def start_season_totals_stream(
    spark: SparkSession, source: str, store: SeasonStreamStore, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Keep the player-season table of the feed current as deliveries arrive.

    A re-delivered file replaces its earlier delivery: the player-seasons of
    both are recomputed from every file's latest delivery.  Updated rows are
    appended to a changelog keyed by batch.  Several arrivals may share a
    micro-batch; within it, each file's latest delivery wins.
    """
    return (
        read_feed_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(_season_batch(store))
        .option("checkpointLocation", store.checkpoint)
        .start()
    )


def current_season_totals(spark: SparkSession, store: SeasonStreamStore) -> DataFrame:
    """The latest changelog row of each player-season, deleted ones left out."""
    table = player_season_analysis(empty_box_scores(spark)).schema.fields
    more = [T.StructField("deleted", T.BooleanType()), T.StructField("batch", T.StringType())]
    changes = _read_or_empty(spark, store.changes, T.StructType(table + more))
    w = Window.partitionBy(*SEASON_KEYS).orderBy(F.col("batch").desc())
    latest = changes.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    return latest.where(~F.col("deleted")).select(*ANALYSIS_COLUMNS)


# ---------------------------------------------------------------- team points with a watermark


@dataclass
class TeamPointsStore:
    root: str

    @property
    def updates(self) -> str:
        return f"{self.root}/updates"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def _lateness_delay(days: int) -> str:
    """Spark treats an event exactly at the watermark as late, while a delivery
    exactly `days` behind the newest game date still counts.  Game dates are
    whole days, so any delay above `days` days and at most `days + 1` keeps
    that boundary; half a day is used."""
    return f"{days * 24 + 12} hours"


def start_team_points_stream(
    spark: SparkSession, source: str, store: TeamPointsStore, days: int = 3, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Daily team points per delivery, dropping deliveries too far behind in game date.

    The event time is the delivery's game date (from its file name), with an
    event-time watermark of `days` days: Spark drops rows of a later batch
    whose game date falls behind the newest game date seen so far by more than
    that.  Deliveries that share a batch are told apart when the result is read,
    so it doesn't depend on how they fell into batches.  State is aggregated per (delivery, team) in update mode; each
    batch's updated rows go to a sink folder keyed by batch id.  Lines that are
    no rows count for no team but keep their delivery in the state, so one
    without any valid row still moves the watermark and replaces its earlier copy.
    """
    lines = read_feed_stream(spark, source, files_per_batch)
    rows = feed.split_lines(lines).withColumn(
        "event_time", feed.delivery_game_date("file_name").cast("timestamp")
    )
    per_team = (
        rows.withWatermark("event_time", _lateness_delay(days))
        .groupBy("file_name", "received_at", "event_time", "Team")
        .agg(
            F.sum(read_number("PTS")).alias("points"),
            F.count(F.when(F.col("_kind") == "row", F.lit(1))).alias("players"),
        )
    )

    def sink(updates: DataFrame, batch_id: int) -> None:
        marks = {"allowed_days": F.lit(days), "batch": F.lit(_batch_id(batch_id))}
        overwrite_partitions(updates.withColumns(marks), store.updates, ["batch"])

    # With several stateful operators allowed, Spark filters late rows by the watermark of the batch before.
    several = "spark.sql.streaming.statefulOperator.allowMultiple"
    before = spark.conf.get(several, "true")
    spark.conf.set(several, "false")
    try:
        return (
            per_team.writeStream.outputMode("update")
            .foreachBatch(sink)
            .option("checkpointLocation", store.checkpoint)
            .start()
        )
    finally:
        spark.conf.set(several, before)


def current_team_points(spark: SparkSession, store: TeamPointsStore) -> DataFrame:
    """Per (game_date, Team): points and players of each file's latest accepted delivery.

    A delivery is accepted unless its game date lies more than the allowed days behind
    the newest one that arrived strictly earlier.
    """
    updates = spark.read.parquet(store.updates)
    w = Window.partitionBy("file_name", "received_at", "event_time", "Team").orderBy(F.col("batch").desc())
    latest_values = updates.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    # One row per moment of arrival, few enough for a single task.
    earlier = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    moments = updates.groupBy("received_at").agg(F.max("event_time").alias("_date"), F.max("allowed_days").alias("_days"))
    due = moments.select("received_at", F.date_sub(F.to_date(F.max("_date").over(earlier)), F.col("_days")).alias("_due"))
    in_time = F.coalesce(F.to_date("event_time") >= F.col("_due"), F.lit(True))
    latest_values = latest_values.join(due, "received_at").where(in_time)
    newest = latest_values.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    accepted = latest_values.join(newest, ["file_name", "received_at"], "left_semi")
    return (
        accepted.where(F.col("Team").isNotNull())
        .groupBy(F.to_date("event_time").alias("game_date"), "Team")
        .agg(F.sum("points").alias("points"), F.sum("players").cast("long").alias("players"))
    )

"""Batch jobs that read and write: the CSV-to-Parquet season job, publishing,
feed ingestion with a commit log, incremental merges and partition overwrites.

Every job writes below folders given by the caller and is safe to rerun: data
files are written first and a small commit log last, so a run that stops half
way leaves files nobody reads, and the next run redoes the same work.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtstat.operators import corrections
from courtstat.operators.analysis import player_season_analysis
from courtstat.operators.clean import clean_box_scores
from courtstat.plans.dashboard import refresh_dashboard
from courtstat.plans.register import NameRegister, with_namesakes
from courtstat.schema import BOX_SCORE_COLUMNS, SEASON_KEYS, warn
from courtstat.sources import feed
from courtstat.sources.csv import ingest_box_scores
from courtstat.sources.sinks import overwrite_partitions, parquet_overwrite, register_table, sql_query
from courtstat.sources.tables import box_score_lines, box_scores, checkpointed, salaries, work_area

# ---------------------------------------------------------------- season job


def publish_season_table(spark: SparkSession, analysis: DataFrame, path: str, table: str) -> DataFrame:
    """Overwrite `path` with the table, register (or refresh) it as `table`, read it back."""
    parquet_overwrite(analysis, path)
    return register_table(spark, table, path)


def season_analysis_job(
    spark: SparkSession, input_path: str, output_path: str, table: str, allow_empty: bool = False
) -> DataFrame:
    """CSV box scores with the malformed header -> published player-season table.

    When the input has no data line or the wrong width, nothing is published
    (unless allow_empty), the previous output stays, and a warning names the
    cause.  Returns the published table read back by name.
    """
    ingested = ingest_box_scores(spark, input_path)
    if ingested.ok or allow_empty:
        return publish_season_table(spark, player_season_analysis(ingested.rows), output_path, table)
    warn(f"nothing published to {output_path}: {ingested.problem}")
    if spark.catalog.tableExists(table):
        return spark.table(table)
    return player_season_analysis(ingested.rows)


# ---------------------------------------------------------------- feed ingest


LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("batch", T.StringType()),
    ]
)


@dataclass
class FeedStore:
    """Folders of the ingested feed: parsed rows, quarantined lines, commit log."""

    root: str

    @property
    def rows(self) -> str:
        return f"{self.root}/rows"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def log(self) -> str:
        return f"{self.root}/log"

    @property
    def applied(self) -> str:
        return f"{self.root}/applied"


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def _latest_per_file(log: DataFrame) -> DataFrame:
    """The latest committed delivery of each file (and the batch holding it)."""
    return log.groupBy("file_name").agg(
        F.max_by(F.struct("received_at", "batch"), "received_at").alias("_d")
    ).select("file_name", "_d.received_at", "_d.batch")


def _new_batch_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def ingest_feed(spark: SparkSession, lines: DataFrame, store: FeedStore) -> DataFrame:
    """Parse deliveries not yet committed; return the newly committed (file, received_at).

    Only each file's latest delivery is parsed, and only when it is newer than
    the file's committed delivery.  Rows and quarantined lines are written
    under a fresh batch folder, then the deliveries are appended to the log:
    readers only see batches named in the log, so a rerun after a stop adds
    nothing twice.
    """
    log = _read_log(spark, store.log)
    committed = _latest_per_file(log).select("file_name", F.col("received_at").alias("_done"))
    latest = feed.latest_deliveries(lines)
    fresh = latest.join(committed, "file_name", "left").where(
        F.col("_done").isNull() | (F.col("received_at") > F.col("_done"))
    ).drop("_done")
    fresh = checkpointed(fresh)
    deliveries = fresh.select("file_name", "received_at").distinct()
    if deliveries.isEmpty():
        return spark.createDataFrame([], LOG_SCHEMA)
    batch = _new_batch_id()
    rows = feed.feed_rows(fresh).withColumn("batch", F.lit(batch))
    overwrite_partitions(rows, store.rows, ["batch"])
    bad = feed.quarantined_lines(fresh).withColumn("batch", F.lit(batch))
    overwrite_partitions(bad, store.quarantine, ["batch"])
    entries = deliveries.withColumn("batch", F.lit(batch))
    entries.write.mode("append").parquet(store.log)
    return entries


def current_feed_rows(spark: SparkSession, store: FeedStore) -> DataFrame:
    """Rows of each file's latest committed delivery (29 strings + provenance)."""
    latest = _latest_per_file(_read_log(spark, store.log))
    try:
        rows = spark.read.parquet(store.rows)
    except AnalysisException:
        return _empty_feed_rows(spark)
    return rows.join(latest, ["file_name", "received_at", "batch"], "left_semi").select(
        *BOX_SCORE_COLUMNS, "file_name", "line_no", "received_at"
    )


def current_quarantine(spark: SparkSession, store: FeedStore) -> DataFrame:
    latest = _latest_per_file(_read_log(spark, store.log))
    try:
        bad = spark.read.parquet(store.quarantine)
    except AnalysisException:
        return spark.createDataFrame(
            [], "file_name string, line_no bigint, received_at timestamp, line string, "
            "field_count int, reason string"
        )
    return bad.join(latest, ["file_name", "received_at", "batch"], "left_semi").select(
        "file_name", "line_no", "received_at", "line", "field_count", "reason"
    )


def _empty_feed_rows(spark: SparkSession) -> DataFrame:
    fields = [T.StructField(c, T.StringType()) for c in BOX_SCORE_COLUMNS] + [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    return spark.createDataFrame([], T.StructType(fields))


# ---------------------------------------------------------------- incremental merge


def _keys_of(rows: DataFrame) -> DataFrame:
    return rows.select(*SEASON_KEYS).distinct()


def _null_safe_keys(left: DataFrame, right: DataFrame):
    return [left[k].eqNullSafe(right[k]) for k in SEASON_KEYS]


def merge_feed_into_season_table(
    spark: SparkSession, base_rows: DataFrame, store: FeedStore, table_root: str, table: str
) -> DataFrame:
    """Upsert the player-seasons touched by newly committed feed deliveries.

    Touched keys come from the new deliveries' rows and from the rows of the
    deliveries they replace.  Those keys are recomputed from the base rows
    plus every file's latest delivery; all other rows of the published table
    are kept.  The merged table is written as a new version folder and the
    table name re-pointed to it; deliveries are then recorded as applied, so a
    rerun with nothing new changes nothing and a stop before that record only
    repeats the same recomputation.
    """
    log = _read_log(spark, store.log)
    applied = _read_log(spark, store.applied)
    latest = _latest_per_file(log)
    applied_latest = _latest_per_file(applied)
    pending = latest.join(applied_latest, ["file_name", "received_at", "batch"], "left_anti")
    pending = checkpointed(pending)
    if pending.isEmpty():
        return spark.table(table)
    try:
        all_rows = spark.read.parquet(store.rows)
    except AnalysisException:
        all_rows = _empty_feed_rows(spark).withColumn("batch", F.lit(None).cast("string"))
    replaced = applied_latest.join(pending.select("file_name"), "file_name", "left_semi")
    touched_rows = all_rows.join(
        pending.unionByName(replaced), ["file_name", "received_at", "batch"], "left_semi"
    )
    touched = checkpointed(_keys_of(touched_rows))
    # The touched seasons are a handful of labels; filtering the base rows on
    # them lets a Season-partitioned base table be read for those seasons only.
    seasons = [r[0] for r in touched.select("Season").distinct().collect()]
    in_seasons = F.col("Season").isin([s for s in seasons if s is not None])
    if None in seasons:
        in_seasons = in_seasons | F.col("Season").isNull()
    feed_now = current_feed_rows(spark, store).select(*BOX_SCORE_COLUMNS)
    combined = base_rows.where(in_seasons).select(*BOX_SCORE_COLUMNS).unionByName(feed_now)
    affected_rows = combined.join(touched, _null_safe_keys(combined, touched), "left_semi")
    recomputed = player_season_analysis(affected_rows)
    current = spark.table(table)
    kept = current.join(touched, _null_safe_keys(current, touched), "left_anti")
    merged = kept.unionByName(recomputed.select(*current.columns))
    version = f"{table_root}/v-{_new_batch_id()}"
    parquet_overwrite(merged, version)
    result = register_table(spark, table, version)
    pending.write.mode("append").parquet(store.applied)
    return result


def season_totals_as_of(base_rows: DataFrame, lines: DataFrame, moment: str) -> DataFrame:
    """The player-season table counting only feed deliveries received by `moment`."""
    known = feed.latest_deliveries(feed.deliveries_received_by(lines, moment))
    rows = base_rows.select(*BOX_SCORE_COLUMNS).unionByName(
        feed.feed_rows(known).select(*BOX_SCORE_COLUMNS)
    )
    return player_season_analysis(rows)


def overwrite_season_partitions(typed_batch: DataFrame, path: str) -> None:
    """Replace only the Season partitions present in the batch; others stay untouched."""
    overwrite_partitions(typed_batch, path, ["Season"])


def read_season_partitioned(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a Season-partitioned folder back with Season as text, in `columns` order."""
    sample = spark.read.option("basePath", path).parquet(path)
    schema = T.StructType(
        [f for f in sample.schema.fields if f.name != "Season"] + [T.StructField("Season", T.StringType())]
    )
    return spark.read.schema(schema).parquet(path).select(*columns)


# ---------------------------------------------------------------- queries over a data folder


def feed_file_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_file_lateness(box_score_lines(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.redelivered_files(box_score_lines(spark, data_dir))


def feed_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_duplicate_lines(box_score_lines(spark, data_dir))


def stat_corrections_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return corrections.stat_corrections_log(box_score_lines(spark, data_dir))


def feed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.quarantined_lines(feed.latest_deliveries(box_score_lines(spark, data_dir)))


def feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every delivery into a fresh store (twice: the rerun adds nothing)."""
    store = FeedStore(work_area(spark, "feed"))
    lines = box_score_lines(spark, data_dir)
    ingest_feed(spark, lines, store)
    ingest_feed(spark, lines, store)
    return current_feed_rows(spark, store)


def season_totals_as_of_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season table as known at 2022-04-15 00:00 UTC."""
    return season_totals_as_of(
        box_scores(spark, data_dir), box_score_lines(spark, data_dir), "2022-04-15 00:00:00+00:00"
    )


def publish_season_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the season table twice to one folder and read it back by name."""
    path = work_area(spark, "season-table") + "/player_season_analysis"
    analysis = player_season_analysis(box_scores(spark, data_dir))
    publish_season_table(spark, analysis, path, "player_season_analysis")
    return publish_season_table(spark, analysis, path, "player_season_analysis")


# Ad-hoc question asked of the published table: per season, how many players
# reached a minimum of games, their games, the best scoring rate and the
# average true shooting.
SEASON_SUMMARY_SQL = """
SELECT Season,
       COUNT(*) AS players,
       SUM(GamesPlayed) AS games,
       MAX(PPG) AS best_ppg,
       AVG(TS_PCT) AS avg_ts_pct
FROM player_season_analysis
WHERE GamesPlayed >= :min_games
GROUP BY Season
"""


def season_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    publish_season_table_query(spark, data_dir)
    return sql_query(spark, SEASON_SUMMARY_SQL, {"min_games": 1})


def season_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-partitioned typed box scores, then overwrite the seasons a feed batch touches."""
    path = work_area(spark, "by-season") + "/box_scores"
    raw = box_scores(spark, data_dir)
    typed = clean_box_scores(raw)
    columns = typed.columns
    overwrite_season_partitions(typed, path)
    store = FeedStore(work_area(spark, "feed"))
    ingest_feed(spark, box_score_lines(spark, data_dir), store)
    feed_typed = clean_box_scores(current_feed_rows(spark, store).select(*BOX_SCORE_COLUMNS))
    batch = typed.where(F.col("Season") == "2021-22").unionByName(feed_typed)
    overwrite_season_partitions(batch, path)
    return read_season_partitioned(spark, path, columns)


def player_name_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """A register of the names in box scores and salaries, then also those that the feed brings."""
    register = NameRegister(work_area(spark, "names"))
    known, paid = box_scores(spark, data_dir), salaries(spark, data_dir)
    register.add(known.select("PLAYER_NAME").union(paid.select("player_name")))
    delivered = feed_ingest_job(spark, data_dir)
    register.add(delivered.select("PLAYER_NAME"))
    columns = ["PLAYER_NAME", "GAME_DATE", "Team"]
    return with_namesakes(register.read(spark), known.select(*columns).union(delivered.select(*columns)))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the season table and builds the dashboard's table from it."""
    publish_season_table_query(spark, data_dir)
    return refresh_dashboard(spark, "player_season_analysis", work_area(spark, "dashboard") + "/table", "player_dashboard")

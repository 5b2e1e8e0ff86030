"""A lasting register of player names: every spelling ever seen, and the player id of its normal form."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstat.functions.names import person_name
from courtstat.functions.values import game_date
from courtstat.sources.tables import checkpointed

SCHEMA = "name_text string, norm_name string, player_id long"


@dataclass(frozen=True)
class NameRegister:
    """The register in the folder `path`. Rows are only ever added, so an id once given stays."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """(name_text, norm_name, player_id) of all spellings; no rows before the first run."""
        try:
            return spark.read.schema(SCHEMA).parquet(self.path)
        except AnalysisException:
            return spark.createDataFrame([], SCHEMA)

    def add(self, names: DataFrame) -> int:
        """Enters the texts of the one column of `names` that are new, and says how many there were.

        A spelling of a known player takes that player's id. New players are numbered
        above all earlier ids within each task, so nothing is sorted. A run that stops
        half way leaves whole rows; the next one adds those that are missing.
        """
        spark, known = names.sparkSession, self.read(names.sparkSession)
        texts = names.toDF("name_text").where("name_text IS NOT NULL").distinct()
        new = checkpointed(texts.join(known, "name_text", "left_anti").withColumn("norm_name", person_name("name_text")))
        n_new = new.count()
        if n_new:
            players = known.select("norm_name", "player_id").distinct()
            highest = known.agg(F.max("player_id")).first()[0]
            number = F.monotonically_increasing_id() + (0 if highest is None else highest + 1)
            unknown = new.select("norm_name").distinct().join(players, "norm_name", "left_anti")
            numbered = checkpointed(unknown.select("norm_name", number.alias("player_id")))
            new.join(players.unionByName(numbered), "norm_name").select("name_text", "norm_name", "player_id").write.mode("append").parquet(self.path)
            spark.catalog.refreshByPath(self.path)
        return n_new


def with_namesakes(register: DataFrame, rows: DataFrame) -> DataFrame:
    """The register with `has_namesakes`: whether the box-score rows show one name in two teams on one date.

    Only the first and last team of each name and date are compared, so no list of teams
    is kept however many rows share a name.
    """
    played = rows.select(F.col("PLAYER_NAME").alias("name_text"), game_date("GAME_DATE").alias("date"), "Team")
    by_text = played.where("name_text IS NOT NULL AND date IS NOT NULL AND Team IS NOT NULL").groupBy("name_text", "date").agg(
        F.min("Team").alias("first"), F.max("Team").alias("last")
    )
    by_player = by_text.join(register, "name_text").groupBy("player_id", "date").agg((F.min("first") < F.max("last")).alias("apart"))
    apart = by_player.where("apart").select("player_id").distinct().withColumn("has_namesakes", F.lit(True))
    return register.join(apart, "player_id", "left").select(
        "name_text", "norm_name", "player_id", F.coalesce("has_namesakes", F.lit(False)).alias("has_namesakes")
    )

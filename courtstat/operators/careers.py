"""Whole careers: who is one person, and how scoring develops from season to season."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from courtstat.functions.names import person_name
from courtstat.functions.values import game_date, short_season

#: One person's first and last season lie at most so many years apart.
LONGEST_CAREER = 25


def typical_career_arc(seasons: DataFrame) -> DataFrame:
    """For each career season how many players reach it, their scoring, its change, and the share that plays on.

    Takes (player, season, games, ppg). Seasons without games or rate are left out, and
    missing ones are not filled. Whether a player goes on after the newest season isn't
    known yet, so rows of that season don't count for `lasting_share`.
    """
    career = Window.partitionBy("player").orderBy("season")
    played = seasons.where("games >= 1 AND ppg IS NOT NULL").select(
        F.row_number().over(career).cast("long").alias("career_season"),
        "season",
        "ppg",
        (F.col("ppg") - F.lag("ppg").over(career)).alias("change"),
        F.lead("season").over(career).isNotNull().alias("goes_on"),
    )
    # From here on there is one row per position and season, so a single task can find the newest season.
    cells = played.groupBy("career_season", "season").agg(
        F.count("*").alias("players"), F.sum("ppg").alias("ppg"), F.sum("change").alias("change"), F.count_if("goes_on").alias("lasting")
    )
    earlier = F.col("season") < F.max("season").over(Window.partitionBy())
    return (
        cells.withColumn("decided", F.when(earlier, F.col("players")))
        .groupBy("career_season")
        .agg(
            F.sum("players").alias("players"),
            (F.sum("ppg") / F.sum("players")).alias("mean_ppg"),
            (F.sum("change") / F.sum("players")).alias("mean_change"),
            (F.sum("lasting") / F.sum("decided")).alias("lasting_share"),
        )
    )


def split_people(stints: list[dict]) -> list[int]:
    """For the stints of one name, each with Team, year and contested days, the position of the first one of the same person.

    A stint joins the first person it doesn't clash with. So every later person has a
    stint that clashes with each earlier one, and no two of them could be merged.
    """
    people, found = [], []
    for position, stint in enumerate(stints):
        for person in people:
            years = [y for y in (*person["years"], stint["year"]) if y is not None]
            near = not years or max(years) - min(years) <= LONGEST_CAREER
            if near and all(person["days"].get(day, stint["Team"]) == stint["Team"] for day in stint["days"]):
                break
        else:
            person = {"first": position, "years": [], "days": {}}
            people.append(person)
        person["days"].update(dict.fromkeys(stint["days"], stint["Team"]))
        if stint["year"] is not None:
            person["years"] = [min([*person["years"], stint["year"]]), max([*person["years"], stint["year"]])]
        found.append(person["first"])
    return found


@F.pandas_udf(ArrayType(IntegerType()))
def _first_stints(stints: pd.Series) -> pd.Series:
    return stints.map(split_people)


def player_identities(box_scores: DataFrame) -> DataFrame:
    """(norm_name, season, Team, person_id): spellings of a name joined, namesakes kept apart.

    One name in two teams on one day, or in seasons over LONGEST_CAREER years apart, is
    more than one person. Only the days on which a name is in several teams are kept
    with its stints, so a name's row is bounded by seasons, teams and days, not by the
    number of rows. Ids are unique within a run, not from run to run.
    """
    known = box_scores.where("PLAYER_NAME IS NOT NULL AND Season IS NOT NULL AND Team IS NOT NULL")
    days = known.select("PLAYER_NAME", short_season("Season").alias("season"), "Team", game_date("GAME_DATE").alias("day")).distinct()
    names = known.select("PLAYER_NAME").distinct().withColumn("norm_name", person_name("PLAYER_NAME"))
    one_day = Window.partitionBy("norm_name", "day")
    contested = F.col("day").isNotNull() & (F.min("Team").over(one_day) != F.max("Team").over(one_day))
    stints = (
        days.join(names, "PLAYER_NAME")
        .select("norm_name", "season", "Team", F.when(contested, F.col("day")).alias("day"))
        .groupBy("norm_name", "season", "Team")
        .agg(F.collect_set(F.unix_date("day")).alias("days"))
    )
    year = F.substring("season", 1, 4)
    stint = F.struct("season", "Team", F.when(year.rlike("^[0-9]{4}$"), year.try_cast("int")).alias("year"), "days")
    per_name = stints.groupBy("norm_name").agg(F.sort_array(F.collect_list(stint)).alias("stints"))
    told = per_name.withColumn("first", _first_stints("stints"))
    rows = told.select("norm_name", "first", F.posexplode("stints").alias("position", "stint"))
    # The stints of a name follow each other, so the number of the person's first one is found by counting back.
    person = F.monotonically_increasing_id() - F.col("position") + F.get("first", F.col("position"))
    return rows.select("norm_name", "stint.season", "stint.Team", person.alias("person_id"))

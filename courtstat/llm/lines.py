"""Removing lines that earlier documents already hold.

The lines seen so far are kept as sorted runs of line hashes with the document that
owns each. Documents come in batches in the order of their ids. A batch keeps one row
per new line, merge-anti-joins it with the runs, and adds the rest as a run of its own.
When a level has enough runs, they are merged into one run of the next level, so the
number of runs grows with the logarithm of the number of batches.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstat.llm.text import last_where, let, packed
from courtstat.sources.tables import checkpointed, work_area

SHORTEST_KEY = 10
BATCHES = 4
RUNS_PER_LEVEL = 3
SPACE = " \t\n\x0b\x0c\r"
LINE = ["line_hash", "line_check"]


@dataclass(frozen=True)
class Run:
    level: int
    path: str


@dataclass(frozen=True)
class LineRuns:
    """The runs below `folder`. Adding a batch gives a new value; files are only added, never changed."""

    folder: str
    runs: tuple[Run, ...] = field(default=())
    written: int = 0

    def read(self, spark: SparkSession) -> DataFrame:
        """(line_hash, line_check, owner): each line once, with the document that may keep it."""
        if not self.runs:
            return spark.createDataFrame([], "line_hash long, line_check int, owner long")
        return reduce(DataFrame.unionByName, (spark.read.parquet(r.path) for r in self.runs))

    def add(self, lines: DataFrame) -> LineRuns:
        """Adds the lines (line_hash, line_check, owner) of a batch whose documents come after all added before."""
        new = lines.groupBy(*LINE).agg(F.min("owner").alias("owner"))
        if self.runs:
            new = new.join(self.read(lines.sparkSession).hint("merge"), LINE, "left_anti")
        return self._write(new, 0)._compacted(lines.sparkSession)

    def _write(self, lines: DataFrame, level: int) -> LineRuns:
        path = f"{self.folder}/run-{self.written:05d}"
        lines.sortWithinPartitions(*LINE).write.parquet(path)
        return replace(self, runs=(*self.runs, Run(level, path)), written=self.written + 1)

    def _compacted(self, spark: SparkSession) -> LineRuns:
        level = self.runs[-1].level
        full = [r for r in self.runs if r.level == level]
        if len(full) < RUNS_PER_LEVEL:
            return self
        merged = replace(self, runs=tuple(full)).read(spark).repartition(*LINE)
        rest = replace(self, runs=tuple(r for r in self.runs if r.level != level))
        return rest._write(merged, level + 1)._compacted(spark)


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    bare = F.btrim(line, F.lit(SPACE))
    only_ascii = F.octet_length(bare) == F.char_length(bare)
    return F.when(only_ascii, F.lower(bare)).otherwise(F.translate(bare, capitals, capitals.lower()))


def _hashes(text: Column) -> Column:
    """For each line the hashes of its key; NULL for lines too short to be removed."""
    def of(line: Column) -> Column:
        key = line_key(line)
        return let(key, lambda k: F.when(F.length(k) >= SHORTEST_KEY, F.struct(F.xxhash64(k).alias(LINE[0]), F.hash(k).alias(LINE[1]))))

    return F.transform(F.split(text, "\n"), of)


def drop_seen_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Documents as (row, doc_key, n_lines, n_dropped, text): `row` has the input's columns, `text` the lines that stay.

    A line whose key has at least SHORTEST_KEY characters stays only in the document
    with the smallest id among those that hold it, there as often as it occurs. NULL
    and empty texts are one empty line. Repeated rows of an id are one document, and
    so are all rows without an id, which comes last. An empty table gives none.
    """
    spark = docs.sparkSession
    docs = packed(docs)
    ends = [k / batches for k in range(1, batches)]
    bounds = docs.agg(F.percentile_approx("doc_key", ends, F.lit(10_000))).first()[0] or []
    number = reduce(lambda a, b: a + b, ((F.col("doc_key") > b).cast("int") for b in bounds), F.lit(0))
    seen = checkpointed(
        docs.select("doc_key", F.explode(_hashes(F.col("text"))).alias("line"))
        .where("line IS NOT NULL")
        .groupBy(number.alias("batch"), "line.line_hash", "line.line_check")
        .agg(F.min("doc_key").alias("owner"))
    )
    runs = LineRuns(work_area(spark, "lines"))
    for k in range(batches):
        runs = runs.add(seen.where(F.col("batch") == k).drop("batch"))
    owned = runs.read(spark).groupBy(F.col("owner").alias("doc_key")).agg(F.sort_array(F.collect_list("line_hash")).alias("owned"))

    lines = F.arrays_zip(F.split("text", "\n").alias("line"), _hashes(F.col("text")).alias("hashes"))
    mine = F.col("owned")
    own = lambda line: F.coalesce(last_where(mine, lambda h: h <= line) == line, F.lit(False))
    kept = F.filter(lines, lambda x: x["hashes"].isNull() | own(x["hashes"][LINE[0]]))
    return (
        docs.join(owned, "doc_key", "left")
        .select("row", "doc_key", F.size(F.split("text", "\n")).alias("n_lines"), F.transform(kept, lambda x: x["line"]).alias("kept"))
        .select(
            "row",
            "doc_key",
            F.col("n_lines").cast("long").alias("n_lines"),
            (F.col("n_lines") - F.size("kept")).cast("long").alias("n_dropped"),
            F.array_join("kept", "\n").alias("text"),
        )
    )


def without_seen_lines(docs: DataFrame) -> DataFrame:
    """The documents, all columns kept, with only the lines that stay. Texts that lose nothing are unchanged."""
    text = F.when(F.col("n_dropped") > 0, F.col("text")).otherwise(F.col("row.text"))
    columns = [text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    return drop_seen_lines(docs).select(*columns)

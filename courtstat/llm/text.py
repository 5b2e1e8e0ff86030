"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NO_ID = 2**63 - 1


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space. NULL has none."""
    parts = F.split(F.coalesce(text, F.lit("")), WHITE_SPACE)
    return F.filter(parts, lambda w: w != "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` mentions it."""
    return F.transform(F.array(value), use)[0]


def last_where(values: Column, holds: Callable[[Column], Column]) -> Column:
    """The last value for which `holds` is true, given that it is true for all before it; NULL if for none. Halves its way."""
    powers = F.sequence(F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"), F.lit(0), F.lit(-1))
    steps = F.transform(powers, lambda k: F.pow(F.lit(2), k).cast("int"))
    further = lambda at, step: F.when(holds(F.get(values, at + step)), at + step).otherwise(at)
    return F.get(values, F.aggregate(steps, F.lit(-1), further))


def sums_before(sizes: Column) -> Column:
    """For each whole number of an array, the sum of those before it.

    An array that grows by one is copied each time, so the sums are made in pieces of
    about the square root of the length.
    """
    def along(parts: Column, begin: Column, kind: str, add: Callable[[Column, Column], Column]) -> Column:
        start = F.struct(begin.alias("at"), F.array().cast(f"array<{kind}>").alias("found"))
        return F.aggregate(parts, start, add)

    def one(a: Column, size: Column) -> Column:
        return F.struct((a["at"] + size).alias("at"), F.concat(a["found"], F.array(a["at"])).alias("found"))

    def piece(a: Column, part: Column) -> Column:
        done = along(part, a["at"], "int", one)
        return let(done, lambda d: F.struct(d["at"].alias("at"), F.concat(a["found"], F.array(d["found"])).alias("found")))

    def whole(sizes: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(sizes) + 1.0)).cast("int")
        parts = F.transform(F.sequence(F.lit(0), F.floor(F.size(sizes) / width).cast("int")), lambda i: F.slice(sizes, i * width + 1, width))
        return F.flatten(along(parts, F.lit(0), "array<int>", piece)["found"])

    return let(sizes, whole)


def id_key(doc_id: str = "doc_id") -> Column:
    """The id as a key that is never NULL: rows without an id count as one document after all others."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))


def row_key(doc_id: Column, text: Column) -> Column:
    """The id as a key that is never NULL: rows without an id are told apart by their text, and come after all others."""
    by_text = F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    return F.coalesce(doc_id.cast("long"), by_text)


def packed(docs: DataFrame) -> DataFrame:
    """Documents as (row, doc_key, text): `row` holds all columns, so none of them can clash with a helper column."""
    return docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        id_key().alias("doc_key"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )

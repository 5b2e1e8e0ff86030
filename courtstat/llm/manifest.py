"""A Merkle manifest of a dataset: one hash that stands for all rows, and for each row a proof that it belongs.

The rows of a group are leaves in a fixed order. Every two neighbours are hashed
together, level by level, up to the group's root; the roots of the groups form the
last tree in the same way. The binary digits of a row's rank are columns. Grouping one
digit away after the other nests the two halves of each node in it, until a block of
2**LEAF_BITS leaves is one row, all without moving rows again after the first
shuffle. Unfolding such a row gives every leaf the siblings on its way up. The roots of
the blocks are the leaves of the next round, so no row ever holds more than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstat.llm.ranking import ranked, stored
from courtstat.sources.tables import checkpointed

#: A block has 2**LEAF_BITS rows, or 2**GROUP_BITS roots of groups.
LEAF_BITS = 10
GROUP_BITS = 4
STEP = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """The SHA-256 of the joined strings, in hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*fields: Column) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its text; NULL as a dash."""
    def told(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(told, fields))


def _blocks(nodes: DataFrame, bits: int) -> DataFrame:
    """(group, size, block, node): blocks of nodes (group, size, rank, hash, item), each nested in one node."""
    digits = [f"digit_{k}" for k in range(bits)]
    rows = nodes.select(
        "group",
        "size",
        F.shiftright("rank", bits).alias("block"),
        *(F.shiftright("rank", k).bitwiseAND(F.lit(1)).cast("int").alias(d) for k, d in enumerate(digits)),
        F.struct("hash", "item").alias("node"),
    ).repartition("group", "block")
    for k, digit in enumerate(digits):
        keys = ["group", "size", "block", *digits[k + 1 :]]
        rows = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(digit, "node"))).alias("parts"))
        hashes = F.array_join(F.transform("parts", lambda p: p["node"]["hash"]), "")
        above = F.when(F.col("size") > 2**k, digest(hashes)).otherwise(hashes)
        rows = rows.select(*keys, F.struct(above.alias("hash"), F.transform("parts", lambda p: p["node"]).alias("parts")).alias("node"))
    return rows


def _unfolded(node: Column, level: int, above: Column) -> Column:
    """The leaves below a node as (item, hash, path), given the path from the node up."""
    if level == 0:
        return F.array(F.struct(node["item"].alias("item"), node["hash"].alias("hash"), above.alias("path")))

    def below(part: Column, at: Column) -> Column:
        other = lambda here, there: F.when(at == here, F.get(node["parts"], F.lit(there))["hash"])
        siblings = [F.coalesce(other(1, 0), F.lit("")).alias("before"), F.coalesce(other(0, 1), F.lit("")).alias("after")]
        step = F.when(F.col("size") > 2 ** (level - 1), F.array(F.struct(*siblings))).otherwise(F.array().cast(STEP))
        return _unfolded(part, level - 1, F.concat(step, above))

    return F.flatten(F.transform(node["parts"], below))


def trees(nodes: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """One tree for each group of the nodes (group, size, rank, hash, item), made in blocks of 2**bits.

    Gives the nodes as (group, item, hash, path) and the groups as (group, hash) with
    their roots. A path lists the siblings `before` and `after` a node, from its own
    level up; a level where it has none has two empty strings.
    """
    rolled = checkpointed(_blocks(nodes, bits))
    largest = rolled.agg(F.max("size")).first()[0] or 0
    if largest <= 2**bits:
        leaves = rolled.select("group", F.inline(_unfolded(F.col("node"), bits, F.array().cast(STEP))))
        return leaves, rolled.select("group", F.col("node.hash").alias("hash"))
    size = F.ceil(F.col("size") / 2**bits)
    upper = rolled.select("group", size.alias("size"), F.col("block").alias("rank"), "node.hash", F.col("block").alias("item"))
    over, roots = trees(upper, bits)
    over = stored(over.select(F.col("group").alias("of"), F.col("item").alias("at"), F.col("path").alias("above")), "paths")
    joined = rolled.join(over, F.col("group").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    return joined.select("group", F.inline(_unfolded(F.col("node"), bits, F.col("above")))), roots


def manifest(leaves: DataFrame) -> DataFrame:
    """(item, leaf, subroot, root, path) of each row of the leaves (group, key, leaf, item).

    Leaves are ordered by `key` within their group, and equal keys by their hash; NULL
    keys come first. Groups are ordered by their name, NULL first. `item` is whatever
    should be carried along. A single leaf is its group's root, and a single group's
    root is the root. An empty table gives no rows.
    """
    nodes = ranked(leaves.withColumnRenamed("leaf", "hash"), "group", [F.col("key"), F.col("hash")])
    found, subroots = trees(nodes, LEAF_BITS)
    top = ranked(subroots.select(F.lit(0).alias("all"), F.col("group").alias("item"), "hash"), "all", [F.col("item")])
    groups, root = trees(top.withColumnRenamed("all", "group"), GROUP_BITS)
    groups = groups.crossJoin(F.broadcast(root.select(F.col("hash").alias("root"))))
    groups = stored(groups.select(F.col("item").alias("of"), F.col("hash").alias("subroot"), "root", F.col("path").alias("above")), "groups")
    return found.join(groups, F.col("group").eqNullSafe(F.col("of"))).select(
        "item", F.col("hash").alias("leaf"), "subroot", "root", F.concat("path", "above").alias("path")
    )


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda h, step: digest(step["before"], h, step["after"]))


def siblings(path: Column) -> Column:
    """All siblings on the path, joined from the leaf's level to the root."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")

"""Placement of documents in a tree of regions, racks and shards.

At each level every child draws a number from a hash of the document's key and the child's name,
scaled by the child's weight, and the smallest draw takes the document. A child's draw does not
depend on its siblings, so when a weight grows, documents only move into that subtree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercadata.llm.exchange import stored

Tree = dict[str, "Tree | float"]
SLOT_ROWS = 100_000


def weight_of(node: Tree | float) -> float:
    return sum(map(weight_of, node.values())) if isinstance(node, dict) else float(node)


def regions(shards: int, per_rack: int = 4, racks: int = 2) -> Tree:
    """A tree with ``shards`` equal shards named by number, dealt to racks and regions in order."""
    tree: Tree = {}
    for s in range(shards):
        region, rack = s // (per_rack * racks), s // per_rack % racks
        tree.setdefault(f"region {region}", {}).setdefault(f"rack {rack}", {})[str(s)] = 1.0
    return tree


def with_shard(tree: Tree, name: str, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own.

    Inside an existing region it would raise that region's weight, and some of the documents drawn
    there would land on its older shards.
    """
    return {**tree, f"region of {name}": {"rack 0": {name: weight}}}


def place(key: Column, tree: Tree, path: str = "") -> Column:
    """The name of the leaf that takes ``key``."""
    if len(tree) == 1:
        name, node = next(iter(tree.items()))
        return place(key, node, f"{path}/{name}") if isinstance(node, dict) else F.lit(name)

    def draw(name: str, node: Tree | float) -> Column:
        # An exponential draw with the weight as its rate: the smallest is a child's with a chance of its weight's share.
        unit = (F.shiftrightunsigned(F.xxhash64(F.lit(f"{path}/{name}"), key), 11) + F.lit(0.5)) / float(1 << 53)
        return -F.log(unit) / weight_of(node)

    live = {name: node for name, node in tree.items() if weight_of(node) > 0}
    draws = F.least(*[F.struct(draw(name, node).alias("draw"), F.lit(name).alias("name")) for name, node in live.items()])["name"]
    if not any(isinstance(node, dict) for node in live.values()):
        return draws
    return reduce(lambda rest, x: F.when(draws == x[0], place(key, x[1], f"{path}/{x[0]}") if isinstance(x[1], dict) else F.lit(x[0]))
                  .otherwise(rest), live.items(), F.lit(None).cast("string"))


def assign_shards(docs: DataFrame, tree: Tree, id_col: str = "doc_id", name: str = "shard") -> DataFrame:
    """``docs`` with the leaf that takes each row's id, as an integer; a missing id counts as a key of its own."""
    return docs.withColumn(name, place(F.coalesce(F.col(id_col).cast("string"), F.lit("")), tree).cast("int"))


def number_slots(rows: DataFrame, shard: str, key: str, slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard's rows are dealt into parts by a hash of the key, numbered within a part, and moved on by
    the rows of the parts before, so no task holds a whole shard. ``rows`` is read twice, so it should
    be a stored table.
    """
    parts = max(1, -(-rows.count() // SLOT_ROWS))
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(key), F.lit(parts)))
    sizes = dealt.groupBy(shard, "__part").agg(F.count("*").alias("__rows"))
    # One row per shard and part.
    before = sizes.select(F.col(shard).alias("__shard"), F.col("__part").alias("__in"), F.expr(
        f"coalesce(sum(__rows) over (partition by {shard} order by __part rows between unbounded preceding and 1 preceding), 0)").alias("__before"))
    number = F.expr(f"row_number() over (partition by {shard}, __part order by {key})")
    return dealt.withColumn("__number", number).join(
        before, (F.col(shard) == F.col("__shard")) & (F.col("__part") == F.col("__in"))).withColumn(
        slot, F.col("__before") + F.col("__number") - 1).drop("__part", "__number", "__shard", "__in", "__before")


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Size, checksum, shard and slot of every document, and its shard if there were one more.

    ``size`` is the text's bytes plus 1 and ``text_crc32`` its checksum; a missing text is empty.
    Rows that repeat an id share its shard and get slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    tree = regions(shards)
    rows = assign_shards(assign_shards(rows, tree), with_shard(tree, str(shards)), name="grown_shard")
    return number_slots(stored(rows, "shards"), "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")

"""Sharding by a hierarchical weighted hash tree.

Storage is a tree of regions, racks and shards with capacities. A row's key
descends it: at each level every child gets a hash draw scaled by its weight
(the sum of the capacities below it) and the best draw wins. Each child is
chosen in proportion to its weight, and because a child's draw depends only on
the key, its name and its weight, a changed capacity moves rows only between
the changed subtree and its siblings.

Everything is a column expression: no rows are exchanged to place them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.tables import freeze_rows, number_within, whole_text
from wattline.sources.tables import read_table

SHARDS = 16


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> list[Shard]:
    """`shards` equal shards, `per_rack` in a rack and `racks` racks a region."""
    return [Shard(i, f"region-{i // (per_rack * racks)}", f"rack-{i // per_rack}")
            for i in range(shards)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, opened in a region of its own. No old
    subtree changes its weight, so rows move into the new shard only."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(number, f"grown-region-{number}", f"grown-rack-{number}", weight)]


def reweighted(tree: list[Shard], number: int, weight: float) -> list[Shard]:
    """The tree with one shard's capacity changed."""
    return [replace(s, weight=weight) if s.number == number else s for s in tree]


def _best(key: Column, children: Column) -> Column:
    """The position, in the tree's lists, of the child with the best draw."""
    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / F.lit(2.0 ** 53)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["at"].alias("at"))
    return F.array_min(F.transform(children, draw))["at"]


def _children(groups: dict[str, list[Shard]], at: dict[str, int]) -> Column:
    return F.array(*[F.struct(F.lit(name).alias("name"),
                              F.lit(float(sum(s.weight for s in below))).alias("weight"),
                              F.lit(at[name]).alias("at"))
                     for name, below in groups.items()])


def _grouped(tree: list[Shard], label) -> dict[str, list[Shard]]:
    groups: dict[str, list[Shard]] = {}
    for s in tree:
        if s.weight > 0:
            groups.setdefault(label(s), []).append(s)
    return groups


def place(df: DataFrame, key: Column, tree: list[Shard], name: str) -> DataFrame:
    """Add column `name`: the number of the shard that `key` descends to.

    Equal keys share a shard; null is a key like any other. A shard of weight
    0 gets no rows.
    """
    regions = _grouped(tree, lambda s: s.region)
    racks = _grouped(tree, lambda s: f"{s.region}/{s.rack}")
    region_at = {r: i for i, r in enumerate(regions)}
    rack_at = {r: i for i, r in enumerate(racks)}
    racks_of = F.array(*[_children({r: below for r, below in racks.items()
                                    if below[0].region == region}, rack_at)
                         for region in regions])
    shards_of = F.array(*[_children({f"{rack}/{s.number}": [s] for s in below},
                                    {f"{rack}/{s.number}": s.number for s in below})
                          for rack, below in racks.items()])
    return (df.withColumn(name, _best(key, _children(regions, region_at)))
            .withColumn(name, _best(key, racks_of[F.col(name)]))
            .withColumn(name, _best(key, shards_of[F.col(name)])))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document by its doc_id in one of 16 shards and number each
    shard's documents from 0; `grown_shard` is the shard once a 17th exists.

    `size` is the text's UTF-8 bytes plus 1. A null text counts as empty, and
    a repeated row gets a slot of its own. Only these columns are read and
    returned, whatever else the table holds.
    """
    text = F.encode(whole_text(), "UTF-8")
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    tree = even_tree(SHARDS)
    placed = place(place(docs, F.col("doc_id"), tree, "shard"),
                   F.col("doc_id"), grown(tree), "grown_shard")
    return number_within(freeze_rows(placed, "shards"), ["shard"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")

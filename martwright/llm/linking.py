"""Build verified links and their connected components from locality-sensitive hash buckets.

A skewed bucket may hold a third of all items, so its pairs are never enumerated. Instead:

1. Exact duplicates are collapsed into one item with a copy count.
2. Colliding items are grouped by the smallest id they collide with, and each group is partitioned
   into blocks of bounded size.
3. A tile is one block, or two blocks that share a bucket. Every pair of items is in at most one
   tile, however many buckets it shares, and a large group's tiles are spread over many tasks.
4. A task compares a tile's items as one matrix and returns one row per item: its link count and
   the smallest id reachable from it within the tile.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from martwright.llm.components import connected_components, with_component
from martwright.llm.staging import join_aggregate, materialise_lookup, stored
from martwright.llm.tasks import Batches, Columns, map_batches, iter_groups

# An item has one bucket per hash table, and identical items share a fingerprint. Items that cannot
# be linked have neither. `load` is the fraction of a block's memory that the item needs.
SKETCH_SCHEMA = "id long, fingerprint binary, load double, buckets array<long>"
BLOCK_ITEMS = 1024

# Takes a tile's contents and two index arrays, and returns a matrix marking the similar pairs.
Comparison = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]

_TABLES_PER_PASS = 64
_TILES_PER_BATCH = 256


def link_similar(
    sketches: DataFrame,
    n_tables: int,
    contents: DataFrame,
    compare: Comparison,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each item's `id`, `n_links` and `component` (the smallest id reachable from it).

    `contents` (id, content) is the input to `compare`. Only colliding items' content is shuffled.
    """
    sketches = stored(sketches)
    items = sketches.select("id", "fingerprint").distinct()
    linkable = items.filter(col("fingerprint").isNotNull())
    representatives = stored(
        linkable.groupBy("fingerprint").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    collisions = _find_collisions(
        _deduplicate_sketches(sketches, representatives), n_tables
    )
    tile_results = stored(
        _compare_tiles(_build_tiles(collisions, contents, block_items), compare)
    )
    components = connected_components(tile_results.select("id", "smallest"))
    link_counts = tile_results.groupBy("id").agg(F.sum("links").alias("links"))
    results = with_component(
        representatives.join(link_counts, "id", "left"), "id", components
    ).select(
        "fingerprint",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        "component",
    )
    unlinkable = items.filter(col("fingerprint").isNull()).select("id", lit(0), "id")
    return (
        linkable.join(results, "fingerprint")
        .select("id", "n_links", "component")
        .union(unlinkable)
    )


def _deduplicate_sketches(sketches: DataFrame, representatives: DataFrame) -> DataFrame:
    """Keep the sketch with the smallest id for each fingerprint, with its number of `copies`."""
    duplicated = materialise_lookup(
        representatives.filter(col("copies") > 1).withColumnRenamed("id", "first")
    )
    joined = sketches.join(duplicated, "fingerprint", "left").fillna({"copies": 1})
    return joined.filter(col("id") == coalesce("first", "id"))


def _find_collisions(sketches: DataFrame, n_tables: int) -> DataFrame:
    """Return one row per item and shared `bucket`, with the bucket's smallest id as `group`.

    The number of hash tables grows with the item count, and they soon take more space than the
    items. They are processed in batches, and each pass frees its shuffle files before the next.
    """

    def search_tables(first_table: int) -> DataFrame:
        bucket = explode(F.slice("buckets", first_table + 1, _TABLES_PER_PASS)).alias(
            "bucket"
        )
        members = sketches.select("id", "copies", "load", bucket)
        id_ranges = members.groupBy("bucket").agg(
            F.min("id").alias("group"), F.max("id").alias("last")
        )
        shared_buckets = materialise_lookup(
            id_ranges.filter(col("group") != col("last")).drop("last")
        )
        return stored(members.join(shared_buckets, "bucket"))

    return reduce(
        DataFrame.union, map(search_tables, range(0, n_tables, _TABLES_PER_PASS))
    )


def _build_tiles(
    collisions: DataFrame, contents: DataFrame, block_items: int
) -> DataFrame:
    """Assign items to tiles, returning one row per (item, tile) with the item's content."""
    load = least(greatest("load", lit(1 / block_items)), lit(1.0))
    # Integer sums are order-independent, so a retried task computes the same block count.
    slots = ceil(load * block_items).alias("places")
    items = stored(
        collisions.groupBy("id", "copies", slots).agg(F.min("group").alias("group"))
    )

    block_counts = items.groupBy("group").agg(
        ceil(F.sum("places") / block_items).alias("blocks")
    )
    item_block = xxhash64("group", pmod(xxhash64("id"), col("blocks"))).alias("block")
    item_contents = contents.join(
        materialise_lookup(items.select("id")), "id", "left_semi"
    )
    assigned = (
        join_aggregate(items, block_counts, "group")
        .select("id", "copies", item_block)
        .join(item_contents, "id")
    )

    block_index = explode(sequence(lit(0), col("blocks") - 1)).alias("number")
    candidate_blocks = join_aggregate(
        _candidate_groups(collisions, items), block_counts, "group"
    ).select("*", block_index)
    other_block = xxhash64("group", "number")
    return assigned.join(candidate_blocks, "id").select(
        xxhash64(least("block", other_block), greatest("block", other_block)).alias(
            "tile"
        ),
        (col("block") <= other_block).alias("left"),
        (col("block") >= other_block).alias("right"),
        "id",
        "copies",
        "content",
    )


def _candidate_groups(collisions: DataFrame, items: DataFrame) -> DataFrame:
    """Pair each item with its own group and every other group found in one of its buckets."""
    item_groups = items.select("id", "group")
    members = collisions.select("id", "bucket").join(item_groups, "id")
    bucket_groups = members.select("bucket", col("group").alias("met")).distinct()
    other_groups = members.join(bucket_groups, "bucket").filter(
        col("met") != col("group")
    )
    return item_groups.union(other_groups.select("id", "met")).distinct()


def _compare_tiles(tiles: DataFrame, compare: Comparison) -> DataFrame:
    def compare_partition(batches: Batches) -> Iterator[Columns]:
        results = (
            _compare_tile(pa.concat_batches(group), compare)
            for group in iter_groups(batches, "tile")
        )
        while result_batch := list(islice(results, _TILES_PER_BATCH)):
            yield np.hstack(result_batch)

    by_tile = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_batches(by_tile, compare_partition, "id long, links long, smallest long")


def _compare_tile(tile: pa.RecordBatch, compare: Comparison) -> np.ndarray:
    ids, first_indices = np.unique(tile["id"].to_numpy(), return_index=True)
    tile = tile.take(first_indices)
    copies = tile["copies"].to_numpy()
    left = np.flatnonzero(tile["left"])
    right = np.flatnonzero(tile["right"])
    is_similar = compare(tile["content"], left, right)
    if np.array_equal(left, right):
        is_similar = np.triu(is_similar, 1)
    rows, columns = np.nonzero(is_similar)
    src, dst = left[rows], right[columns]
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    return np.stack([ids, link_counts, ids[_label_components(len(ids), src, dst)]])[
        :, link_counts > 0
    ]


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots

"""Shards of even size by way of a fixed number of virtual slots.

Every record falls into one of 4,096 slots by the hash of its key, for good. Only a
small map says which shard holds a slot. The map is made from the bytes in each slot and
kept as a numbered version in a folder. To even out the shards again, or to change their
number, the map is edited: the slots of overfull shards move, all others stay.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldscope.sources.sinks import materialize, path_exists

SLOTS = 4096
_MAP = "virtual_slot int, shard int"


def slot_of(*key: Column) -> Column:
    """The virtual slot of a record, from 0; NULL is a key like any other."""
    return F.pmod(F.xxhash64(*key), F.lit(SLOTS)).cast("int")


def balanced(sizes: Sequence[int], shards: int, current: Sequence[int] | None = None) -> list[int]:
    """The shard of each slot, so that all shards hold nearly the same size.

    With a ``current`` map, a slot only moves if its shard no longer exists or stays
    at or above the average without it. Those that move, or all slots of a new map, go to the
    emptiest shard, largest first.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    placed, loads, moving = list(current or [shards] * len(sizes)), [0] * shards, []
    for slot, shard in enumerate(placed):
        if shard < shards:
            loads[shard] += sizes[slot]
    average = sum(sizes) / shards
    for slot in sorted(range(len(sizes)), key=lambda s: -sizes[s]):
        shard = placed[slot]
        if shard >= shards:
            moving.append(slot)
        elif sizes[slot] and loads[shard] - sizes[slot] >= average:
            loads[shard] -= sizes[slot]
            moving.append(slot)
    # Slots without any data are dealt out by their number.
    emptiest = [(load, placed.count(shard), shard) for shard, load in enumerate(loads)]
    heapq.heapify(emptiest)
    for slot in moving:
        load, slots, shard = emptiest[0]
        placed[slot] = shard
        heapq.heapreplace(emptiest, (load + sizes[slot], slots + 1, shard))
    return placed


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> tuple[int, list[int]]:
    """A version of the map, the latest unless one is named, with its number; 0 and no slots before the first."""
    if not path_exists(spark, folder):
        return 0, []
    stored = spark.read.schema(f"{_MAP}, version int").parquet(folder)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    # One row per slot: 4,096 at any size of the data.
    rows = stored.where(F.col("version") == version).orderBy("virtual_slot").collect()
    if not rows:
        raise ValueError(f"{folder} has no version {version}")
    return version, [r["shard"] for r in rows]


def store_map(spark: SparkSession, folder: str, shards: Sequence[int]) -> int:
    """Store a map as the next version, beside the earlier ones, and return its number."""
    version = read_map(spark, folder)[0] + 1
    spark.createDataFrame(list(enumerate(shards)), _MAP).coalesce(1).write.parquet(f"{folder}/version={version}")
    return version


def assign_shards(records: DataFrame, key: Sequence[str], size: str, shards: int, folder: str) -> DataFrame:
    """Give every record its shard and its place in it, after bringing the stored map up to date.

    ``key`` names the columns that a record's slot depends on, and ``size`` the column with
    its bytes (NULL counts as 0). The map in ``folder`` is edited for the given number
    of shards, or made if there is none. Adds ``virtual_slot``, ``shard``, ``place`` (from 0, without gaps in
    each shard) and ``map_version``; columns of these names are replaced.

    Records with equal keys share a slot. An empty table stores a map of empty slots.
    ``records`` is read once, so keep its columns short.
    """
    spark = records.sparkSession
    slotted = materialize(records.withColumn("virtual_slot", slot_of(*[F.col(f"`{k}`") for k in key])))
    held = {r[0]: r for r in slotted.groupBy("virtual_slot").agg(F.count(F.lit(1)), F.sum(size)).collect()}
    counts, sizes = ([(held[s][at] if s in held else 0) or 0 for s in range(SLOTS)] for at in (1, 2))
    version, current = read_map(spark, folder)
    edited = balanced(sizes, shards, current)
    if edited != current:
        version = store_map(spark, folder, edited)
    rows, filled = [], [0] * shards
    for slot, shard in enumerate(edited):
        rows.append((slot, shard, filled[shard], version))
        filled[shard] += counts[slot]
    slots = spark.createDataFrame(rows, "virtual_slot int, shard int, _before bigint, map_version int")
    # Places are counted within slots, so that no task has to order a whole shard.
    inside = Window.partitionBy("virtual_slot").orderBy(*[F.col(f"`{k}`") for k in key])
    placed = slotted.drop("shard", "map_version").withColumn("place", F.row_number().over(inside) - 1)
    return placed.join(F.broadcast(slots), "virtual_slot").withColumn("place", F.col("place") + F.col("_before")).drop("_before")

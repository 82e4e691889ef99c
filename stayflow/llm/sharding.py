"""Sharding with a consistent-hash ring of bounded loads.

Every shard owns many points (virtual nodes) on a ring, and a document belongs to the next point
clockwise of its id's hash. A shard takes no more than its share of the rows: documents that meet
a full shard continue clockwise to the next one with room. With a load factor of 1 the shards'
row counts differ by one at most; a larger factor moves fewer documents when shards are added.

The ring has a fixed number of cells. Only the row count of each cell reaches the driver, which
fills the shards cell by cell; the rows find their shard by their rank within the cell.

Documents for training keep the order of the mixed stream inside their shard, so that every shard
read from the start shows the sources in their target proportions.
"""

from __future__ import annotations

import hashlib
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayflow.llm.common import free_name, read_table
from stayflow.llm.source_mixing import mix_sources

RING_BITS = 16
STRETCH_SLOTS = 128
SEGMENTS = "cell int, first long, last long, shard int, shift long"


def virtual_nodes(shards: int, nodes: int) -> list[tuple[int, int]]:
    """``(cell, shard)`` of every virtual node, clockwise."""
    def cell(name: str) -> int:
        return int.from_bytes(hashlib.sha256(name.encode()).digest()[:8]) >> (64 - RING_BITS)

    return sorted((cell(f"shard {s} node {v}"), s) for s in range(shards) for v in range(nodes))


def capacities(rows: int, shards: int, load_factor: float) -> list[int]:
    """Rows that each shard may take; they add up to ``rows`` at least."""
    if load_factor <= 1:
        return [rows // shards + (s < rows % shards) for s in range(shards)]
    return [math.ceil(load_factor * rows / shards)] * shards


def fill_ring(counts: dict[int, int], shards: int, nodes: int, load_factor: float) -> list[tuple[int, int, int, int, int]]:
    """Ranks of each cell by shard: ``(cell, first, last, shard, shift)``; a row's slot is its rank plus ``shift``.

    There are at most as many entries as cells and shards together, as a cell is only divided
    where a shard becomes full.
    """
    ring = virtual_nodes(shards, nodes)
    room, taken = capacities(sum(counts.values()), shards, load_factor), [0] * shards
    onward = list(range(1, len(ring))) + [0]
    open_from = list(range(len(ring)))

    def next_open(node: int) -> int:
        passed = []
        while taken[ring[node][1]] >= room[ring[node][1]]:
            passed.append(node)
            node = onward[node] if open_from[node] == node else open_from[node]
        for p in passed:
            open_from[p] = node
        return node

    out, node = [], 0
    for cell in sorted(counts):
        while node < len(ring) and ring[node][0] < cell:
            node += 1
        first, rows = 0, counts[cell]
        while first < rows:
            shard = ring[next_open(node % len(ring))][1]
            n = min(rows - first, room[shard] - taken[shard])
            out.append((cell, first, first + n - 1, shard, taken[shard] - first))
            taken[shard] += n
            first += n
    return out


def assign_shards(docs: DataFrame, key: Column, shards: int = 24, nodes: int = 128, load_factor: float = 1.0,
                  ties: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 within each shard.

    Existing columns of these two names are replaced. Rows with equal or null keys share one place
    on the ring and are ordered by the columns ``ties`` there, or else arbitrarily; each still gets a slot of its own.
    An empty table gives an empty result.
    """
    docs = docs.drop("shard", "slot")
    point, cell, rank = (free_name(docs, c) for c in ("ring_point", "ring_cell", "ring_rank"))
    place = F.xxhash64(key)
    cell_of = F.shiftrightunsigned(place, 64 - RING_BITS).cast("int")
    counts = {r["c"]: r["count"] for r in docs.groupBy(cell_of.alias("c")).count().toLocalIterator()}
    segments = fill_ring(counts, shards, nodes, load_factor)
    names = [f.split()[0] for f in SEGMENTS.split(", ")]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    columns = list(zip(*segments, strict=True)) or [[]] * len(names)
    table = docs.sparkSession.createDataFrame(pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names))

    ranked = docs.withColumns({point: place, cell: cell_of})
    ranked = ranked.withColumn(rank, F.row_number().over(Window.partitionBy(cell).orderBy(point, *ties)) - 1)
    r, s = ranked.alias("r"), F.broadcast(table).alias("s")
    here = (F.col(f"r.{cell}") == F.col("s.cell")) & F.col(f"r.{rank}").between(F.col("s.first"), F.col("s.last"))
    slot = (F.col(f"r.{rank}") + F.col("s.shift")).alias("slot")
    return r.join(s, here).select(*[F.col(f"r.`{c}`") for c in docs.columns], F.col("s.shard"), slot)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its size, checksum and place among 24 shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = assign_shards(docs, F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the shard that each belongs to and its slot there, in the order of the mixed stream.

    Slots are counted by stretches of the stream, so that no shard has to be sorted as a whole.
    """
    docs = docs.drop("shard", "slot")
    rows = docs.select("doc_id", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    placed = assign_shards(mix_sources(rows), F.col("doc_id"), ties=("mix_slot", "mix_place")).drop("slot")
    placed = placed.withColumn("stretch", F.floor(F.col("mix_slot") / STRETCH_SLOTS))
    sizes = placed.groupBy("shard", "stretch").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("stretch")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("shard", "stretch").orderBy("mix_slot", "mix_place")) - 1
    numbered = placed.withColumn("nth", within).join(sizes.select("shard", "stretch", before.alias("before")), ["shard", "stretch"])
    return numbered.select("document.*", "shard", (F.col("before") + F.col("nth")).alias("slot"))

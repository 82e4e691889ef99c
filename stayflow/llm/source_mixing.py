"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

The documents of each source, in random order, are cut into blocks, and the stream is a sequence
of slots that hold one block each. With a share w of the slots, block k of a source (from 0) may
start no earlier than slot k / w and must be placed before (k + 1) / w; each slot goes to the
waiting block with the earliest deadline. At any slot of the stream, however long, every source
is then less than one block away from its target. Shares are exact fractions, so nothing adds up.

The driver handles row counts per source and one short entry per block, which it writes out in
portions of bounded size. Everything else is joins and windows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayflow.llm.common import free_name, read_table, stored

CELL_BITS = 12
BLOCKS_AT_ONCE = 1 << 18
ADDED = ("mix_source", "mix_slot", "mix_place", "on_target")


def tempered_weights(counts: dict[str, int], temperature: float = 0.5) -> dict[str, float]:
    """Weights that grow as the row count to a power below 1, which lifts small sources."""
    return {s: n**temperature for s, n in counts.items()}


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> Iterator[tuple[str, int, int]]:
    """``(source, k, slot)`` by slot for all blocks: among released ones, the earliest deadline goes first.

    Slots that no block may take yet stay empty, which happens only after a source has run out.
    """
    exact = {s: Fraction(weights[s]) for s in blocks}
    unit = math.lcm(*(w.denominator for w in exact.values()))
    share = {s: int(w * unit) for s, w in exact.items()}
    total = sum(share.values())

    def block(source: str, k: int) -> tuple[int, int, str, int]:
        return k * total // share[source], -(-(k + 1) * total // share[source]), source, k

    later, waiting, slot = [block(s, 0) for s, n in blocks.items() if n], [], 0
    heapq.heapify(later)
    while later or waiting:
        if not waiting:
            slot = max(slot, later[0][0])
        while later and later[0][0] <= slot:
            heapq.heappush(waiting, heapq.heappop(later)[1:])
        _, source, k = heapq.heappop(waiting)
        yield source, k, slot
        if k + 1 < blocks[source]:
            heapq.heappush(later, block(source, k + 1))
        slot += 1


def schedule_table(spark: SparkSession, counts: dict[str, int], weights: dict[str, float], block_rows: int) -> DataFrame:
    """``mix_source, block, mix_slot, on_target`` for all blocks of sources with so many rows.

    ``on_target`` is true before the slot of the first block that a source can't fill.
    """
    entries, full, parts = schedule({s: n // block_rows + 1 for s, n in counts.items()}, weights), True, []
    while (some := list(islice(entries, BLOCKS_AT_ONCE))) or not parts:
        on_target = []
        for source, k, _ in some:
            full = full and k < counts[source] // block_rows
            on_target.append(full)
        sources, numbers, slots = zip(*some, strict=True) if some else ((), (), ())
        parts.append(stored(spark.createDataFrame(pa.table({
            "mix_source": pa.array(sources, pa.string()), "block": pa.array(numbers, pa.int64()),
            "mix_slot": pa.array(slots, pa.int64()), "on_target": pa.array(on_target, pa.bool_())})), "mix-schedule"))
    return reduce(DataFrame.unionByName, parts)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = 32) -> DataFrame:
    """``docs`` with their place in the mixed stream; every row is kept, ordered by ``mix_slot``, then ``mix_place``.

    ``weights`` names a positive weight per source (default: tempered row counts); sources that it
    leaves out get the smallest weight given. A null source counts as the empty one. When a source
    runs out, its slots stay empty and the others keep their proportions; ``on_target`` is true before that point.
    Columns named as those added are replaced, repeated rows each get a place, and an empty table gives an empty result.
    """
    docs = docs.drop(*ADDED)
    order, cell, rank, before, block = (free_name(docs, c) for c in ("order_key", "order_cell", "cell_rank", "rows_before", "source_block"))
    shuffled = F.xxhash64(F.lit("order"), "doc_id")
    keyed = docs.withColumns({"mix_source": F.coalesce("source", F.lit("")), order: shuffled,
                              cell: F.shiftrightunsigned(shuffled, 64 - CELL_BITS).cast("int")})
    per_cell = keyed.groupBy("mix_source", cell).agg(F.count(F.lit(1)).alias("n"))
    counts = {r.mix_source: r.n for r in per_cell.groupBy("mix_source").agg(F.sum("n").alias("n")).toLocalIterator()}
    if weights:
        weights = {s: weights.get(s, min(weights.values())) for s in counts}
    table = schedule_table(docs.sparkSession, counts, weights or tempered_weights(counts), block_rows)

    offsets = per_cell.select("mix_source", cell, (F.sum("n").over(Window.partitionBy("mix_source").orderBy(cell)) - F.col("n")).alias(before))
    within = F.row_number().over(Window.partitionBy("mix_source", cell).orderBy(order, "doc_id")) - 1
    row = F.col(rank) + F.col(before)
    placed = keyed.withColumn(rank, within).join(offsets, ["mix_source", cell]).withColumn(block, F.floor(row / block_rows))
    return placed.join(table.withColumnRenamed("block", block), ["mix_source", block]).select(
        *[F.col(f"`{c}`") for c in docs.columns], "mix_source", "mix_slot",
        F.pmod(row, F.lit(block_rows)).cast("int").alias("mix_place"), "on_target")


def mixed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a stream that mixes the sources by tempered weights."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return mix_sources(docs)


def in_mixed_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their own columns, written out in the order of the mixed stream."""
    rows = docs.select("doc_id", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    place = ["mix_slot", "mix_place"]
    return mix_sources(rows).repartitionByRange(*place).sortWithinPartitions(*place).select("document.*")

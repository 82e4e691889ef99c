"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree divides the vectors again and again by random directions, at the middle of their
projections, and sends those near the middle to both sides. Vectors are compared within leaves
only. What one tree separates, another keeps together, so with many trees hardly a close pair is missed.
The trees are fitted on a bounded sample; every vector goes through them. Vectors of each length have a forest of their own.

A group of close vectors is not divided further: where a good part of a node's pairs are links, the
node stays a leaf however large it is, as comparing it whole costs little more than its links. Large leaves
are compared in pairs of blocks of bounded size, so that no task holds a whole one.

Equal vectors are handled once, with their number. A leaf returns one row per linked vector: its
new links, counted only in the first leaf that a pair shares, and a representative of those it
is connected with. No pairs leave a leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.common import read_table, stored
from stayflow.llm.components import connected_components

LEAST_SAMPLE = 32
# Share of linked pairs from which a node is not divided, and how many sampled vectors tell it.
LINKED_SHARE, JUDGED = 0.1, 128
# Numbers in the vectors of one block, and cosines held at once.
BLOCK_NUMBERS, COSINES_AT_ONCE = 1 << 21, 1 << 22


class Node(NamedTuple):
    """A split: projections below ``upper`` go left, those above ``lower`` right. Leaves are numbers."""

    direction: np.ndarray
    lower: float
    upper: float
    left: Node | int
    right: Node | int


def linked_share(sample: np.ndarray, threshold: float) -> float:
    """Share of pairs with a cosine of ``threshold`` or more, from some of the sampled vectors."""
    some = sample[:: max(1, len(sample) // JUDGED)]
    return ((some @ some.T >= threshold).sum() - len(some)) / (len(some) * (len(some) - 1))


def grow_tree(sample: np.ndarray, rows: float, leaf_rows: int, spill: float, threshold: float, random: np.random.Generator,
              leaves: list[float]) -> Node | int:
    """A tree for ``rows`` vectors like those sampled, with leaves of about ``leaf_rows`` where few pairs are linked and the sample is large enough.

    The expected rows of each new leaf are added to ``leaves``; its number is its place there.
    """
    if rows <= leaf_rows or len(sample) < LEAST_SAMPLE or linked_share(sample, threshold) >= LINKED_SHARE:
        leaves.append(rows)
        return len(leaves) - 1
    direction = random.standard_normal(sample.shape[1])
    along = sample @ direction
    lower, upper = np.quantile(along, (0.5 - spill, 0.5 + spill))
    sides = [grow_tree(sample[part], rows * part.mean(), leaf_rows, spill, threshold, random, leaves) for part in (along <= upper, along >= lower)]
    return Node(direction, lower, upper, *sides)


def leaves_of(vectors: np.ndarray, tree: Node | int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, leaf)`` for every leaf that each vector falls into."""
    rows, found, todo = [], [], [(np.arange(len(vectors)), tree)]
    while todo:
        at, node = todo.pop()
        if isinstance(node, Node):
            along = vectors[at] @ node.direction
            todo += [(at[along <= node.upper], node.left), (at[along >= node.lower], node.right)]
        else:
            rows.append(at)
            found.append(np.full(len(at), node))
    return np.concatenate(rows), np.concatenate(found)


def unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of length 1, in double precision."""
    matrix = np.array(vectors.tolist(), dtype=float)
    # squares of very small or large components would leave the range of doubles
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compare_leaf(frame: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within a block of a leaf or between two, for columns ``leaf, first, second, own, node, copies, vector, leaves``."""
    leaf, vectors = frame.leaf.iloc[0], unit(frame.vector)
    nodes, copies = frame.node.to_numpy(), frame.copies.to_numpy()
    earlier = [set(x[x < leaf]) for x in frame.leaves]
    column = {x: i for i, x in enumerate(set().union(*earlier))}
    member = np.zeros((len(frame), len(column)), bool)
    for i, known in enumerate(earlier):
        member[i, [column[x] for x in known]] = True
    member = np.packbits(member, axis=1)
    links, group = np.zeros(len(frame), np.int64), np.arange(len(frame))
    own, between = frame.own.to_numpy(), frame["first"].iloc[0] != frame.second.iloc[0]
    at_once = max(1, COSINES_AT_ONCE // len(frame))
    for start in range(0, len(frame), at_once):
        close = vectors[start : start + at_once] @ vectors.T >= threshold
        if between:
            close &= own[start : start + at_once, None] != own
        close[np.arange(len(close)), np.arange(start, start + len(close))] = False
        for row in np.flatnonzero(close.any(axis=1)):
            others = np.flatnonzero(close[row])
            new = ~(member[start + row] & member[others]).any(axis=1)
            links[start + row] = copies[others[new]].sum()
            if (group[others] != group[start + row]).any():
                meeting = np.unique(group[np.append(others, start + row)])
                group[np.isin(group, meeting)] = meeting[0]
    linked = np.isin(group, np.flatnonzero(np.bincount(group, minlength=len(frame)) > 1))
    return pd.DataFrame({"node": nodes[linked], "links": links[linked], "near": nodes[group[linked]]})


def link_vectors(vectors: DataFrame, threshold: float = 0.95, trees: int = 12, leaf_rows: int = 1000, spill: float = 0.05,
                 sample_rows: int = 20_000, seed: int = 7) -> DataFrame:
    """``id, n_links, component_id`` for every row of ``id, vector``.

    Two vectors are linked when their cosine is ``threshold`` or more; equal vectors always are.
    ``component_id`` is the smallest id reachable by links. Vectors that are null, empty, zero or hold null or
    non-finite components have no links, nor have vectors of different lengths. Repeated rows count as vectors of their own, and an empty
    table gives an empty result. Trees are fitted on about ``sample_rows`` different vectors.
    """
    usable = "vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    alone = F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")
    good = F.coalesce(F.expr(usable), F.lit(False))
    classes = vectors.where(good).groupBy("vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes, "vectors")
    lengths = {r.length: r["count"] for r in classes.groupBy(F.size("vector").alias("length")).count().orderBy("length").collect()}
    if not lengths:
        return vectors.select("id", *alone)
    drawn = F.pmod(F.xxhash64(F.lit(seed), "vector"), F.lit(1_000_000)) <= int(1_000_000 * sample_rows / sum(lengths.values()))
    sampled = classes.where(drawn).select("vector").toPandas().vector
    samples, random = dict(list(sampled.groupby(sampled.map(len)))), np.random.default_rng(seed)
    forests, blocks = {}, []
    for length, rows in lengths.items():
        sample, leaves = unit(samples[length]) if length in samples else np.empty((0, length)), [0.0] * len(blocks)
        forests[length] = [grow_tree(sample, rows, leaf_rows, spill, threshold, random, leaves) for _ in range(trees)]
        blocks += [math.ceil(n / max(leaf_rows, BLOCK_NUMBERS // length)) for n in leaves[len(blocks) :]]
    blocks = np.maximum(blocks, 1)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for mixed in frames:
            for length, frame in mixed.groupby(mixed.vector.map(len)):
                row, leaf = (np.concatenate(x) for x in zip(*[leaves_of(unit(frame.vector), tree) for tree in forests[length]], strict=True))
                order = np.argsort(row, kind="stable")
                row, leaf = row[order], leaf[order]
                known = np.split(leaf, np.flatnonzero(np.diff(row)) + 1)
                times = blocks[leaf]
                own = (pd.util.hash_array(frame.node.to_numpy())[row] % times.astype(np.uint64)).astype(np.int64)
                other = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                row, leaf, own = (np.repeat(x, times) for x in (row, leaf, own))
                step = max(1, BLOCK_NUMBERS // length)
                for part in (slice(i, i + step) for i in range(0, len(row), step)):
                    yield frame.iloc[row[part]].assign(
                        leaf=leaf[part], first=np.minimum(own, other)[part], second=np.maximum(own, other)[part], own=own[part],
                        leaves=[known[i] for i in row[part]])

    id_type = vectors.schema["id"].dataType.simpleString()
    placed = classes.mapInPandas(place, f"{classes.schema.simpleString()[7:-1]}, leaf long, first long, second long, own long, leaves array<long>")
    found = placed.groupBy("leaf", "first", "second").applyInPandas(
        lambda frame: compare_leaf(frame, threshold), f"node {id_type}, links long, near {id_type}")
    found = stored(found, "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    grouped = classes.join(links, "node", "left").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = stored(grouped.groupBy("component").agg(F.min("node").alias("component_id")), "vector-components")
    by_class = stored(grouped.join(smallest, "component").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "linked-vectors")
    return vectors.where(good).join(by_class, "vector").select("id", "n_links", "component_id").unionByName(
        vectors.where(~good).select("id", *alone))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and survivor of every embedding."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = link_vectors(vectors)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))

"""Tree ensembles as node tables, and scoring with them.

Both model kinds use one node-table layout (model, tree, node, feature,
threshold, left_child, right_child, cover, value_short, value_medium,
value_long). A row goes left when its feature value is at most the threshold.
Boosting leaves hold additive class margins whose sum goes through a softmax;
forest leaves hold class probabilities that are averaged over trees.

A small model is collected and applied to the rows by an Arrow-batched numpy kernel. Scoring with it
is a narrow stage with no shuffle.

A forest without a depth limit has more nodes the more rows it was fitted on. Its node table says in ``part`` which subtree a
node belongs to (null above them). Only what is above these parts is collected. It sends every row to one part of each
tree, and the parts and their rows meet in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from stayflow import config
from stayflow.sources.store import stored

VALUE_COLUMNS = ("value_short", "value_medium", "value_long")
SPLIT_COLUMNS = ("feature", "threshold", "left_child", "right_child")
# Shares are added up as whole numbers of 2 ** -32, so that their order doesn't matter.
ROUNDING = 2.0**32


@dataclass
class TreeEnsemble:
    """A collected ensemble in flat arrays: node i of tree t is row offsets[t] + i."""

    kind: str
    features: tuple[str, ...]
    feature_index: np.ndarray  # -1 at leaves
    threshold: np.ndarray
    left: np.ndarray  # global row of the left child, -1 at leaves
    right: np.ndarray
    cover: np.ndarray
    values: np.ndarray  # (nodes, 3); zero inside
    roots: np.ndarray  # global row of each tree's root
    max_depth: int

    @property
    def n_trees(self) -> int:
        return len(self.roots)

    @property
    def n_nodes(self) -> int:
        return len(self.threshold)


def kind_of(model_name: str) -> str:
    return "forest" if model_name == config.FOREST else "boosting"


def from_rows(rows, kind: str, features: tuple[str, ...] = config.FEATURES) -> TreeEnsemble:
    """Build a :class:`TreeEnsemble` from node rows (any order); a node whose split is incomplete is a leaf."""
    return from_frame(pd.DataFrame(rows), kind, features)


def from_frame(nodes: pd.DataFrame, kind: str, features: tuple[str, ...] = config.FEATURES, root: int = 0) -> TreeEnsemble:
    """:func:`from_rows` for nodes in a pandas frame, by array operations as a forest may have millions.

    ``root`` is the number of the node that a tree, or a part of one, starts from.
    """
    nodes = nodes.sort_values(["tree", "node"], ignore_index=True)
    tree, node = (nodes[c].to_numpy(np.int64) for c in ("tree", "node"))
    place = tree << 32 | node
    inner = nodes[list(SPLIT_COLUMNS)].notna().all(axis=1).to_numpy()

    def of_inner(values: np.ndarray, otherwise: float, dtype=np.int64) -> np.ndarray:
        out = np.full(len(nodes), otherwise, dtype)
        out[inner] = values
        return out

    def child(column: str) -> np.ndarray:
        wanted = tree[inner] << 32 | nodes.loc[inner, column].to_numpy(np.int64)
        found = np.searchsorted(place, wanted)
        if not np.array_equal(place[np.minimum(found, len(place) - 1)], wanted):
            raise ValueError("a node's child is missing")
        return of_inner(found, -1)

    left, right = child("left_child"), child("right_child")
    index = {f: i for i, f in enumerate(features)}
    values = np.where(inner[:, None], 0.0, nodes[list(VALUE_COLUMNS)].astype(float).fillna(0.0).to_numpy())
    roots = np.flatnonzero(node == root)
    depth, level = 0, roots
    while len(level := level[inner[level]]):
        depth, level = depth + 1, np.concatenate([left[level], right[level]])
    return TreeEnsemble(
        kind, tuple(features), of_inner([index[f] for f in nodes.loc[inner, "feature"]], -1), of_inner(nodes.loc[inner, "threshold"], 0.0, float),
        left, right, nodes["cover"].astype(float).fillna(0.0).to_numpy(), values, roots, depth)


def load_ensemble(nodes: DataFrame, model_name: str, features: tuple[str, ...] = config.FEATURES) -> TreeEnsemble:
    """Collect one model of a node table into a :class:`TreeEnsemble`."""
    rows = nodes.filter(F.col("model") == model_name).toArrow().to_pandas()
    if rows.empty:
        raise ValueError(f"no nodes for model {model_name}")
    return from_frame(rows, kind_of(model_name), features)


# ---------------------------------------------------------------- numpy kernel

def reached_leaves(model: TreeEnsemble, X: np.ndarray) -> np.ndarray:
    """The leaf that each row ends in, per tree."""
    b = X.shape[0]
    node = np.broadcast_to(model.roots, (b, model.n_trees)).copy()
    rows = np.arange(b)[:, None]
    for _ in range(model.max_depth):
        f = model.feature_index[node]
        inner = f >= 0
        if not inner.any():
            break
        x = X[rows, np.where(inner, f, 0)]
        nxt = np.where(x <= model.threshold[node], model.left[node], model.right[node])
        node = np.where(inner, nxt, node)
    return node


def raw_output(model: TreeEnsemble, X: np.ndarray) -> np.ndarray:
    """Per row and class: summed margins (boosting) or mean leaf probabilities (forest)."""
    out = model.values[reached_leaves(model, X)].sum(axis=1)
    if model.kind == "forest":
        out = out / model.n_trees
    return out


def probabilities(model: TreeEnsemble, raw: np.ndarray) -> np.ndarray:
    if model.kind == "forest":
        return raw
    z = raw - raw.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def predicted_class(p0: Column, p1: Column, p2: Column) -> Column:
    """Most probable class, lowest class on ties."""
    return F.when((p0 >= p1) & (p0 >= p2), F.lit(0)).when(p1 >= p2, F.lit(1)).otherwise(F.lit(2))


_PROB_TYPE = StructType([StructField(n, DoubleType()) for n in ("prob_short", "prob_medium", "prob_long")])


def _kernel_udf(spark, model: TreeEnsemble):
    bc = spark.sparkContext.broadcast(model)

    @F.pandas_udf(_PROB_TYPE)
    def score(features: pd.DataFrame) -> pd.DataFrame:
        m = bc.value
        X = features.to_numpy(dtype=float)
        p = probabilities(m, raw_output(m, X))
        return pd.DataFrame({"prob_short": p[:, 0], "prob_medium": p[:, 1], "prob_long": p[:, 2]})

    return score


def with_probabilities(df: DataFrame, model: TreeEnsemble, features: tuple[str, ...] = config.FEATURES) -> DataFrame:
    """Append prob_short, prob_medium, prob_long and predicted for numeric feature columns."""
    cols = [F.col(f).cast("double") for f in features]
    packed = F.struct(*[c.alias(f"f{i}") for i, c in enumerate(cols)])
    out = df.withColumn("_p", _kernel_udf(df.sparkSession, model)(packed)).select("*", "_p.*").drop("_p")
    return out.withColumn("predicted", predicted_class(F.col("prob_short"), F.col("prob_medium"), F.col("prob_long")))


def with_node_table(df: DataFrame, nodes: DataFrame, model_name: str, inputs: tuple[str, ...],
                    features: tuple[str, ...] = config.FEATURES) -> DataFrame:
    """As :func:`with_probabilities`, with one model of a node table; a forest that has parts is not collected.

    ``inputs`` are the columns of ``df`` that hold ``features``.
    """
    if kind_of(model_name) == "forest" and "part" in nodes.columns:
        return _with_forest(df, nodes.where(F.col("model") == model_name), inputs, features)
    return with_probabilities(df, load_ensemble(nodes, model_name, features), inputs)


def _with_forest(df: DataFrame, nodes: DataFrame, inputs: tuple[str, ...], features: tuple[str, ...]) -> DataFrame:
    upper = nodes.where("part is null or part = node").toArrow().to_pandas().sort_values(["tree", "node"], ignore_index=True)
    if upper.empty:
        raise ValueError("the forest has no nodes")
    # the first node of a part is a leaf here
    upper[list(SPLIT_COLUMNS)] = upper[list(SPLIT_COLUMNS)].where(upper["part"].isna())
    top = from_frame(upper, "forest", features)
    part_at = upper["tree"].to_numpy(np.int64) << 32 | upper["node"].to_numpy(np.int64)

    # rows with equal features get equal results, so each combination is scored once
    names = [f"_f{i}" for i in range(len(inputs))]
    keyed = df.withColumns({n: F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for n, c in zip(names, inputs, strict=True)})
    profiles = stored(keyed.select(*names).distinct().withColumn("_row", F.monotonically_increasing_id()), "profiles")

    def hand_over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, X = batch["_row"].to_numpy(np.int64), batch[names].to_numpy(float)
            for at in reached_leaves(top, X).T:
                sent = [(leaf, np.flatnonzero(at == leaf)) for leaf in np.unique(at)]
                yield pd.DataFrame([(part_at[leaf], rows[i].tobytes(), X[i].tobytes()) for leaf, i in sent], columns=["place", "rows", "inputs"])

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, found, part = None, [], None
        for batch in batches:
            for here, together in batch.groupby("place", sort=False):
                if here != place:
                    place, found, part = here, [], None
                of_rows = together["rows"].notna()
                if not of_rows.all():
                    found.append(together[~of_rows])
                for sent in together[of_rows].itertuples():
                    if part is None:
                        part, found = from_frame(pd.concat(found), "forest", features, root=place & 0xFFFFFFFF), []
                    shares = np.rint(raw_output(part, np.frombuffer(sent.inputs).reshape(-1, len(inputs))) * ROUNDING).astype(np.int64)
                    yield pd.DataFrame({"_row": np.frombuffer(sent.rows, np.int64), **{f"v{c}": shares[:, c] for c in config.CLASSES}})

    place = F.shiftleft(F.col("tree").cast("long"), 32) + F.col("part")
    parts = nodes.where("part is not null").select(place.alias("place"), "tree", "node", *SPLIT_COLUMNS, "cover", *VALUE_COLUMNS)
    handed = profiles.mapInPandas(hand_over, "place long, rows binary, inputs binary")
    # the nodes of a part come before the rows that are sent to it
    met = parts.unionByName(handed, allowMissingColumns=True).repartition("place").sortWithinPartitions("place", F.col("rows").isNotNull())
    votes = [F.sum(f"v{c}") for c in config.CLASSES]
    summed = met.mapInPandas(vote, "_row long, v0 long, v1 long, v2 long").groupBy("_row").agg(*shares_of_votes(votes))
    scored = profiles.hint("merge").join(summed, "_row").drop("_row")
    out = keyed.hint("merge").join(scored, names).select(*df.columns, *_PROB_TYPE.names)
    return out.withColumn("predicted", predicted_class(*map(F.col, _PROB_TYPE.names)))


def shares_of_votes(votes: list[Column]) -> list[Column]:
    """``prob_short``, ``prob_medium`` and ``prob_long`` from the sums of what the trees say."""
    return [(v / sum(votes[1:], votes[0])).alias(n) for v, n in zip(votes, _PROB_TYPE.names, strict=True)]

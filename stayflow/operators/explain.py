"""Exact tree attributions (path-dependent TreeSHAP) for every row, as a Spark job.

For a subset S of features, f_S(x) follows the row at splits on features in S
and takes both children, weighted by child cover / (left + right cover), at
splits on other features. Each leaf then contributes value * prod_j g_j(S),
where g_j is an indicator (feature j in S) or a cover weight (j not in S): a
product game. Its exact Shapley value for feature i is

    (a_i - b_i) * integral_0^1 prod_{j != i} (a_j t + b_j (1 - t)) dt,

a polynomial of degree six in t, which 4-point Gauss-Legendre quadrature
integrates exactly. The whole computation is numpy over Arrow batches inside
``mapInPandas``; rows are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow import config
from stayflow.operators.trees import TreeEnsemble, probabilities, raw_output

_GL_T, _GL_W = np.polynomial.legendre.leggauss(4)
_GL_T = (_GL_T + 1.0) / 2.0
_GL_W = _GL_W / 2.0

# Elements (rows x leaves x features x quadrature points) per numpy block, few enough for a processor's cache.
_BLOCK_ELEMENTS = 250_000


@dataclass
class LeafPaths:
    """Every leaf of an ensemble as per-feature intervals and cover-weight products."""

    values: np.ndarray  # (L, 3), already divided by the tree count for forests
    lo: np.ndarray  # (L, F): x_j must be > lo
    hi: np.ndarray  # (L, F): x_j must be <= hi
    weight: np.ndarray  # (L, F): product of cover fractions on feature j's splits
    n_features: int

    @property
    def base(self) -> np.ndarray:
        return (self.values * self.weight.prod(axis=1)[:, None]).sum(axis=0)


def leaf_paths(model: TreeEnsemble) -> LeafPaths:
    nf = len(model.features)
    vals, los, his, ws = [], [], [], []
    scale = 1.0 / model.n_trees if model.kind == "forest" else 1.0
    for root in model.roots:
        stack = [(int(root), np.full(nf, -np.inf), np.full(nf, np.inf), np.ones(nf))]
        while stack:
            i, lo, hi, w = stack.pop()
            f = model.feature_index[i]
            if f < 0:
                vals.append(model.values[i] * scale)
                los.append(lo)
                his.append(hi)
                ws.append(w)
                continue
            left, right = int(model.left[i]), int(model.right[i])
            cl, cr = model.cover[left], model.cover[right]
            total = cl + cr
            wl, wr = (cl / total, cr / total) if total > 0 else (0.5, 0.5)
            t = model.threshold[i]
            lo_l, hi_l, w_l = lo.copy(), hi.copy(), w.copy()
            hi_l[f] = min(hi_l[f], t)
            w_l[f] *= wl
            lo_r, hi_r, w_r = lo.copy(), hi.copy(), w.copy()
            lo_r[f] = max(lo_r[f], t)
            w_r[f] *= wr
            stack.append((left, lo_l, hi_l, w_l))
            stack.append((right, lo_r, hi_r, w_r))
    return LeafPaths(np.array(vals), np.array(los), np.array(his), np.array(ws), nf)


def shap_values(paths: LeafPaths, X: np.ndarray) -> np.ndarray:
    """Attributions of shape (rows, features, classes)."""
    n, nf = X.shape
    n_leaves = paths.values.shape[0]
    out = np.zeros((n, nf, paths.values.shape[1]))
    block = max(1, _BLOCK_ELEMENTS // max(1, n_leaves * nf * len(_GL_T)))
    rest = 1.0 - _GL_T[:, None, None]
    for s in range(0, n, block):
        x = X[s:s + block]
        a, g = [], []  # per feature: (b, L), and (Q, b, L)
        for j in range(nf):
            inside = ((x[:, j, None] > paths.lo[:, j]) & (x[:, j, None] <= paths.hi[:, j])).astype(float)
            a.append(inside)
            g.append(inside * _GL_T[:, None, None] + paths.weight[:, j] * rest)
        suffix = [_GL_W[:, None, None]]
        for j in range(nf - 1, 0, -1):
            suffix.append(suffix[-1] * g[j])
        prefix = 1.0
        for j in range(nf):
            integral = (prefix * suffix.pop()).sum(axis=0)
            out[s:s + block, j] = ((a[j] - paths.weight[:, j]) * integral) @ paths.values
            prefix = prefix * g[j]
    return out


def _attribution_rows(pdf: pd.DataFrame, model_name: str, paths: LeafPaths, key: str, inputs: tuple[str, ...],
                      features: tuple[str, ...]) -> pd.DataFrame:
    X = pdf[list(inputs)].to_numpy(dtype=float)
    phi = shap_values(paths, X)  # (n, F, 3)
    n, nf, nc = phi.shape
    return pd.DataFrame(
        {
            "model": model_name,
            key: np.repeat(pdf[key].to_numpy(), nf * nc),
            "feature": np.tile(np.repeat(np.array(features, dtype=object), nc), n),
            "cls": np.tile(np.arange(nc, dtype=np.int32), n * nf),
            "phi": phi.reshape(-1),
            "base": np.tile(paths.base, n * nf),
        }
    )


def tree_shap(rows: DataFrame, model_name: str, model: TreeEnsemble, key: str, inputs: tuple[str, ...],
              features: tuple[str, ...] = config.FEATURES) -> DataFrame:
    """One row per key, feature and class: the attribution phi and the base value."""
    bc = rows.sparkSession.sparkContext.broadcast(leaf_paths(model))
    key_type = rows.schema[key].dataType.simpleString()
    schema = f"model string, {key} {key_type}, feature string, cls int, phi double, base double"

    def run(batches):
        paths = bc.value
        for pdf in batches:
            if len(pdf):
                yield _attribution_rows(pdf, model_name, paths, key, inputs, features)

    return rows.select(key, *inputs).mapInPandas(run, schema)


def explain_rows(rows: DataFrame, model: TreeEnsemble, key: str, inputs: tuple[str, ...], shown: tuple[str, ...],
                 features: tuple[str, ...] = config.FEATURES) -> DataFrame:
    """Per key and feature: contribution to the predicted class, 'feature = value' label and rank.

    ``shown`` names, per feature, a string column holding the value to display.
    """
    bc = rows.sparkSession.sparkContext.broadcast((leaf_paths(model), model))
    key_type = rows.schema[key].dataType.simpleString()
    schema = (f"{key} {key_type}, predicted int, feature string, label string, contribution double, "
              "rank int, positive boolean")
    nf = len(features)

    def run(batches):
        paths, ens = bc.value
        for pdf in batches:
            if not len(pdf):
                continue
            X = pdf[list(inputs)].to_numpy(dtype=float)
            pred = probabilities(ens, raw_output(ens, X)).argmax(axis=1)
            phi = shap_values(paths, X)
            contrib = phi[np.arange(len(pdf)), :, pred]  # (n, F)
            names = np.array(features, dtype=object)
            # rank by |contribution| descending, ties by feature name
            name_order = np.argsort(np.argsort(names))
            order = np.lexsort((np.broadcast_to(name_order, contrib.shape), -np.abs(contrib)), axis=1)
            rank = np.empty_like(order)
            np.put_along_axis(rank, order, np.arange(1, nf + 1)[None, :].repeat(len(pdf), 0), axis=1)
            shown_vals = np.column_stack([pdf[c].astype(object).to_numpy() for c in shown])
            labels = np.char.add(np.char.add(names[None, :].astype(str), " = "), shown_vals.astype(str))
            yield pd.DataFrame(
                {
                    key: np.repeat(pdf[key].to_numpy(), nf),
                    "predicted": np.repeat(pred.astype(np.int32), nf),
                    "feature": np.tile(names, len(pdf)),
                    "label": labels.reshape(-1),
                    "contribution": contrib.reshape(-1),
                    "rank": rank.reshape(-1).astype(np.int32),
                    "positive": (contrib > 0).reshape(-1),
                }
            )

    return rows.select(key, *inputs, *shown).mapInPandas(run, schema)


def global_importance(attributions: DataFrame) -> DataFrame:
    """Mean absolute attribution over rows and classes, per model and feature."""
    return attributions.groupBy("model", "feature").agg(F.avg(F.abs("phi")).alias("importance"))


def rank_features(importance: DataFrame) -> DataFrame:
    """Rank 1 = largest importance within each model; ties by feature name."""
    from pyspark.sql import Window

    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return importance.select("model", "feature", F.row_number().over(w).cast("int").alias("rank"))

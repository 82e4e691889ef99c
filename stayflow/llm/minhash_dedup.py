"""Near-duplicate texts by BagMinHash.

A text is a bag of five-word shingles, and two texts are alike by the weighted Jaccard similarity
of their bags. For every shingle, a Poisson process over its discretised weight, split into
doubling intervals, throws points in time at the places of a signature; each place keeps its
earliest. Two signatures agree at a place with a probability that equals the similarity, and the
work for a signature hardly depends on the text's length.

Texts whose signatures agree in a whole band share a bucket and are compared exactly. First every
member of a bucket meets one of them, which settles most groups with few comparisons. Buckets
whose members are still apart afterwards are compared throughout, in blocks of bounded size that
return only the links that join something.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from stayflow.llm.common import free_name, read_table, stored, text_key
from stayflow.llm.components import connected_components
from stayflow.llm.shingles import mixed, shingle_bags

BANDS, BAND_ROWS = 20, 6
TEXTS_AT_ONCE, BLOCK_TEXTS, COLUMNS_AT_ONCE = 2000, 400, 4096


def bag_signatures(owner: np.ndarray, items: np.ndarray, weights: np.ndarray, texts: int, places: int) -> np.ndarray:
    """BagMinHash signatures, one row per text; rows of texts without items stay infinite.

    ``owner`` (ascending), ``items`` and ``weights`` list the bags. The result depends on a text's
    own bag only, not on the others in the batch.
    """
    signature = np.full(texts * places, np.inf)
    total = np.bincount(owner, weights, texts)
    todo, patience = total > 0, 5.0
    while todo.any():
        # Points later than this hardly ever count; texts with a place still open try again for longer.
        horizon = places * (np.log(places) + patience) / np.maximum(total, 1)
        low, mine = 0, todo[owner]
        at, item, weight = owner[mine], items[mine], weights[mine]
        while len(at):
            high = max(1, 2 * low)
            _throw(signature, at, mixed(item + np.uint64(low)), weight, low, high, horizon, places)
            deeper = weight > high
            at, item, weight, low = at[deeper], item[deeper], weight[deeper], high
        todo &= np.isinf(signature.reshape(texts, places)).any(axis=1)
        patience *= 3
    return signature.reshape(texts, places)


def _throw(signature: np.ndarray, at: np.ndarray, seed: np.ndarray, weight: np.ndarray, low: int, high: int,
           horizon: np.ndarray, places: int) -> None:
    """Points of the processes over the weights from ``low`` to ``high``, up to each text's horizon."""
    time, end = np.zeros(len(at)), horizon[at]
    point = 0
    while len(at):
        point += 1
        draw = mixed(seed + np.uint64(point * 0xD1342543DE82EF95 % 2**64))
        time = time - np.log((draw >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / (high - low)
        going = time <= end
        at, seed, weight, time, end, draw = (x[going] for x in (at, seed, weight, time, end, draw))
        draw = mixed(draw)
        place = at * places + (draw & np.uint64(0xFFFFFFFF)).astype(np.int64) % places
        height = low + (draw >> np.uint64(32)).astype(np.int64) % (high - low)
        counts = height < weight
        np.minimum.at(signature, place[counts], time[counts])


def band_keys(texts: list[str | None], bands: int = BANDS, rows: int = BAND_ROWS) -> list[np.ndarray | None]:
    """One key per band and text; equal keys mean equal signature rows. None for texts without words."""
    owner, items, weights = shingle_bags(texts)
    signature = bag_signatures(owner, items, weights, len(texts), bands * rows)
    bits = mixed(signature.view(np.uint64)).reshape(len(texts), bands, rows)
    keys = np.zeros((len(texts), bands), np.uint64)
    for row in range(rows):
        keys = mixed(keys + bits[:, :, row])
    keys, worded = keys.view(np.int64), np.isfinite(signature[:, 0])
    return [k if w else None for k, w in zip(keys, worded, strict=True)]


@F.pandas_udf(ArrayType(LongType()))
def text_bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Band keys of a text column."""
    for texts in batches:
        yield pd.Series([k for i in range(0, len(texts), TEXTS_AT_ONCE) for k in band_keys(texts[i : i + TEXTS_AT_ONCE].tolist())],
                        dtype=object)


@F.pandas_udf(ArrayType(LongType()))
def text_bag(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """A text's shingles as a set: the n-th occurrence of a shingle is an element of its own.

    The Jaccard similarity of two such sets is the weighted one of the bags.
    """
    for texts in batches:
        bags = []
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts[i : i + TEXTS_AT_ONCE].tolist()
            owner, items, weights = shingle_bags(some)
            nth = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
            elements = mixed(np.repeat(items, weights) + nth.astype(np.uint64)).view(np.int64)
            bags += np.split(elements, np.cumsum(np.bincount(np.repeat(owner, weights), minlength=len(some)))[:-1])
        yield pd.Series(bags, dtype=object)


def similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets given as arrays."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def link_texts(docs: DataFrame, threshold: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Rows ``doc_id, text_key, worded`` of all texts, and ``text_key, component`` of those with near duplicates."""
    keyed = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    keyed = stored(keyed.select("doc_id", "text_key", text_bands("text").alias("bands")), "signatures")
    signed = keyed.where("bands is not null")
    buckets = signed.groupBy("text_key").agg(F.first("bands").alias("bands")).select("text_key", F.posexplode("bands").alias("band", "bucket"))
    crowded = buckets.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = stored(buckets.join(crowded, ["band", "bucket"]), "bucket-members")
    wanted = members.select("text_key").distinct()
    # copies are reduced to one where they are read, so that none of them meet
    texts = docs.groupBy(text_key(F.col("text")).alias("text_key")).agg(F.first("text").alias("text"))
    bags = stored(texts.join(wanted, "text_key", "left_semi").select("text_key", text_bag("text").alias("bag")), "bags")

    centre = members.groupBy("band", "bucket").agg(F.min("text_key").alias("a"))
    pairs = members.join(centre, ["band", "bucket"]).where("a <> text_key").select("a", F.col("text_key").alias("b")).distinct()
    a, b = (bags.select(F.col("text_key").alias(x), F.col("bag").alias(f"bag_{x}")) for x in "ab")
    near = similarity(F.col("bag_a"), F.col("bag_b")) >= threshold
    links = stored(pairs.join(a, "a").join(b, "b").where(near).select("a", "b"), "near-texts")

    found = connected_components(links).withColumnRenamed("node", "text_key")
    known = stored(members.join(found, "text_key", "left").withColumn("component", F.coalesce("component", "text_key")), "bucket-members")
    more = _blocks(known).join(bags, "text_key").groupBy("band", "bucket", "first", "second").applyInPandas(
        lambda frame: compare_block(frame, threshold), "a binary, b binary")
    return keyed.select("doc_id", "text_key", F.col("bands").isNotNull().alias("worded")), connected_components(links.unionByName(more)).withColumnRenamed("node", "text_key")


def _blocks(members: DataFrame) -> DataFrame:
    """Members of the buckets that still hold several components, dealt to pairs of blocks that cover all their pairs.

    Buckets of two have been compared already, and of buckets with the same members one is enough.
    """
    content = F.struct(F.sum(F.xxhash64("text_key").cast("decimal(38,0)")), F.count(F.lit(1)))
    apart = members.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("n"), content.alias("content"), F.min("component").alias("x"), F.max("component").alias("y"))
    apart = apart.where("x <> y and n > 2").groupBy("content").agg(F.min(F.struct("band", "bucket", "n")).alias("one")).select("one.*")
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS)
    own, other = F.pmod(F.xxhash64("text_key"), blocks), F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = members.join(apart, ["band", "bucket"]).select("band", "bucket", "text_key", "component", own.alias("own"), other.alias("other"))
    return dealt.select("band", "bucket", "text_key", "component", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))


def compare_block(frame: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links ``a, b`` that join the components of a block, for columns ``text_key, component, bag``."""
    keys, sizes = frame.text_key.to_numpy(), frame.bag.map(len).to_numpy()
    _, group = np.unique(frame.component.map(bytes).to_numpy(), return_inverse=True)
    owner, (_, item, times) = np.repeat(np.arange(len(frame)), sizes), np.unique(np.concatenate(frame.bag), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    owner, column = owner[times[item] > 1], column[item[times[item] > 1]]
    shared = np.zeros((len(frame), len(frame)), np.float32)
    for start in range(0, int((times > 1).sum()), COLUMNS_AT_ONCE):
        here = (column >= start) & (column < start + COLUMNS_AT_ONCE)
        holds = np.zeros((len(frame), COLUMNS_AT_ONCE), np.float32)
        holds[owner[here], column[here] - start] = 1
        shared += holds @ holds.T
    near = shared >= threshold * (sizes[:, None] + sizes - shared)
    links = []
    for row in range(len(frame)):
        for other in np.flatnonzero(near[row] & (group != group[row])):
            if group[other] != group[row]:
                links.append((keys[row], keys[other]))
                group[group == group[other]] = group[row]
    return pd.DataFrame(links, columns=["a", "b"])


def all_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, text_key, class_id`` for every row, as in :func:`near_duplicate_classes`; no class where a text has no words.

    ``class_text`` is the key of the text that has the smallest id.
    """
    keyed, components = link_texts(docs.select("doc_id", "text"), threshold)
    worded = keyed.where("worded").join(components, "text_key", "left").withColumn("component", F.coalesce("component", "text_key"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    smallest = stored(worded.groupBy("component").agg(first).select(
        "component", F.col("first.doc_id").alias("class_id"), F.col("first.text_key").alias("class_text")), "classes")
    classed = worded.join(smallest, "component").select("doc_id", "text_key", "class_id", "class_text")
    return classed.unionByName(keyed.where("not worded").select("doc_id", "text_key"), allowMissingColumns=True)


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, text_key, class_id``: the smallest id among the near duplicates of each row with words.

    Texts are near duplicates when their bags of five-word shingles are alike to ``threshold`` or
    more, directly or through others. Equal texts always are. Case and punctuation don't count, and
    shorter texts count as one shingle. Texts that are null or without words belong to no class and are
    left out. Repeated rows are repeated here; an empty table gives an empty result.
    """
    return all_classes(docs, threshold).where("class_id is not null").drop("class_text")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row of each class of :func:`near_duplicate_classes`, that with the smallest id; all rows without words stay.

    All columns are kept. Where the smallest id itself repeats in a class, one of its rows stays; texts that
    aren't near duplicates both stay, even under one id.
    """
    key = free_name(docs, "text_key")
    classes = stored(all_classes(docs, threshold).where("class_id is not null"), "near-duplicates")
    keyed = docs.withColumn(key, text_key(F.col("text")))
    dropped = classes.where("doc_id <> class_id or text_key <> class_text").select("doc_id", "text_key").distinct()
    same = (keyed[key] == dropped["text_key"]) & (keyed["doc_id"] == dropped["doc_id"])
    kept = keyed.join(dropped, same, "left_anti")
    again = stored(classes.where("doc_id = class_id and text_key = class_text").groupBy("doc_id", "text_key").count().where("count > 1"), "repeated")
    if not again.isEmpty():
        repeats = (kept[key] == again["text_key"]) & (kept["doc_id"] == again["doc_id"])
        once = kept.join(again, repeats, "left_semi").dropDuplicates(["doc_id", key])
        kept = kept.join(again, repeats, "left_anti").unionByName(once)
    return kept.drop(key)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, and whether it is the one to keep."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = all_classes(docs).select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without near duplicates of one another."""
    return drop_near_duplicates(docs)

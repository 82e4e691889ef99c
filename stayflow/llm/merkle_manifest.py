"""A Merkle manifest: one root hash that vouches for every row of a dataset.

Each row becomes a leaf hash. The leaves of a group (a source) are put in order, and every three
consecutive hashes become their hash, level by level, until one is left: the group's subroot. The
subroots form a tree of the same kind, whose last hash is the root. A row's proof is made up of the
hashes beside its own on every level. Whoever has the root can check a row with its proof alone.

A level is kept as one string of hexadecimal hashes, 64 characters each, for an aligned block of
leaves. Fixed-width substrings of it are hashed to the next level, and the substrings on either side
of a hash are its siblings. The last hashes of the blocks are the leaves of the next, smaller
round of blocks. So no task sees more of a group than one block, however large the group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow.llm.common import stored

RUN = 3
BLOCK_LEVELS = 5
BLOCK = RUN**BLOCK_LEVELS
HEX = 64
POWERS = [RUN**level for level in range(39)]
PROVED = ("subroot", "root", "proof")


def row_hash(*values: Column) -> Column:
    """Hash of a row: every value as its UTF-8 length, a colon and its text, and ``-`` for null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def _hashes(level: Column, first: Column | int, count: Column | int) -> Column:
    return F.substring(level, F.lit(first) * HEX + 1, F.lit(count) * HEX)


def _parents(level: Column) -> Column:
    runs = F.ceil(F.length(level) / (RUN * HEX)).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), runs - 1), lambda i: F.sha2(_hashes(level, i * RUN, RUN), 256)), "")


def _powers_below(size: Column) -> Column:
    """1, 3, 9 and so on below ``size``: one for each level of a tree with that many leaves."""
    return F.filter(F.lit(POWERS), lambda power: power < size)


def _siblings(levels: Column, place: Column) -> Column:
    """The hashes beside the one at ``place`` of the first level, and beside its parent on each level above."""
    def beside(level: Column, depth: Column) -> Column:
        at = F.floor(place / F.element_at(F.lit(POWERS), depth + 1)).cast("int")
        nth = at % RUN
        return F.concat(_hashes(level, at - nth, nth), _hashes(level, at + 1, RUN - 1 - nth))

    return F.array_join(F.transform(levels, beside), "")


def recomputed_root(leaf: Column, siblings: Column, place: Column, size: Column) -> Column:
    """The root that a leaf leads to, given its siblings, its place in the tree (from 0) and the number of leaves."""
    def up(so_far: Column, power: Column) -> Column:
        at, last = F.floor(place / power), F.ceil(size / power) - 1
        left = (at % RUN).cast("int")
        right = F.least(RUN - 1 - left, last - at).cast("int")
        run = F.concat(_hashes(siblings, so_far["read"], left), so_far["hash"], _hashes(siblings, so_far["read"] + left, right))
        return F.struct(F.sha2(run, 256).alias("hash"), (so_far["read"] + left + right).alias("read"))

    return F.aggregate(_powers_below(size), F.struct(leaf.alias("hash"), F.lit(0).alias("read")), up)["hash"]


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (``grp``, ``ord`` and others) with ``tree``, a number of the group, its ``size`` and the row's ``place`` in it."""
    ordered = rows.repartitionByRange("grp", "ord").sortWithinPartitions("grp", "ord")
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "merkle-leaves")
    # row numbers rise by one within a partition, so a group needs one entry for each partition that it spans
    part = F.shiftright("at", 33)
    group = Window.partitionBy("grp")
    spans = ordered.groupBy("grp", part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        F.col("grp").alias("span_grp"), "part", "first", (F.sum("n").over(group.orderBy("part")) - F.col("n")).alias("before"),
        F.sum("n").over(group).alias("size"), F.min("first").over(group).alias("tree"))
    joined = ordered.join(spans, (part == F.col("part")) & F.col("grp").eqNullSafe(F.col("span_grp")))
    return joined.withColumn("place", F.col("at") - F.col("first") + F.col("before")).drop("span_grp", "part", "first", "before", "at", "ord")


def _proved(rows: DataFrame) -> DataFrame:
    """``rows`` (``grp``, ``ord``, ``hash`` and ``row``) with the ``top`` hash of their group's tree and their ``siblings``."""
    rounds, nodes = [], _numbered(rows)
    largest = None
    while largest is None or largest > BLOCK:
        entry = F.struct("place", *[c for c in nodes.columns if c not in ("place", "tree", "size")])
        blocks = nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(
            F.array_sort(F.collect_list(entry)).alias("entries"))
        leaves = F.array(F.array_join(F.transform("entries", lambda e: e["hash"]), ""))
        # the blocks of a tree have equally many levels, so that a lone last hash is hashed on as well
        height = F.slice(_powers_below(F.col("size")), 1, BLOCK_LEVELS)
        levels = F.aggregate(height, leaves, lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))))
        blocks = stored(blocks.withColumn("levels", levels), "merkle-blocks")
        rounds.append(blocks)
        if largest is None:
            largest = blocks.agg(F.max("size")).first()[0] or 0
        else:
            largest = -(-largest // BLOCK)
        nodes = blocks.where(F.col("size") > BLOCK).select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), F.element_at("levels", -1).alias("hash"))

    above = None
    for blocks in reversed(rounds):
        top, onward = F.element_at("levels", -1), F.lit("")
        if above is not None:
            blocks = blocks.join(above, ["tree", "block"], "left")
            top, onward = F.coalesce("upper_top", top), F.coalesce("upper_siblings", onward)
        below = F.slice("levels", 1, F.size("levels") - 1)
        found = F.transform("entries", lambda e: F.struct(
            e.alias("entry"), F.concat(_siblings(below, e["place"] % BLOCK), onward).alias("siblings")))
        proved = blocks.select("tree", "size", top.alias("top"), F.inline(found))
        above = proved.select("tree", F.col("entry.place").alias("block"), F.col("top").alias("upper_top"), F.col("siblings").alias("upper_siblings"))
    return proved.select("entry.*", "size", "top", "siblings")


def manifest(leaves: DataFrame, group: str = "source", order: str = "doc_id") -> DataFrame:
    """``leaves``, which have their hash in ``leaf``, with ``subroot``, ``root`` and ``proof``.

    A proof is a struct of the siblings up to the subroot and from there to the root, with the row's
    place and the number of leaves in both trees; :func:`root_of` follows it. Rows are ordered by
    ``order`` and groups by ``group``, nulls first; rows without a group form one of their own. Rows with
    equal ``order`` come in any sequence, which matters to the root only if they differ. Other columns are kept, those named
    like an added one are replaced. An empty table gives an empty result.
    """
    leaves = leaves.drop(*PROVED)
    whole = F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row")
    rows = _proved(leaves.select(F.col(f"`{group}`").alias("grp"), F.col(f"`{order}`").alias("ord"), F.col("leaf").alias("hash"), whole))
    rows = stored(rows, "merkle-proofs")
    subroots = rows.where("place = 0").select(F.lit(0).alias("grp"), F.col("grp").alias("ord"), F.col("top").alias("hash"), F.col("grp").alias("row"))
    upper = _proved(subroots).select(
        F.col("row").alias("name"), F.col("top").alias("root"), F.struct("siblings", "place", "size").alias("upper"))
    joined = rows.join(upper, F.col("grp").eqNullSafe(F.col("name")))
    return joined.select("row.*", F.col("top").alias("subroot"), "root",
                         F.struct(F.struct("siblings", "place", "size").alias("lower"), "upper").alias("proof"))


def root_of(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by a proof; any change to the row changes it."""
    for tree in ("lower", "upper"):
        leaf = recomputed_root(leaf, proof[tree]["siblings"], proof[tree]["place"], proof[tree]["size"])
    return leaf


def checked_copies(docs: DataFrame) -> DataFrame:
    """The manifest of documents, and whether the copies of their texts in ``received`` are true to it.

    The siblings of a proof are hashed, so that equal proofs can be told by one value.
    """
    def leaf(text: str) -> Column:
        return row_hash(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))

    proved = manifest(docs.select("doc_id", "source", leaf("text").alias("leaf"), leaf("received").alias("received_leaf")))
    siblings = F.concat("proof.lower.siblings", "proof.upper.siblings")
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        root_of(F.col("received_leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))

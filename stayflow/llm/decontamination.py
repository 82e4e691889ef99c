"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item when it holds most of the item's words in passages, in whatever
order these stand. Shared five-word seeds find the pairs to look at. Each pair is then tiled: the
longest passages that both texts share and no earlier tile covers are marked again and again, and
the share of the item's words under tiles is its coverage. Running Karp-Rabin hashes over the words
find the common passages of a given length.

The benchmark is a stated set of queries. It is taken in blocks of bounded size, and every block
meets all documents where they lie, without a shuffle.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stayflow.llm.common import read_table
from stayflow.llm.shingles import WORD, running_hashes

PAIRS = "coverage double, tiles array<struct<doc_start:int,item_start:int,words:int>>"
TEXTS_AT_ONCE = 500


def tile(doc: list[int], item: list[int], least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(doc_start, item_start, words)`` of at least ``least`` words, longest first.

    Equally long matches are taken from left to right in the item, then in the document.
    """
    free_doc, free_item = [True] * len(doc), [True] * len(item)
    tiles = []
    while any(free_item):
        starts = defaultdict(list)
        for d in range(len(doc) - least + 1):
            if all(free_doc[d : d + least]):
                starts[tuple(doc[d : d + least])].append(d)
        longest, matches = least, []
        for i in range(len(item) - least + 1):
            if not all(free_item[i : i + least]):
                continue
            for d in starts.get(tuple(item[i : i + least]), ()):
                n = least
                while (i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n]
                       and free_item[i + n] and free_doc[d + n]):
                    n += 1
                if n > longest:
                    longest, matches = n, []
                if n == longest:
                    matches.append((d, i))
        if not matches:
            break
        for d, i in matches:
            if all(free_doc[d : d + longest]) and all(free_item[i : i + longest]):
                free_doc[d : d + longest] = free_item[i : i + longest] = [False] * longest
                tiles.append((d, i, longest))
    return tiles


class Benchmark:
    """Word numbers and seeds of one block of benchmark items, for use inside tasks."""

    def __init__(self, items: list[str], seed_words: int):
        self.seed_words = seed_words
        self.number: dict[str, int] = {}
        self.items = [[self.number.setdefault(w, len(self.number)) for w in WORD.findall(text.lower())] for text in items]
        # Seeds by length: items shorter than a seed are looked up whole.
        self.seeds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in {min(seed_words, len(words)) for words in self.items}:
            own = [i for i, words in enumerate(self.items) if min(seed_words, len(words)) == length]
            hashes = [running_hashes(np.array(self.items[i], np.int64), length) for i in own]
            seeds, owners = np.concatenate(hashes), np.repeat(own, [len(h) for h in hashes])
            order = np.argsort(seeds, kind="stable")
            self.seeds[length] = seeds[order], owners[order]

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """``(place, item)`` of every seed among the words of a batch; words of no item are negative."""
        unknown = np.concatenate(([0], np.cumsum(words < 0)))
        for length, (seeds, owners) in self.seeds.items():
            starts = np.flatnonzero(unknown[length:] == unknown[:-length])
            hashes = running_hashes(words, length)[starts]
            first, last = np.searchsorted(seeds, hashes, "left"), np.searchsorted(seeds, hashes, "right")
            for at in np.flatnonzero(first < last):
                for owner in set(owners[first[at] : last[at]].tolist()):
                    yield int(starts[at]), owner

    def leaks(self, texts: list[str], least_coverage: float) -> list[tuple[int, int, float, list[dict]]]:
        """``(text, item, coverage, tiles)`` for items that a text covers to ``least_coverage`` or more."""
        get, flat, begins = self.number.get, [], []
        for text in texts:
            begins.append(len(flat))
            flat += [get(w, -1) for w in WORD.findall(text.lower())]
            flat.append(-1)
        words, places = np.array(flat, np.int64), defaultdict(list)
        for place, owner in self.candidates(words):
            places[bisect_right(begins, place) - 1, owner].append(place)
        out = []
        for (text, owner), found in sorted(places.items()):
            item = self.items[owner]
            text_end = begins[text + 1] if text + 1 < len(begins) else len(words)
            near, shift = neighbourhoods(words, sorted(found), len(item), text_end)
            tiles = tile(near, item, min(self.seed_words, len(item)))
            coverage = sum(n for _, _, n in tiles) / len(item)
            if coverage >= least_coverage:
                tiles = [{"doc_start": shift[d] - begins[text], "item_start": i, "words": n} for d, i, n in tiles]
                out.append((text, owner, coverage, tiles))
        return out


def neighbourhoods(words: np.ndarray, places: list[int], length: int, text_end: int) -> tuple[list[int], list[int]]:
    """The words within an item's length after each seed, and their places; gaps hold a word of no item.

    Tiles start at seeds, so nothing outside can be part of one.
    """
    near, shift, end = [], [], 0
    for place in places:
        start, stop = max(place, end), min(text_end, place + length)
        if start >= stop:
            continue
        if start > end and near:
            near.append(-1)
            shift.append(-1)
        near += words[start:stop].tolist()
        shift += range(start, stop)
        end = stop
    return near, shift


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = 32_000_000) -> Iterator[list[tuple[int | str, str]]]:
    """``(item_id, text)`` of the items that have words, in blocks of about ``block_bytes`` of text each."""
    items = benchmark.select("item_id", "text").where(F.col("text").rlike(r"[\p{L}\p{N}_]") & F.col("item_id").isNotNull()).dropDuplicates()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [(r.item_id, r.text) for r in own.orderBy("item_id", "text").toLocalIterator()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, least_coverage: float = 0.8) -> DataFrame:
    """Pairs ``doc_id, item_id, coverage, tiles`` of documents and the benchmark items that they leak.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``. Case and
    punctuation don't count. An item shorter than a seed must occur whole. Texts that are null or have no words
    leak nothing. Rows that repeat are compared like others, so their pairs repeat; an empty table gives no pairs.
    """
    id_type = "long" if isinstance(benchmark.schema["item_id"].dataType, IntegralType) else "string"
    items = benchmark.select(F.col("item_id").cast(id_type).alias("item_id"), "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {id_type}, {PAIRS}"
    texts = docs.select("doc_id", "text")
    found = [texts.mapInArrow(_leak_finder(own, seed_words, least_coverage), schema) for own in benchmark_blocks(items)]
    return reduce(DataFrame.unionByName, found)


def drop_leaking(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, least_coverage: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose text leaks no benchmark item, by the rules of :func:`find_leaks`, with all their columns."""
    for own in benchmark_blocks(benchmark):
        docs = docs.where(~_leaks_any([text for _, text in own], seed_words, least_coverage)("text"))
    return docs


def _leaks_any(items: list[str], seed_words: int, least_coverage: float):
    @F.pandas_udf("boolean")
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        benchmark = Benchmark(items, seed_words)
        for texts in batches:
            found = np.zeros(len(texts), bool)
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                some = [t or "" for t in texts[start : start + TEXTS_AT_ONCE]]
                found[[start + leak[0] for leak in benchmark.leaks(some, least_coverage)]] = True
            yield pd.Series(found)

    return leaks


def _leak_finder(items: list[tuple[int | str, str]], seed_words: int, least_coverage: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark([text for _, text in items], seed_words)
        item_ids = pa.array([item_id for item_id, _ in items])
        tile_type = pa.list_(pa.struct([("doc_start", pa.int32()), ("item_start", pa.int32()), ("words", pa.int32())]))
        for batch in batches if items else ():
            rows, owners, coverages, tiles = [], [], [], []
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = [t or "" for t in batch.column("text").slice(start, TEXTS_AT_ONCE).to_pylist()]
                for i, owner, coverage, found in benchmark.leaks(texts, least_coverage):
                    rows.append(start + i)
                    owners.append(owner)
                    coverages.append(coverage)
                    tiles.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), item_ids.take(pa.array(owners, pa.int64())),
                 pa.array(coverages, pa.float64()), pa.array(tiles, tile_type)],
                names=["doc_id", "item_id", "coverage", "tiles"])

    return find


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every leak of a benchmark item into a document."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that leak no item of the folder's benchmark."""
    return drop_leaking(docs, read_table(spark, folder, "benchmark"))

"""Token files: documents as token ids, packed into 64-bit words.

The coding is Simple-8b. The lowest four bits of a word are its selector, which says how many ids of
which width share the other 60 bits: 60 ids of 1 bit, 15 of 4, 4 of 15 and so on. Frequent tokens have
small ids, so most words hold several. An id that is too wide to share a word takes the escape
selector and has the 60 bits to itself.

Ids are packed in blocks of 1,024 that start with a word of their own. A file keeps the first word of
each block, so that any block can be read alone, and all words of a file are unpacked at
once by array operations. A file is a NumPy ``.npz`` archive of these arrays:

* ``words``, ``blocks``: the packed ids, and the number of the first word of each block;
* ``lengths``, ``names``, ``named``: of each document its number of ids, its id, and whether it has one.

Documents follow each other by id, within a file and from one file to the next.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayflow.llm.common import read_table, stored
from stayflow.session import fresh_path

BLOCK = 1024
PACKED_AT_ONCE = 64 * BLOCK  # few enough for the processor's cache
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 0, 0, 60])
ESCAPE = 15
HOLDS = np.where(WIDTHS > 0, 60 // np.maximum(WIDTHS, 1), 1)
FILE_IDS = 1 << 22
KNOWN_WORDS = 1 << 19
ENCODED_AT_ONCE = 20_000
MARKS = ".,;:!?"
DOCUMENTS = 1000
FILES = "part int, nth int, path string, documents long, ids long"
FILE_LIST = pa.schema([("part", pa.int32()), ("nth", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())])
FILES_A_TASK = 8


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that hold ``ids`` (below 2 ** 60), and the number of the first word of each block."""
    n = len(ids)
    parts = [slice(i, min(i + PACKED_AT_ONCE, n)) for i in range(0, n, PACKED_AT_ONCE)]
    selector, takes, starts = np.empty(n, np.int8), np.empty(n, np.int8), np.zeros(n, bool)
    for part in parts:
        selector[part], takes[part] = _choices(ids[part].astype(np.uint64))

    # all blocks advance together by one word at a time
    at = np.arange(0, n, BLOCK)
    while len(at):
        starts[at] = True
        at = at + takes[at]
        at = at[(at < n) & (at % BLOCK > 0)]

    packed = [np.empty(0, np.uint64)]
    for part in parts:
        first = np.flatnonzero(starts[part])
        chosen, held = selector[part][first], takes[part][first]
        place = np.arange(part.stop - part.start) - np.repeat(first, held)
        shift = 4 + place * np.repeat(WIDTHS[chosen], held)
        packed.append(np.bitwise_or.reduceat(ids[part].astype(np.uint64) << shift.astype(np.uint64), first) | chosen.astype(np.uint64))
    return np.concatenate(packed), np.searchsorted(np.flatnonzero(starts), np.arange(0, n, BLOCK))


def _choices(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a word that starts at each of ``ids``: its selector, and how many ids it takes."""
    n = len(ids)
    at = np.arange(n)
    left = np.minimum(n - at, BLOCK - at % BLOCK)
    selector, takes = np.full(n, ESCAPE, np.int8), np.ones(n, np.int8)
    # the widest first that is needed; a denser selector only fits where all wider ones do
    for s in range(min(int(np.searchsorted(WIDTHS[: ESCAPE - 2], int(ids.max()).bit_length())), ESCAPE - 3), -1, -1):
        wide = np.zeros(n + 1, np.int32)
        np.cumsum(ids >= np.uint64(1 << int(WIDTHS[s])), out=wide[1:])
        held = np.minimum(HOLDS[s], left[at])
        fits = wide[at + held] == wide[at]
        at = at[fits]
        if not len(at):
            break
        selector[at], takes[at] = s, held[fits]
    return selector, takes


def unpack(words: np.ndarray, blocks: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of ``words``, which start a block at each of ``blocks``."""
    selector = (words & np.uint64(15)).astype(np.int64)
    start = np.concatenate([[0], np.cumsum(HOLDS[selector])])
    word = np.repeat(np.arange(len(words)), HOLDS[selector])
    here = np.arange(len(word))
    width = WIDTHS[selector][word].astype(np.uint64)
    ids = words[word] >> (np.uint64(4) + (here - start[word]).astype(np.uint64) * width) & ((np.uint64(1) << width) - np.uint64(1))
    # the last word of a block may have room to spare
    opened = start[blocks]
    block = np.searchsorted(opened, here, side="right") - 1
    return ids[here - opened[block] < np.minimum(BLOCK, n - block * BLOCK)] if n else ids


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, so that each word can be encoded once and remembered.

    It must also part words from punctuation, as a word with a comma or full stop is put together from both.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # the word's number; its ids are ids[ends[number] : ends[number + 1]]
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _remember(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def _ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words one after the other, and where each word ends, after a first 0."""
        start = self.ends[numbers]
        size = self.ends[numbers + 1] - start
        end = np.concatenate([[0], np.cumsum(size)])
        return self.ids[np.repeat(start - end[:-1], size) + np.arange(end[-1])], end

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words one after the other, and their number for each word."""
        found, of_word = None, np.empty(0, np.int64)
        if all(map(str.isalpha, words)):
            # as one text, which takes half the time, if each word stays whole
            found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
            of_word = np.array(found.word_ids, np.int64)
        if found is None or len(np.unique(of_word)) != len(words):
            found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
            of_word = np.array(found.word_ids, np.int64)
        return np.array(found.ids, np.uint32), np.bincount(of_word, minlength=len(words))

    def _learn(self, new: list[str]) -> None:
        stems = [w.rstrip(MARKS) for w in new]
        marked = {w: (s, w[len(s):]) for w, s in zip(new, stems, strict=True) if len(s) < len(w) and s[-1:].isalpha()}
        parts = {p for pair in marked.values() for p in pair if p not in self.known}
        plain = parts.union(w for w in new if w not in marked)
        letters = [w for w in plain if w.isalpha()]
        for some in (letters, [w for w in plain if not w.isalpha()]):
            for i in range(0, len(some), ENCODED_AT_ONCE):
                self._remember(some[i : i + ENCODED_AT_ONCE], *self._encode(some[i : i + ENCODED_AT_ONCE]))
        ids, end = self._ids_of(np.array([self.known[p] for pair in marked.values() for p in pair], np.int64))
        self._remember(list(marked), ids, np.diff(end[::2]))

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and their number for each text; null counts as empty."""
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        numbers = np.array([self.known.get(w, -1) for w in distinct], np.int64)
        unknown = np.flatnonzero(numbers < 0)
        new = [distinct[i] for i in unknown.tolist()]
        self._learn(new)
        numbers[unknown] = [self.known[w] for w in new]
        ids, end = self._ids_of(numbers[words.indices.to_numpy()])
        return ids, np.diff(end[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, which keeps its words from task to task."""
    return WordEncoder(path)


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and "://" not in folder else folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, file_ids: int = FILE_IDS) -> DataFrame:
    """Writes the ids of all texts, each followed by ``end_id``, to files in ``folder``; returns the list of files.

    ``tokenizer`` is the path of a tokenizer file (see :class:`WordEncoder`). A null text counts as empty. Documents are
    ordered by ``doc_id``, those without one first, and by text where ids are equal; other columns are ignored. A file is closed
    once it has ``file_ids`` ids, at the end of a thousand documents. A task that is repeated writes files of other names, and only those of the
    attempt that succeeded are listed. An empty table gives no files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        storage, base = _file_system(folder)
        storage.create_dir(base)

        def save(nth: int, pieces: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
            arrays = {name: np.concatenate([p[name] for p in pieces]) for name in pieces[0]}
            ids = arrays.pop("ids")
            words, blocks = pack(ids)
            content = io.BytesIO()
            np.savez(content, words=words, blocks=blocks, **arrays)
            path = f"{base}/{part:06d}-{nth:06d}-{uuid.uuid4().hex[:8]}.npz"
            with storage.open_output_stream(path) as out:
                out.write(content.getbuffer())
            row = {"part": part, "nth": nth, "path": path, "documents": len(arrays["names"]), "ids": len(ids)}
            return pa.RecordBatch.from_pylist([row], FILE_LIST)

        pieces, size, nth = [], 0, 0
        for batch in batches:
            for some in (batch.slice(i, DOCUMENTS) for i in range(0, len(batch), DOCUMENTS)):
                ids, lengths = encode(some["text"])
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                pieces.append({"ids": ids, "lengths": lengths + 1, "names": some["doc_id"].fill_null(0).to_numpy(),
                               "named": some["doc_id"].is_valid().to_numpy(zero_copy_only=False)})
                size += len(ids)
                if size >= file_ids:
                    yield save(nth, pieces)
                    pieces, size, nth = [], 0, nth + 1
        if pieces:
            yield save(nth, pieces)

    # only ids decide the ranges, since a sample of what decides them goes to the driver
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, FILES), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of every document in the listed files.

    ``start`` counts the ids of all documents before it. ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    parts = files.groupBy("part").agg(F.sum("ids").alias("ids"))
    before = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.sum("ids").over(Window.partitionBy("part").orderBy("nth")) - F.col("ids")
    placed = files.select("part", "path", "documents", within.alias("within")).join(parts.select("part", before.alias("before")), "part")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, _ = _file_system(folder)
        for batch in batches:
            for path, first in zip(batch["path"], batch["first"], strict=True):
                with storage.open_input_file(path) as source:
                    arrays = np.load(io.BytesIO(source.read()))
                ends = np.cumsum(arrays["lengths"])
                starts = ends - arrays["lengths"]
                data = unpack(arrays["words"], arrays["blocks"], int(ends[-1])).astype("<u4").tobytes()
                names = pd.array(arrays["names"], dtype="Int64")
                names[~arrays["named"]] = pd.NA
                for i in range(0, len(names), 10_000):
                    span = slice(i, i + 10_000)
                    yield pd.DataFrame({"doc_id": names[span], "start": first + starts[span],
                                        "ids": [data[4 * a : 4 * b] for a, b in zip(starts[span], ends[span], strict=True)]})

    tasks = -(-files.count() // FILES_A_TASK) or 1
    return placed.select("path", (F.col("before") + F.col("within")).alias("first")).repartition(tasks, "path").mapInPandas(read, "doc_id long, start long, ids binary")


def tokenized_documents(spark: SparkSession, folder: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 1) -> DataFrame:
    """Writes the token ids of all documents to files and describes each document by what the files hold.

    ``tokenizer`` is a file in the folder that the environment variable TOKENIZER_DIR names, or a whole path.
    """
    target = fresh_path(spark, "token-files")
    files = write_token_files(read_table(spark, folder, "documents"), target,
                              os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer), end_id)
    return read_token_files(files, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

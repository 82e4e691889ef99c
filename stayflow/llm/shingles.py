"""Runs of words as numbers, for whole batches of texts at once."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash

WORD = re.compile(r"\w+")
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit numbers (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def running_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``length`` word numbers, modulo 2**64."""
    runs = max(0, len(words) - length + 1)
    out = np.zeros(runs, np.uint64)
    for i in range(length):
        out = out * BASE + words[i : i + runs].astype(np.uint64) + np.uint64(1)
    return out


def shingle_bags(texts: list[str | None], length: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different shingles of each text: ``(text number, shingle, times it occurs)``, sorted by text.

    Case and punctuation don't count. A text with fewer words than a shingle has one shingle of them all; null
    and wordless texts have none.
    """
    flat, lengths, short = [], [], []
    for i, text in enumerate(texts):
        words = WORD.findall(text.lower()) if text else []
        if 0 < len(words) < length:
            short.append((i, xxhash.xxh3_64_intdigest(" ".join(words))))
            words = []
        flat += words
        lengths.append(len(words))
    coded = pa.array(flat, pa.string()).dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    runs = mixed(running_hashes(hashes[coded.indices.to_numpy()], length))
    owner = np.repeat(np.arange(len(texts)), lengths)
    whole = owner[: len(runs)] == owner[len(owner) - len(runs) :]
    owner, runs = owner[: len(runs)][whole], runs[whole]
    if short:
        owner = np.concatenate((owner, np.array([i for i, _ in short])))
        runs = np.concatenate((runs, np.array([h for _, h in short], np.uint64)))
    order = np.lexsort((runs, owner))
    owner, runs = owner[order], runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (runs[1:] != runs[:-1])
    at = np.flatnonzero(new)
    return owner[at], runs[at], np.diff(np.append(at, len(runs)))

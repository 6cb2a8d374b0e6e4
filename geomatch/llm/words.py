"""Hashes of words and of runs of words, for many texts at once.

A hash is a polynomial over all bytes (or words) before it; the hash of a part is
the difference of two prefixes, shifted to a common place. So each window of words
costs the same however long it is, and numpy does the work without a loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd bases for bytes and words, and their inverses modulo 2**64.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
MIX = np.uint64(0xFF51AFD7ED558CCD)
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
CAPITALS = np.arange(256, dtype=np.uint8)
CAPITALS[ord("A") : ord("Z") + 1] += 32

RUN_BYTES = 1 << 20


class Words(NamedTuple):
    """Words of a run of texts: hashes of all, and where each text's words begin and the last ends."""

    hashes: np.ndarray
    first: np.ndarray


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))


def part_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each pair."""
    size = 1 << max(16, int(len(values)).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(base, size)[: len(values)])])
    hashes = (sums[ends] - sums[starts]) * powers(pow(base, -1, 1 << 64), size)[starts]
    hashes ^= hashes >> np.uint64(32)
    return hashes * MIX ^ (hashes * MIX >> np.uint64(29))


def word_runs(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """Words between ASCII white space, for runs of whole texts of about RUN_BYTES; with each run's first text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + RUN_BYTES, "right")) - 1)
        borders = offsets[at : end + 1] - offsets[at]
        part = data[offsets[at] : offsets[end]]
        part = CAPITALS[part] if lower else part
        inside = np.concatenate([[False], ~WHITE[part], [False]])
        cut = np.zeros(len(part) + 1, bool)  # between two texts
        cut[borders] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        hashes = part_hashes(BYTE_VALUES[part], starts, ends, BASES[0])
        yield at, Words(hashes, np.searchsorted(starts, borders))
        at = end


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the first word of each."""
    last = np.repeat(words.first[1:], np.diff(words.first))
    starts = np.flatnonzero(np.arange(len(words.hashes)) + size <= last)
    return part_hashes(words.hashes, starts, starts + size, BASES[1]), starts


def in_order(slice_: pa.Table) -> pa.Table:
    """Rows by their texts, so that both passes over a slice see the same order."""
    return slice_.take(pc.sort_indices(slice_["text"])).combine_chunks()


def texts_of(table: pa.Table) -> pa.Array:
    texts = table["text"].combine_chunks()
    return texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)


def by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that groups hashes by bucket, and where each bucket begins and the last ends."""
    own = hashes % np.uint64(buckets)
    order = np.argsort(own.astype(np.uint16 if buckets < 1 << 16 else np.uint32), kind="stable")
    return order, np.searchsorted(own[order], np.arange(buckets + 1))

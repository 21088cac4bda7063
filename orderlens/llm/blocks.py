"""Vectorised word arithmetic over Arrow text columns.

A text column is cut into blocks of about a megabyte. Words are found and hashed with a few
array operations over a block's bytes, so no Python code runs per word. All hashes are
64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
# Sorting keys hold a text's number within its block above this many bits of hash.
HASH_BITS = 52
BLOCK_TEXTS = 1 << (64 - HASH_BITS)
HASH_MASK = np.uint64((1 << HASH_BITS) - 1)

_ODD = np.random.default_rng(20240229).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15

WHITESPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTERS = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


class TextBlock(NamedTuple):
    """Texts ``first`` to ``stop`` of a column: their bytes, and where each begins and ends."""

    first: int
    stop: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Hashes of a block's words in order, their first bytes, and the number of words per text."""

    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES, block_texts: int = BLOCK_TEXTS) -> Iterator[TextBlock]:
    """Cut a text column into blocks of whole texts; a null text counts as an empty one."""
    column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        stop = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        stop = min(max(stop, first + 1), first + block_texts, len(column))
        yield TextBlock(first, stop, data[offsets[first] : offsets[stop]], offsets[first : stop + 1] - offsets[first])
        first = stop


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def up_to(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return up_to(_BASE), up_to(pow(_BASE, -1, 1 << 64))


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread each value's bits over all 64; different salts give independent hashes."""
    out = (values ^ _ODD[salt]) * _ODD[salt + 1]
    out ^= out >> np.uint64(32)
    out *= _ODD[salt + 2]
    out ^= out >> np.uint64(29)
    return out


@lru_cache(maxsize=8)
def _byte_table(fold_case: bool, separators: bytes) -> np.ndarray:
    table = _BYTE_VALUES.copy()
    if fold_case:
        table[65:91] = table[97:123]
    table[np.frombuffer(separators, bool)] = 0
    return table


def words(block: TextBlock, separators: np.ndarray = WHITESPACE, fold_case: bool = False) -> Words:
    """Find the runs of bytes that are no separators, within each text.

    ``fold_case`` hashes A-Z as a-z. A word's hash is a polynomial in its bytes; it is
    summed from powers counted over the whole block and then divided by that of its first byte.
    """
    data, bounds = block.data, block.bounds
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = bounds[:-1][bounds[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, bounds))
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, counts)
    size = 1 << max(20, (len(data) - 1).bit_length())
    powers, inverse = _powers(size)
    values = _byte_table(fold_case, separators.tobytes())[data]
    values *= powers[: len(data)]
    return Words(mixed(np.add.reduceat(values, starts) * inverse[starts]), starts, counts)


def within(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For consecutive groups of the given sizes: each element's group and place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - (np.cumsum(counts) - counts)[group]


def windows(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``length`` words within a text; return (sorting key, first word's index).

    A key holds the text's number in the block above ``HASH_BITS`` bits of hash.
    """
    text, place = within(found.counts)
    at = np.flatnonzero(place + length <= found.counts[text])
    total = np.zeros(len(at), np.uint64)
    for k in range(length):
        total += found.hashes[at + k] * _ODD[k + 8]
    return _keyed(text[at], total), at


def shingle_sets(block: TextBlock, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word shingles, case-folded: (sorted hashes of all texts, bounds).

    A text with fewer than ``length`` words has its whole sequence as its only shingle; a
    text without words has none.
    """
    found = words(block, fold_case=True)
    keys, _ = windows(found, length)
    short = np.flatnonzero((found.counts > 0) & (found.counts < length))
    if len(short):
        first = (np.cumsum(found.counts) - found.counts)[short]
        total = found.counts[short].astype(np.uint64)
        for k in range(length - 1):
            has = found.counts[short] > k
            total[has] += found.hashes[first[has] + k] * _ODD[k + 8]
        keys = np.concatenate([keys, _keyed(short, total)])
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    bounds = np.searchsorted(keys, np.arange(len(found.counts), dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & HASH_MASK, np.append(bounds, len(keys))


def _keyed(text: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (text.astype(np.uint64) << np.uint64(HASH_BITS)) | (mixed(values, 3) & HASH_MASK)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Re-cut batches sorted by ``key`` so that no group of equal keys spans two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield _joined(held)
            held = []
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        if len(changes):
            cut = int(changes[-1]) + 1
            yield _joined([*held, batch.slice(0, cut)])
            held = []
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def segment_hashes(data: np.ndarray, starts: np.ndarray, skip: int | None = None) -> np.ndarray:
    """Hash the stretches of ``data`` that begin at ``starts`` and end where the next begins.

    Bytes equal to ``skip`` add nothing to a hash.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(1 << max(20, (len(data) - 1).bit_length()))
    table = _BYTE_VALUES.copy()
    if skip is not None:
        table[skip] = 0
    return mixed(np.add.reduceat(table[data] * powers[: len(data)], starts) * inverse[starts])

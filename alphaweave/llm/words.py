"""Word hashes of whole Arrow text columns, computed with numpy and without Python loops.

A word is a run of letters and digits (any byte outside ASCII counts as a letter). Equal
words have equal 64-bit hashes in every process, so hashes serve as model features, shingle
parts and grouping keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from alphaweave.llm.pieces import slices

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class Words(NamedTuple):
    """Bytes of some texts end to end, and the words in them."""

    data: np.ndarray       #: bytes of all texts
    text_ends: np.ndarray  #: where each text begins in ``data``, and the end
    begin: np.ndarray      #: where each word begins in ``data``
    end: np.ndarray        #: where it ends
    hash: np.ndarray       #: its 64-bit hash
    counts: np.ndarray     #: words by text
    total: np.ndarray      #: hash of ``data`` up to each place; see ``span_hashes``


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits (the finaliser of a multiplicative hash)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


@cache
def _is_word() -> np.ndarray:
    table = np.zeros(256, bool)
    table[128:] = True
    for a, b in ("09", "az", "AZ"):
        table[ord(a):ord(b) + 1] = True
    return table


#: Entries of the tables of powers; a power is the product of one from each table.
_SPAN = 1 << 16
#: Table rows to look up at a time.
_LOOKED_UP = 1 << 15


@cache
def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to _SPAN - 1 of ``base``, and of ``base`` to the power of _SPAN."""
    tables = []
    for step in (base, pow(base, _SPAN, 1 << 64)):
        table = np.full(_SPAN, step, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table))
    return tables[0], tables[1]


def _power(base: np.uint64, exponents: np.ndarray) -> np.ndarray:
    low, high = _powers(int(base))
    return low[exponents & (_SPAN - 1)] * high[exponents >> 16]


def running_hash(values: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values`` up to each place; differences give the hash of any span."""
    total = np.zeros(len(values) + 1, np.uint64)
    low, high = _powers(int(_BASE))
    for k, at in enumerate(range(0, len(values), _SPAN)):
        part = values[at:at + _SPAN]
        np.multiply((part + np.uint64(1)) * high[k], low[:len(part)],
                    out=total[at + 1:at + 1 + len(part)])
    return np.cumsum(total, out=total)


def span_hashes(total: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans from ``begin`` to ``end``; equal content gives equal hashes."""
    return mix((total[end] - total[begin]) * _power(_INVERSE, begin))


def words_of(texts: pa.Array, lower: bool = True) -> Iterator[Words]:
    """Words of the texts in runs of a few megabytes; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    for part in slices(texts):
        part = pa.concat_arrays([pc.utf8_lower(part) if lower else part])
        offsets = np.frombuffer(part.buffers()[1], np.int32)[part.offset:][:len(part) + 1]
        ends = offsets.astype(np.int64) - offsets[0]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _is_word()[data]
        edge = inside[1:] != inside[:-1]
        # Texts lie end to end: a word may not run on into the next one.
        joint = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))]
        joint = np.unique(joint[inside[joint] & inside[joint + 1]])
        at = np.flatnonzero(edge)
        if len(joint):
            at = np.sort(np.concatenate([at, joint, joint]))
        begin, end = at[::2], at[1::2]
        total = running_hash(data)
        hashes = span_hashes(total, begin, end)
        counts = np.diff(np.searchsorted(begin, ends))
        yield Words(data, ends, begin, end, hashes, counts, total)


def paired(table: np.ndarray) -> list[np.ndarray]:
    """Columns of ``table`` two by two as complex numbers, so that one look-up serves both."""
    even = np.zeros((len(table), table.shape[1] + table.shape[1] % 2))
    even[:, :table.shape[1]] = table
    return [np.ascontiguousarray(even[:, k:k + 2]).view(np.complex128).ravel()
            for k in range(0, even.shape[1], 2)]


def looked_up(pairs: list[np.ndarray], places: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums by text of the rows at ``places`` of the table that ``paired`` took apart.

    ``ends`` tells where each text begins in ``places``, and the end. Some texts at a time are
    summed, so that what is looked up stays in the processor's cache.
    """
    out = np.zeros((len(ends) - 1, 2 * len(pairs)))
    full = np.flatnonzero(np.diff(ends))
    for some in np.split(full, np.flatnonzero(np.diff(ends[full] // _LOOKED_UP)) + 1):
        if len(some):
            first = ends[some[0]]
            at = places[first:ends[some[-1] + 1]].astype(np.int64)
            for k, pair in enumerate(pairs):
                out[some, 2 * k:2 * k + 2] = np.add.reduceat(
                    pair.take(at, mode="clip"), ends[some] - first).view(float).reshape(-1, 2)
    return out


def sum_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` of the given lengths (0 for an empty run)."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype),
                            np.cumsum(values, axis=0)])
    at = np.concatenate([[0], np.cumsum(counts)])
    return total[at[1:]] - total[at[:-1]]

"""Split Arrow text columns into byte-level BPE pre-tokens, whole batches at a time.

The pre-tokens of a text lie end to end and cover it, so an Arrow string array over the
same bytes, with the piece starts as offsets, holds them without copying any text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: The split pattern of the byte-level vocabularies; ``piece_starts`` applies its rules.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

OTHER, LETTER, NUMBER, SPACE = range(4)
SLICE_BYTES = 2 << 20


@cache
def _classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    table = np.zeros(0x110000, np.uint8)
    # One plane at a time, so that a worker never holds all code points as a list.
    for first in range(0, len(table), 0x10000):
        text = "".join("\0" if 0xD800 <= c < 0xE000 else chr(c)
                       for c in range(first, first + 0x10000))
        for kind, name in ((LETTER, "L"), (NUMBER, "N"), (SPACE, "White_Space")):
            for run in regex.finditer(rf"\p{{{name}}}+", text):
                table[first + run.start():first + run.end()] = kind
    return table


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Positions in ``codes`` (code points of texts laid end to end) where a pre-token begins."""
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    kind = _classes()[codes]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first = first[:n]
    start = first.copy()
    start[0] = True
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before a word stands alone, or joins the word if it is a blank.
    space = kind == SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:])
    start[last] = True
    start[last[codes[last] == ord(" ")] + 1] = False
    # An apostrophe that begins a piece takes a contraction's letters with it.
    padded = np.concatenate([codes, np.zeros(2, codes.dtype)])
    inside = np.concatenate([~first, np.zeros(2, bool)])
    quote = np.flatnonzero((codes == ord("'")) & start)
    quote = quote[inside[quote + 1]]
    one, two = padded[quote + 1], np.where(inside[quote + 2], padded[quote + 2], 0)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(quote), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    start[quote[short | long] + 1] = False
    after = np.concatenate([quote[short] + 2, quote[long] + 3])
    start[after[after < n]] = True
    return np.flatnonzero(start)


def tidy(work: Callable) -> Callable:
    """Give the memory of a function over record batches back to the system at its end.

    Python workers outlive their tasks and would otherwise keep what the largest batch took.
    """
    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return run


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text array into runs of rows of about ``limit`` bytes; a longer text stays whole."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // limit)) + 1 if len(ends) else []
    edges = [0, *cuts, len(texts)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield texts.slice(a, b - a)


def split_texts(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """All pre-tokens of the texts in order, and how many each text has (null: none)."""
    chunks, counts = [], []
    for part in slices(pc.fill_null(texts.cast(pa.string()), "")):
        part = pa.concat_arrays([part])
        offsets = np.frombuffer(part.buffers()[1], np.int32)[part.offset:][:len(part) + 1]
        data = part.buffers()[2] or pa.py_buffer(b"")
        raw = data.slice(int(offsets[0]), int(offsets[-1] - offsets[0]))
        codes = np.frombuffer(raw.to_pybytes().decode().encode("utf-32-le"), np.uint32)
        width = np.ones(len(codes), np.int32)
        for edge in (0x80, 0x800, 0x10000):
            width += codes >= edge
        at = np.zeros(len(codes) + 1, np.int32)
        np.cumsum(width, out=at[1:])
        texts_at = np.searchsorted(at, offsets - offsets[0])
        starts = piece_starts(codes, texts_at[:-1])
        cuts = np.append(at[starts], at[-1]).astype(np.int32)
        chunks.append(pa.StringArray.from_buffers(len(starts), pa.py_buffer(cuts), raw))
        counts.append(np.diff(np.searchsorted(starts, texts_at)))
    return (pa.chunked_array(chunks, pa.string()),
            np.concatenate(counts) if counts else np.zeros(0, np.int64))


def distinct_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct pre-tokens, each pre-token's place among them, and the counts by text."""
    found, counts = split_texts(texts)
    coded = found.combine_chunks().dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), counts

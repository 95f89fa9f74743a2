"""Document fingerprints: Merkle trees over sections, paragraphs and their segments.

A text is cut at line ends into paragraphs and, at words that the text itself picks, into
segments of about four words; some paragraphs, picked the same way, begin a section. Every
node's hash covers its children, so equal roots mean equal texts, and only branches whose
hashes differ need a look to locate an edit. As cuts follow the content, an edit changes the
nodes around it and no others.

The fingerprint is text: the root in hexadecimal, a colon, and four characters per segment
in order, with ``.`` before each further paragraph and ``/`` before each further section.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaweave.llm.pieces import slices, tidy
from alphaweave.llm.words import mix, running_hash, span_hashes, words_of

_ALPHABET = np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", np.uint8)
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _rise(hashes: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """Hashes of parents whose children begin at ``starts``."""
    return span_hashes(running_hash(hashes), starts, np.append(starts[1:], end))


def fingerprints(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Fingerprint of each text, and the (text, segment) keys and number of keys by text.

    A null text counts as empty; its tree has no segments.
    """
    strings, keys, sizes, at = [], [], [], 0
    for words in words_of(texts, lower=False):
        n = len(words.counts)
        line = np.flatnonzero(words.data == ord("\n")) + 1
        begins = words.text_ends[:-1][np.diff(words.text_ends) > 0]
        paragraph = np.unique(np.concatenate([begins, line[line < len(words.data)]]))
        picked = words.begin[(words.hash & np.uint64(3)) == 0]
        segment = np.unique(np.concatenate([paragraph, picked]))
        hashes = span_hashes(words.total, segment, np.append(segment[1:], len(words.data)))

        first = np.searchsorted(segment, paragraph)
        above = _rise(hashes, first, len(segment))
        new_text = np.isin(paragraph, begins)
        opens = np.flatnonzero(new_text | ((above & np.uint64(3)) == 0))
        sections = _rise(above, opens, len(paragraph))
        tops = np.searchsorted(opens, np.flatnonzero(new_text))
        roots = np.zeros((n, 2), np.uint64)
        full = np.diff(words.text_ends) > 0
        if len(tops):
            roots[full, 0] = _rise(sections, tops, len(sections))
            # A second hash of the same children makes the root 128 bits wide.
            roots[full, 1] = _rise(mix(sections + np.uint64(1)), tops, len(sections))

        held = np.diff(np.searchsorted(segment, words.text_ends))
        mark = np.zeros(len(segment), np.uint8)
        mark[first] = ord(".")
        mark[first[opens]] = ord("/")
        mark[first[new_text]] = 0
        short = (hashes >> np.uint64(40)).astype(np.int64)
        body = np.stack([mark, *[_ALPHABET[short >> s & 63] for s in (18, 12, 6, 0)]], axis=1)
        head = np.concatenate([_HEX[(roots[:, i, None] >> np.arange(60, -1, -4, np.uint64)
                                     & np.uint64(15)).astype(np.int64)] for i in (0, 1)], axis=1)
        head = np.hstack([head, np.full((n, 1), ord(":"), np.uint8)])
        length = 33 + 4 * held + np.bincount(
            np.repeat(np.arange(n), held), mark > 0, n).astype(np.int64)
        ends = np.append(0, np.cumsum(length))
        data = np.zeros(ends[-1], np.uint8)
        is_head = np.zeros(ends[-1], bool)
        is_head[(ends[:-1, None] + np.arange(33)).ravel()] = True
        data[is_head] = head.ravel()
        flat = body.ravel()
        data[~is_head] = flat[flat > 0]
        strings.append(pa.StringArray.from_buffers(
            n, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)))
        keys.append(np.repeat(np.arange(at, at + n), held) << 24 | short)
        sizes.append(held)
        at += n
    none = np.zeros(0, np.int64)
    return (pa.concat_arrays([pa.array([], pa.string()), *strings]),
            np.concatenate([none, *keys]), np.concatenate([none, *sizes]))


def likeness(left: str, right: str) -> float:
    """Likeness of two texts by their fingerprints, 0 to 1: twice the number of distinct
    segments that both have over the sum of their numbers. Equal roots are 1."""
    if left[:32] == right[:32]:
        return 1.0
    a, b = (set(segments(x)) for x in (left, right))
    return 2 * len(a & b) / max(len(a) + len(b), 1)


def segments(fingerprint: str) -> list[str]:
    """Segment hashes of a fingerprint in text order."""
    body = fingerprint[33:].replace(".", "").replace("/", "")
    return [body[i:i + 4] for i in range(0, len(body), 4)]


def changed(left: str, right: str) -> list[tuple[int, int]]:
    """Section and paragraph numbers of ``left`` that ``right`` does not have.

    Goes down only into sections that differ.
    """
    if left[:32] == right[:32]:
        return []
    sections = right[33:].split("/")
    known, paragraphs = set(sections), {p for s in sections for p in s.split(".")}
    return [(i, j) for i, section in enumerate(left[33:].split("/")) if section not in known
            for j, paragraph in enumerate(section.split(".")) if paragraph not in paragraphs]


def _alike(a: tuple, b: tuple) -> np.ndarray:
    """``likeness`` of the texts of two ``fingerprints`` results, one by one."""
    n = len(a[0])
    own, other = np.unique(a[1]), np.unique(b[1])
    both = np.bincount(np.intersect1d(own, other, assume_unique=True) >> 24, minlength=n)
    total = np.bincount(own >> 24, minlength=n) + np.bincount(other >> 24, minlength=n)
    roots = [pc.utf8_slice_codeunits(x[0], 0, 32) for x in (a, b)]
    same = pc.equal(*roots).to_numpy(zero_copy_only=False)
    return np.where(same, 1.0, 2 * both / np.maximum(total, 1))


def compare_versions(rows: DataFrame, versions: tuple[str, ...]) -> DataFrame:
    """Fingerprint ``text`` and other versions of it, and say how alike they are.

    Adds ``fingerprint`` and, for each column named in ``versions``, its fingerprint
    ``<version>_fingerprint`` and its likeness ``near_<version>`` to ``text``, from 0 to 1. The
    texts themselves are left out, all other columns kept. A null text counts as empty.
    """
    texts = ("text", *versions)
    keep = [c for c in rows.columns if c not in texts]
    added = ["fingerprint", *(name for v in versions for name in (f"{v}_fingerprint", f"near_{v}"))]

    @tidy
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(0)):
                lot = batch.slice(at, len(part))
                at += len(part)
                own, *others = (fingerprints(lot.column(i)) for i in range(len(texts)))
                found = [column for other in others
                         for column in (other[0], pa.array(_alike(own, other)))]
                yield pa.RecordBatch.from_arrays(
                    [*lot.columns[len(texts):], own[0], *found], [*keep, *added])

    schema = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep]
    schema += [f"`{c}` {'double' if c.startswith('near_') else 'string'}" for c in added]
    return rows.select(*texts, *(F.col(f"`{c}`") for c in keep)).mapInArrow(compare, ", ".join(schema))

"""Alignment of two tokenizers against plain loops over tokens and bytes. Texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from alphaweave.llm import align
from alphaweave.llm.store import stored

TEXTS = [None, "", " ", "a", "plain words, twice", "plain words, twice", "  two  blanks\n\n",
         "straße Ünïcode 中文字 😀😀", "<|endoftext|> <s> <unk> <0x0A>", "tab\tand\x00null",
         "a▁b is not given back", "ab" * 3000, "1234567890" * 20, "é" * 700]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as config, open(
            f"{folder}/piece_bpe_32k.model", "rb") as model:
        return config.read(), model.read()


@pytest.fixture(scope="module")
def coded(files):
    """The operator's inputs: the first vocabulary as ranks, whose results must be the same."""
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", "rb") as ranks:
        return ranks.read(), files[1]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choices("abn t' é,.1中\n", k=rng.randint(1, 60))) for _ in range(60)]
    return stored(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                        "doc_id long, text string, pairs int"), "align-docs")


def _tokens(text, files):
    """(id, end) of all tokens of both tokenizers, or nothing."""
    first = Tokenizer.from_str(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    whole = f" {text}".encode()
    alphabet = {decoders.ByteLevel().decode([c]): c for c in first.get_vocab() if len(c) == 1}
    assert alphabet[" "] == "Ġ"
    out = []
    ids = first.encode(f" {text}", add_special_tokens=False).ids
    sizes = [len(first.id_to_token(i)) for i in ids]
    out.append((ids, np.cumsum(sizes).tolist(), whole))
    ids = second.encode(text)
    data = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
            else second.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    out.append((ids, np.cumsum([len(d) for d in data]).tolist(), b"".join(data)))
    return out if text and all(data == whole for _, _, data in out) else [([], [], b"")] * 2


def test_digests_equal_plain_loops(documents, files, coded):
    want, pairs = {}, Counter()
    for row in documents.collect():
        (a, a_ends, _), (b, b_ends, _) = _tokens(row.text or "", files)
        groups, first, second = [], [], []
        links = [(x, b[b_ends.index(end)]) for x, end in zip(a, a_ends) if end in b_ends]
        i = j = inside = 0
        for cut in sorted(set(a_ends) & set(b_ends)):
            first, second = [], []
            while i < len(a) and a_ends[i] <= cut:
                first.append(str(a[i]))
                i += 1
            while j < len(b) and b_ends[j] <= cut:
                second.append(str(b[j]))
                j += 1
            groups.append(",".join(first) + "|" + ",".join(second))
            inside += len(first) * len(second)
        listed = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        want[row.doc_id] = [len(a), len(b), len(groups), links, listed, inside]
        pairs.update(links)
    most = {y: max(n for (_, z), n in pairs.items() if z == y) for _, y in pairs}
    got = align.alignment_digests(documents, *coded).collect()
    assert len(got) == len(want)
    for r in got:
        n_a, n_b, n_groups, links, listed, inside = want[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_group_links) == (
            n_a, n_b, n_groups, len(links), listed, inside)
        assert r.count_sum == sum(pairs[x] for x in links)
        assert r.n_best == sum(pairs[x] == most[x[1]] for x in links)
    assert align.alignment_digests(documents.limit(0), *coded).count() == 0


def test_links_share_the_bytes_they_state(documents, files, coded):
    texts = {r.doc_id: r.text for r in documents.collect()}
    for r in align.aligned_tokens(documents, *coded).collect():
        (a, a_ends, _), (b, b_ends, _) = _tokens(texts[r.doc_id] or "", files)
        assert [t.id for t in r.first] == a and [t.id for t in r.second] == b
        overlap = Counter()
        a_of = np.repeat(np.arange(len(a)), np.diff([0, *a_ends]))
        b_of = np.repeat(np.arange(len(b)), np.diff([0, *b_ends]))
        overlap.update(zip(a_of.tolist(), b_of.tolist()))
        assert {(x.a, x.b): x.bytes for x in r.links} == overlap
        cuts = sorted(set(a_ends) & set(b_ends))
        assert [t.grp for t in r.first] == np.searchsorted(cuts, a_ends).tolist()


def test_product_equals_dense_matrices():
    rng = np.random.default_rng(1)
    for _ in range(50):
        n, m, k = rng.integers(1, 8, 3)
        dense = [rng.integers(0, 3, shape) for shape in ((n, m), (k, m))]
        rows = [align.Rows(np.append(0, np.cumsum((x > 0).sum(axis=1))), np.nonzero(x)[1], x[x > 0], m)
                for x in dense]
        found = align.product(rows[0], align.transposed(rows[1]))
        out = np.zeros((n, k), np.int64)
        out[np.repeat(np.arange(n), np.diff(found.starts)), found.columns] = found.values
        assert (out == dense[0] @ dense[1].T).all()

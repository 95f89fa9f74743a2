"""Byte-level BPE and bit packing against the tokenizer libraries, text by text."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from alphaweave.llm import bpe, packing, pieces

# Made-up texts: contractions, blanks in odd places, several scripts, a very long word.
TEXTS = ["", None, " ", "don't we'll 'twas ''s x'd 'LL", "a  b   c\n\n  d \t", "É中文 １２ 😀!",
         "<|endoftext|> is text", "word " * 3000, "x" * 5000, "same text", "same text"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(3, "repeated id", "extra")]
    path = os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"), "bpe-docs")
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def test_piece_starts_follow_the_split_pattern():
    random.seed(5)
    texts = ["".join(random.choices("'strevlmd  \n\té12! 😀A中", k=random.randint(0, 30)))
             for _ in range(5000)]
    coder = tiktoken.Encoding("bytes", pat_str=pieces.PATTERN, special_tokens={},
                              mergeable_ranks={bytes([b]): b for b in range(256)})
    found, counts = pieces.split_texts(pa.array(texts))
    flat, at = found.to_pylist(), 0
    import regex
    for text, n in zip(texts, counts):
        assert flat[at:at + n] == regex.findall(pieces.PATTERN, text)
        at += n
    assert coder.decode(coder.encode_ordinary(texts[0])) == texts[0]


def test_encode_equals_tiktoken_and_decodes_back(documents):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"],
                                        "byte_bpe_multi_50k.tiktoken"))
    coder = tiktoken.Encoding("whole", pat_str=pieces.PATTERN, mergeable_ranks=ranks,
                              special_tokens={})
    got = bpe.decode_documents(bpe.encode_documents(documents, ranks), ranks).collect()
    want = sorted((r.doc_id, (r.text or "").encode(), coder.encode_ordinary(r.text or ""))
                  for r in documents.collect())
    assert sorted((r.doc_id, bytes(r.decoded), np.frombuffer(r.ids, "<u4").tolist())
                  for r in got) == want


def test_encode_empty_table(documents):
    ranks = {bytes([b]): b for b in range(256)}
    assert bpe.encode_documents(documents.limit(0), ranks).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_pack_round_trip_and_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64)
    packed = packing.pack(ids.astype(np.uint32), bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (packing.unpack(packed, bits, 0, 1001) == ids).all()
    assert (packing.unpack(packed, bits, 13, 990) == ids[13:990]).all()


def test_packed_files_hold_every_document_in_order(spark, documents, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        packing.write_packed(documents, f.read(), str(tmp_path / "packed"))
    coder = Tokenizer.from_file(path)
    coder.encode_special_tokens = True
    rows = documents.orderBy(F.col("doc_id"), F.col("text")).collect()
    start = 0
    got = packing.read_packed(spark, str(tmp_path / "packed")).orderBy("start").collect()
    assert len(got) == len(rows)
    for row, doc in zip(got, rows):
        want = [*coder.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(want))
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        start += len(want)

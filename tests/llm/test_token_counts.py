"""Token counts against the tokenizer library, on invented and on given texts."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
import sentencepiece

from pretlake.llm.token_counts import Vocabulary, with_token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_odd_texts(library):
    rng = random.Random(6)
    bits = ["a", "hello", " ", "  ", "\n", "\t", "\r\n", "é", "é", "日本", "🙂", "▁", "<s>", "</s>", "<0x0A>", "<unk>", "\x00", " ", "ﬁ", "x" * 40, "!!", "The"]
    own = Vocabulary(MODEL)
    texts = ["", " ", "\n", " \n ", "a" * 5000, " " * 300] + ["".join(rng.choice(bits) for _ in range(rng.randint(1, 12))) for _ in range(3000)]
    for text in texts:
        assert own.count(text) == len(library.encode(text)), repr(text)


def test_given_texts(library):
    own = Vocabulary(MODEL)
    for text in pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))["text"].to_pylist():
        assert own.count(text or "") == len(library.encode(text or ""))


def test_table(documents):
    rows = [(1, "héllo"), (1, "héllo"), (2, None), (3, ""), (None, "word " * 5000)]
    table = documents([(*r, "x") for r in rows], "doc_id long, text string, n_tokens string")
    found = {(r.doc_id, r.n_bytes, r.n_tokens > 0, r.over_limit) for r in with_token_counts(table, MODEL).collect()}
    assert found == {(1, 6, True, False), (2, 0, False, False), (3, 0, False, False), (None, 25000, True, True)}
    assert with_token_counts(documents([]), MODEL).collect() == []

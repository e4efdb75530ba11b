"""Counts the tokens of texts by byte-pair merging, without producing them.

A text starts as single characters. The adjacent pair whose joined piece ranks
first is merged, again and again, until no pair makes a piece; a heap holds the
pairs and linked neighbours make each merge cheap. Every merge takes one symbol
away, so the count is the number of characters less the merges, plus the extra
bytes of characters that the vocabulary spells byte by byte.

No piece crosses from a word to the space after it, so words are counted
separately, and counts of words seen before are kept.
"""

from __future__ import annotations

import heapq
import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pretlake.llm.common import documents_of

_SPACE = "▁"
#: Word counts that a Python worker keeps; when there are more it starts anew.
_KEPT_WORDS = 500_000


class _WordCounts(dict):
    """Token counts of words after a given beginning, computed when first asked for."""

    def __init__(self, vocabulary: Vocabulary, before: str):
        super().__init__()
        self.vocabulary, self.before = vocabulary, before

    def __missing__(self, word: str) -> int:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        count = self.vocabulary.counted(self.before + word)
        if len(word) < 64:
            self[word] = count
        return count


class Vocabulary:
    """The pieces of a SentencePiece BPE model with byte fallback, by rank."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ranks = {model.id_to_piece(i): -model.get_score(i) for i in ids}
        if any(_SPACE in piece.lstrip(_SPACE) or "\n" in piece for piece in self.ranks):
            raise ValueError(f"{path}: pieces that cross words or lines are not supported")
        #: Neighbouring characters that some piece joins; between any others a word can be cut.
        self.joined = {piece[i : i + 2] for piece in self.ranks for i in range(len(piece) - 1)}
        self.normalize = model.normalize
        self.spaced, self.bare, self.stems = _WordCounts(self, _SPACE), _WordCounts(self, ""), {}

    def counted(self, word: str) -> int:
        """Tokens of a word, the sum of those of its parts that no piece joins."""
        joined, total, start = self.joined, 0, 0
        for i in range(1, len(word) + 1):
            if i == len(word) or word[i - 1 : i + 1] not in joined:
                stem = word[start:i]
                count = self.stems.get(stem)
                if count is None:
                    count = self.merged(stem)
                    if len(self.stems) >= _KEPT_WORDS:
                        self.stems.clear()
                    if len(stem) < 64:
                        self.stems[stem] = count
                total, start = total + count, i
        return total

    def merged(self, text: str) -> int:
        """Initial symbols less merges; the text has no line break."""
        ranks, n = self.ranks, len(text)
        symbols = list(text)
        heap = [(ranks[pair], i, i + 1, pair) for i in range(n - 1) if (pair := text[i : i + 2]) in ranks]
        heapq.heapify(heap)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        count = n
        while heap:
            _, left, right, pair = heapq.heappop(heap)
            # A merged symbol has changed or is gone; its old pairs are stale.
            if symbols[left] + symbols[right] != pair or not symbols[left] or not symbols[right]:
                continue
            symbols[left], symbols[right] = pair, ""
            count -= 1
            following = after[right]
            after[left] = following
            if following < n:
                before[following] = left
                if (pair := symbols[left] + symbols[following]) in ranks:
                    heapq.heappush(heap, (ranks[pair], left, following, pair))
            if (previous := before[left]) >= 0 and (pair := symbols[previous] + symbols[left]) in ranks:
                heapq.heappush(heap, (ranks[pair], previous, left, pair))
        return count + sum(len(s.encode()) - 1 for s in symbols if s and s not in ranks)

    def count(self, text: str) -> int:
        """Tokens of a whole text, without begin, end or other special tokens."""
        if not text:
            return 0
        total = 0
        for number, line in enumerate(self.normalize(text).split("\n")):
            first, *words = line.split(_SPACE)
            total += (number > 0) + (self.bare[first] if first else 0)
            if "" in words:
                total += sum(self.bare[run] for run in re.findall(f"{_SPACE}+[^{_SPACE}]*", line))
            else:
                total += sum(map(self.spaced.__getitem__, words))
        return total


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def token_count(text: Column, model: str) -> Column:
    """Tokens of a text column under the SentencePiece model file ``model``, which every worker can read; null has none."""

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        count = vocabulary(model).count
        return pa.array([count(t.as_py() or "") for t in texts], pa.int64())

    return counts(text)


def with_token_counts(documents: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    Null and empty texts have no bytes and no tokens; repeated rows and rows
    without an id are counted like any other.
    """
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(F.col("text"), model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return with_token_counts(documents_of(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

"""Token counts of whole texts under a unigram model.

A word's tokens are the pieces of its best segmentation: the one whose pieces' log
probabilities add up to the most. Words that begin alike share that work. They are put in a
trie whose nodes store the best score and the number of tokens up to there, so each
prefix is computed once, and the node where a word ends holds its count.

White space separates words. Null and empty texts have no tokens. A character that no piece
covers counts as one token for each of its bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
#: Worse than any segmentation with known pieces.
UNKNOWN_BYTE = -25.0
MOST_NODES = 500_000
KNOWN_WORDS = 1_000_000


class UnigramTrie:
    """Trie of the words seen so far over a table of pieces and their log probabilities.

    The counts of finished words outlast the trie, which starts anew when it has grown large.
    """

    def __init__(self, pieces: dict[str, float]) -> None:
        self.pieces, self.longest = pieces, max(map(len, pieces), default=1)
        self.words: dict[str, int] = {}
        self.clear()

    def clear(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.scores, self.counts = [0.0], [0]

    def insert(self, word: str) -> int:
        """Number of tokens of ``word``."""
        marked, node, path = WORD_START + word, 0, [0]
        for end, character in enumerate(marked, 1):
            child = self.children.get((node, character))
            if child is None:
                child = self.children[node, character] = len(self.scores)
                size = len(character.encode("utf-8", "surrogatepass"))
                best, count = self.scores[node] + size * UNKNOWN_BYTE, self.counts[node] + size
                for start in range(max(0, end - self.longest), end):
                    score = self.pieces.get(marked[start:end])
                    if score is not None and score + self.scores[path[start]] > best:
                        best, count = score + self.scores[path[start]], self.counts[path[start]] + 1
                self.scores.append(best)
                self.counts.append(count)
            node = child
            path.append(node)
        return self.counts[node]

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text."""
        if len(self.scores) > MOST_NODES:
            self.clear()
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        split = [(text or "").split() for text in texts]
        for word in sorted(set().union(*split).difference(self.words)):
            self.words[word] = self.insert(word)
        return [sum(map(self.words.__getitem__, words)) for words in split]


@cache
def unigram_trie(model_path: str) -> UnigramTrie:
    """The trie over the pieces of a SentencePiece model, one for all tasks of a Python worker.

    Models of merges give ranks, not probabilities; by Zipf's law a piece of rank r
    occurs in proportion to 1 / r.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    plain = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
    return UnigramTrie({model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(plain, 1)})


def count_tokens(documents: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``documents`` with ``n_tokens``."""

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = unigram_trie(model_path)
        for batch in batches:
            parts = (batch.iloc[start : start + 500].tolist() for start in range(0, len(batch), 500))
            yield pd.Series([count for part in parts for count in trie.count(part)], dtype="int64")

    return documents.withColumn("n_tokens", tokens(F.col(text)))

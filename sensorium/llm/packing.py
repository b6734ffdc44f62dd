"""Packing of tokenised documents into training sequences of a fixed length.

Every document ends with a separator token. Only documents longer than a sequence are cut,
into pieces of full length and a shorter last one. Pieces are placed by the sum-of-squares
rule: of the open sequences with room, take the one that leaves the sum of squared counts
smallest, where each count is the number of open sequences with one size of gap. That keeps a
variety of gaps open, so later pieces find one that fits. A new sequence is begun only when no
open one has room.

Null and empty texts give one piece that holds the separator alone. Equal rows are packed
once each.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.storage import stored

#: Parts of words whose ids a tokenizer keeps.
KNOWN_PARTS = 500_000
#: Bytes of text that are split into words at once.
TEXT_AT_ONCE = 4_000_000
#: Most words in a Latin alphabet have no others.
LETTERS = [chr(code) for code in range(0x250) if chr(code).isalpha()]
PIECE = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()})


class WordTokenizer:
    """Token ids of whole texts, with the ids of each part of a word kept for its next use.

    Only for tokenizers that drop white space and ignore the case of A to Z: there a text's
    ids are those of its words, one after the other. If the tokenizer also keeps letters
    together, those at the start of a word go straight to its model, which is much faster.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        spelled = {letter: found[0] for letter in LETTERS if len(found := self._model_input(letter)) == 1}
        together = spelled.keys() >= set(ascii_lowercase) and self._model_input("".join(spelled)) == ["".join(spelled.values())]
        self.spelled = str.maketrans(spelled if together else {})
        self.letters = "".join(map(chr, self.spelled))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of every text, without special tokens."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array([text or "" for text in texts], pa.large_string())))
        words = split.flatten().dictionary_encode()
        parts = self._parts(words.dictionary).dictionary_encode()
        ids = pa.array(self._ids(as_list(parts.dictionary)), pa.large_binary())
        by_word = joined(ids.take(parts.indices), pa.array(range(0, len(parts) + 1, 2), pa.int32()))
        return joined(by_word.take(words.indices), split.offsets).to_pylist()

    def _parts(self, words: pa.Array) -> pa.Array:
        """The letters at the start of each of ``words`` and its rest, one after the other."""
        rests = pc.utf8_ltrim(words, characters=self.letters)
        # After the letters an accent may join the last one, so such words stay whole. ASCII marks and digits never do.
        rests = pc.if_else(pc.string_is_ascii(pc.utf8_slice_codeunits(rests, 0, 1)), rests, words)
        sizes = pc.binary_length(words).to_numpy()
        ends = np.zeros(2 * len(words) + 1, dtype=np.int64)
        ends[2::2] = np.cumsum(sizes)
        ends[1::2] = ends[2::2] - pc.binary_length(rests).to_numpy()
        return pa.LargeStringArray.from_buffers(2 * len(words), pa.py_buffer(ends), words.buffers()[2])

    def _ids(self, parts: list[str]) -> list[bytes]:
        """Ids of each of the different ``parts``."""
        if len(self.known) > KNOWN_PARTS:
            self.known.clear()
        new = [part for part in parts if part not in self.known]
        rests = as_list(pc.utf8_ltrim(pa.array(new, pa.large_string()), characters=self.letters))
        self._learn_letters(part for part, rest in zip(new, rests, strict=True) if not rest)
        self._learn([part for part, rest in zip(new, rests, strict=True) if rest])
        return list(map(self.known.__getitem__, parts))

    def _learn(self, parts: list[str]) -> None:
        for part, found in zip(parts, self.tokenizer.encode_batch_fast(parts, add_special_tokens=False), strict=True):
            self.known[part] = np.array(found.ids, dtype="<u4").tobytes()

    def _learn_letters(self, parts: Iterable[str]) -> None:
        for part in parts:
            self.known[part] = np.array([token.id for token in self.model.tokenize(part.translate(self.spelled))], dtype="<u4").tobytes()

    def _model_input(self, text: str) -> list[str]:
        """What the tokenizer's model is given for ``text``, piece by piece."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]


def as_list(strings: pa.Array) -> list[str]:
    """``to_pylist`` for many strings, several times as fast."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def joined(ids: pa.Array, offsets: pa.Array) -> pa.Array:
    """``ids`` joined from each offset to the next."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), pa.scalar(b"", pa.large_binary()))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokenizer(path)


def portions(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts with about ``size`` bytes of ``text`` each; a longer text is in a part with few others."""
    for batch in batches:
        before = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(before // size)) + 1).tolist(), batch.num_rows]
        for start, stop in pairwise(cuts):
            if start < stop:
                yield batch.slice(start, stop - start)


def tokenized_pieces(
    documents: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", length: int = 2048, separator: int = 0
) -> DataFrame:
    """``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and ``ids`` (32-bit, little-endian)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(tokenizer_path), np.array([separator], dtype="<u4").tobytes()
        for part in portions(batches, TEXT_AT_ONCE):
            whole = [ids + end for ids in tokenizer.encode(part["text"].to_pylist())]
            pieces = [
                (doc_id, start // length, start, min(length, len(ids) // 4 - start), ids[4 * start : 4 * (start + length)])
                for doc_id, ids in zip(part["doc_id"].to_pylist(), whole, strict=True)
                for start in range(0, len(ids) // 4, length)
            ]
            columns = zip(*pieces, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, PIECE.types, strict=True)], schema=PIECE)
            # The worker lives on between tasks, and Arrow would hold on to this for as long.
            pa.default_memory_pool().release_unused()

    texts = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


class SumOfSquares:
    """Open sequences by their gap; ``place`` returns a sequence's number and the place in it."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.open = np.zeros(length + 1, dtype=np.int32)
        self.by_gap: list[list[int]] = [[] for _ in range(length + 1)]
        self.count = 0

    def place(self, size: int) -> tuple[int, int]:
        # Filling gap g turns it into gap g - size, which changes the sum by 2 (open[g - size] - open[g]) + 2,
        # or by one less if the sequence is then full.
        before, after = self.open[size : self.length], self.open[: self.length - size]
        if not before.any():
            self.count += 1
            self._put(self.count - 1, 0, self.length - size)
            return self.count - 1, 0
        change = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int32).max)
        change[0] -= before[0] > 0
        gap = size + int(change.argmin())
        sequence = self.by_gap[gap].pop()
        self._put(sequence, gap, gap - size)
        return sequence, self.length - gap

    def _put(self, sequence: int, gap: int, left: int) -> None:
        if gap:
            self.open[gap] -= 1
        if left:
            self.open[left] += 1
            self.by_gap[left].append(sequence)


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in that sequence.

    The pieces, without their texts, are dealt to partitions by key, and each partition fills
    its own sequences, the longest pieces first. A task keeps only the numbers of its open
    sequences. Partitions should hold thousands of pieces, as Spark's adaptive execution makes
    them; each leaves a few sequences unfilled.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, base = SumOfSquares(length), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [packer.place(size) for size in batch["length"]]
            yield batch.assign(sequence_id=[base + s for s, _ in placed], offset=[at for _, at in placed])

    dealt = pieces.repartition("doc_id", "piece").sortWithinPartitions(F.desc("length"), "doc_id", "piece", "start", *pieces.columns)
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    return dealt.mapInPandas(place, f"{fields}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", length: int = 2048) -> DataFrame:
    """Each piece of each document with its ``ids``, their CRC-32 and its place in a sequence.

    Only the lengths go through the packing. The ids wait in a table and join their places afterwards.
    """
    tokenized = tokenized_pieces(documents, tokenizer_path, key, text, length)
    pieces = stored(tokenized.withColumn("row", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "row"), length)
    return places.join(pieces.select("row", "ids"), "row").drop("row")


def training_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence of ``pack_documents``, ready to train on.

    ``ids`` are the sequence's token ids (32-bit, little-endian), ``length`` is their number, and ``pieces``
    tells which part of which document lies at each ``offset``.
    """
    piece = F.struct("offset", "length", "doc_id", "piece", "start", "ids")
    whole = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.sort_array(F.collect_list(piece)).alias("pieces"))
    return whole.select(
        "sequence_id",
        "length",
        F.aggregate("pieces", F.lit(b""), lambda before, one: F.concat(before, one["ids"])).alias("ids"),
        F.transform("pieces", lambda one: one.dropFields("ids")).alias("pieces"),
    )

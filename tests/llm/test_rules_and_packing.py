"""Quality rules, packing, digests and token counts against plain Python."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorium.llm import digests, packing, quality_rules, token_counts

BREAKS = r"[^\x20\x09-\x0D]+"
#: Texts made up for these tests, odd ones among them.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c a b c",
    "x y  z\x0bw\r\nv # $ |\nline\nline\n \n \n",
    "the same words " * 700,
    " ".join(f"word{i}" for i in range(60)),
    "LOUD TEXT " + " ".join(f"SHOUT{i}" for i in range(60)),
    "é ñ 漢字 😀 " * 3,
    "one",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string").repartition(3)


def plain_measures(text):
    text = text or ""
    words = re.findall(BREAKS, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(BREAKS, line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_python(documents):
    rows = quality_rules.quality_report(documents).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        n, chars, symbols, lines, repeated = plain_measures(TEXTS[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (n, chars, symbols, lines, repeated)
        assert row.base_failed == (n < 50 or 100 * repeated > 50 * n)
    assert {row.doc_id for row in rows if row.kept} == {7}


def test_rule_order_does_not_change_the_verdict(documents):
    rules = [*quality_rules.BASE_RULES, *quality_rules.STYLE_RULES]
    split = documents.select("doc_id", "text", quality_rules.words(F.col("text")).alias("w"))
    for order in (rules, rules[::-1]):
        kept = split.where(quality_rules.first_rejection(F.col("text"), F.col("w"), order).isNull())
        assert [row.doc_id for row in kept.collect()] == [7]
    kept = quality_rules.keep_good_documents(documents)
    assert kept.columns == documents.columns
    assert [row.doc_id for row in kept.collect()] == [7]


def test_repeated_lines_count_by_their_length(spark):
    header, body = "a short line above and below", " ".join(f"word{i}" for i in range(100))
    lines = [" ".join(f"line{i}word{k}" for k in range(20)) for i in range(4)]
    rows = [(1, "\n".join([header, body, header])), (2, "\n".join(lines + lines[:2])), (3, "\n".join(lines + lines[:1]))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    rule = next(rule for rule in quality_rules.STYLE_RULES if rule.name == "repeated_lines")
    rejected = documents.where(rule.rejects(F.col("text"), quality_rules.words(F.col("text"))))
    assert [row.doc_id for row in rejected.collect()] == [2]
    assert {row.doc_id for row in quality_rules.keep_good_documents(documents.where("doc_id = 1")).collect()} == {1}


def test_rules_on_an_empty_table(documents):
    assert quality_rules.quality_report(documents.limit(0)).count() == 0
    assert quality_rules.keep_good_documents(documents.limit(0)).count() == 0


def test_packing_loses_no_token(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(documents, path, length=64).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((row for row in rows if row.doc_id == doc_id), key=lambda row: row.piece)
        assert [p.start for p in pieces] == list(range(0, len(ids), 64))
        assert [p.length for p in pieces] == [min(64, len(ids) - p.start) for p in pieces]
        assert [p.ids_crc32 for p in pieces] == [zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes()) for p in pieces]
    for sequence in {row.sequence_id for row in rows}:
        filled = 0
        for row in sorted((row for row in rows if row.sequence_id == sequence), key=lambda row: row.offset):
            assert row.offset == filled
            filled += row.length
        assert filled <= 64
    assert packing.pack_documents(documents.limit(0), path).count() == 0


def test_training_sequences_hold_the_ids_of_every_document(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(documents.unionByName(documents), path, length=64)
    found = {doc_id: [] for doc_id in range(len(TEXTS))}
    for row in packing.training_sequences(packed).collect():
        assert len(row.ids) == 4 * row.length <= 4 * 64
        assert row.length == sum(piece.length for piece in row.pieces)
        for piece in row.pieces:
            found[piece.doc_id].append((piece.start, np.frombuffer(row.ids, "<u4")[piece.offset :][: piece.length].tolist()))
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert sorted(found[doc_id]) == sorted(2 * [(start, ids[start : start + 64]) for start in range(0, len(ids), 64)])


def test_words_and_their_end_marks_give_the_ids_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = packing.WordTokenizer(path)
    # made up for the test: accents, digits and marks next to each other
    texts = ["Word, word. word!! 3.14. can't. 's. ...a... #$a#$ <|endoftext|>. ,", "x́,, ½. İ. é. ﬁ. 漢. ن، K."]
    whole = [np.array(tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert tokenizer.encode(texts) == whole


def test_letters_go_straight_to_the_model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = packing.WordTokenizer(path)
    whole, passed = tokenizer.tokenizer, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            passed.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    tokenizer.tokenizer = Recorder()
    # made up for the test: every letter of the Latin alphabets, alone, among others and before marks, digits and accents
    words = [word for letter in packing.LETTERS for word in (letter, f"ab{letter}cd", f"{letter}, {letter}'s {letter}7x {letter}\u0301")]
    texts = [" ".join(words), "Größe naïve, ÉTÉ.", "", None, " \x0b ", "a\x1cb c\x85d e\xa0f"]
    expected = [np.array(whole.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert tokenizer.encode(texts) == expected
    assert not {"größe", "naïve", "naïve,", "ab", "abàcd"}.intersection(passed)
    assert "a\u0301" in passed


def test_tokenizers_that_part_letters_get_whole_words(tmp_path):
    from tokenizers import Tokenizer, pre_tokenizers

    parting = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    parting.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Split("e", "isolated")])
    parting.save(str(tmp_path / "parting.json"))
    text = "where the letter e stands alone, always"
    expected = np.array(parting.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert packing.WordTokenizer(str(tmp_path / "parting.json")).encode([text]) == [expected]


def test_words_that_differ_in_their_marks_are_kept_once():
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words, marks = ["river", "größe", "naïve", "stone"], ["", ",", ".", "!!", "'s"]
    texts = [word + mark for word in words for mark in marks]
    expected = [np.array(tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert tokenizer.encode(texts) == expected
    assert set(tokenizer.known) == {*words, *marks}


def test_texts_are_read_in_portions():
    texts = ["a" * 30, None, "b" * 30, "c" * 500, "", "d" * 40, "e" * 70]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    parts = list(packing.portions([batch, batch.slice(0, 0), batch.slice(3)], 100))
    assert [text for part in parts for text in part["text"].to_pylist()] == texts + texts[3:]
    assert all(sum(len(text or "") for text in part["text"].to_pylist()[1:]) < 100 for part in parts)
    assert all(part.num_rows for part in parts)


def test_packing_is_close_to_the_fewest_sequences():
    sizes = sorted(np.random.default_rng(5).integers(1, 2048, 3000).tolist(), reverse=True)
    packer = packing.SumOfSquares(2048)
    for size in sizes:
        packer.place(size)
    assert packer.count <= 1.02 * sum(sizes) / 2048


def test_digests_follow_the_next_document(documents):
    rows = {row.doc_id: row for row in digests.compare_with_edits(documents).collect()}
    assert len(rows) == len(TEXTS)
    for doc_id, row in rows.items():
        text, following = TEXTS[doc_id] or "", TEXTS[doc_id - 1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint, row.edited_fingerprint) == (digests.digest(text), digests.digest(edited))
        assert 0 <= row.near_next <= 1
    assert rows[3].fingerprint == rows[10].fingerprint
    assert digests.compare_with_edits(documents.limit(0)).count() == 0
    alone = digests.compare_with_edits(documents.where("doc_id = 7")).first()
    assert alone.near_next == 1


def test_token_counts_equal_the_best_segmentation():
    pieces = {"▁": -3.0, "▁a": -2.0, "a": -4.0, "b": -4.0, "ab": -5.0, "▁ab": -6.5, "ba": -4.5, "bab": -7.0}

    def best(word):
        scores = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(scores[s][0] + pieces[word[s:end]], -scores[s][1] - 1) for s in range(end) if word[s:end] in pieces]
            score, count = max(options, default=(scores[-1][0] + token_counts.UNKNOWN_BYTE, -scores[-1][1] - 1))
            scores.append((score, -count))
        return scores[-1][1]

    words = ["a", "ab", "aba", "abab", "babab", "b", "xb", "abbaab"]
    trie = token_counts.UnigramTrie(pieces)
    assert trie.count([*words, None, ""]) == [best("▁" + word) for word in words] + [0, 0]
    assert trie.count([" ".join(words)]) == [sum(best("▁" + word) for word in words)]


def test_token_counts_of_odd_texts(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = {row.doc_id: row.n_tokens for row in token_counts.count_tokens(documents, path).collect()}
    assert [counted[i] for i in (0, 1, 2)] == [0, 0, 0]
    assert counted[6] >= 2100

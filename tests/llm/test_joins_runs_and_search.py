"""Jaccard links, periodic runs and ranked search against plain versions, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sensorium.llm import jaccard_join, periodic_runs, ranked_search

WORDS = [f"w{i}" for i in range(400)]


def plain_sets(texts, width):
    split = [(text or "").encode().lower().split() for text in texts]
    return [{tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set() for w in split]


def plain_classes(sets, percent):
    group = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            shared = len(one & sets[j])
            if shared and 100 * shared >= percent * len(one | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def copies_with_changes(draw):
    """Texts with families of near copies, shared passages, odd spacing, short and empty ones."""
    passage = " ".join(draw.choices(WORDS, k=60))
    texts = []
    for _ in range(12):
        base = draw.choices(WORDS, k=draw.randint(20, 200))
        for _ in range(draw.randint(1, 8)):
            words = list(base)
            for _ in range(draw.randint(0, len(base) // 40)):
                words[draw.randrange(len(words))] = draw.choice(WORDS)
            texts.append(draw.choice([" ", "\n", "\x0b "]).join(words))
        texts.append(passage + " " + " ".join(draw.choices(WORDS, k=draw.randint(1, 12))))
    return texts + [texts[0].upper(), None, None, "", " \t", "one", "One", "one two", "é É é", "É é é"]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_similar_document_classes(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard_join, "SHINGLES_AT_ONCE", 900)
    texts = copies_with_changes(random.Random(width))
    rows = [(i, text, "x", i) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, node string, size long").repartition(3)
    found = sorted(jaccard_join.similar_document_classes(documents, width=width, percent=percent).collect())
    sets = plain_sets(texts, width)
    assert [row.n_shingles for row in found] == [len(one) for one in sets]
    assert [row.component_id for row in found] == plain_classes(sets, percent)


def test_large_families_of_copies_leave_few_candidates(spark, monkeypatch):
    """Copies with one to four changed words each, some only linked through others, and excerpts of their source."""
    draw, compared = random.Random(5), []
    source = [f"s{i}" for i in range(120)]
    texts = [" ".join(source)]
    for i in range(240):
        words = list(source)
        for k in range(draw.randint(1, 4)):
            words[draw.randrange(120)] = f"new{i}_{k}"
        texts.append(" ".join(words))
    for _ in range(60):
        start = draw.randrange(90)
        texts.append(" ".join(source[start : start + draw.randint(20, 110)]))
    for i in range(30):  # a second family, apart from the first one's source
        texts.append(" ".join(source[:60] + [f"t{k}" for k in range(60)] + [f"end{i}"] * draw.randint(0, 2)))

    linked = jaccard_join.linked

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return linked(pairs, sets, percent)

    monkeypatch.setattr(jaccard_join, "linked", counted)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(jaccard_join.similar_document_classes(documents).collect())
    assert [row.component_id for row in found] == plain_classes(plain_sets(texts, 4), 85)
    assert sum(compared) < 10 * len(texts)


def test_similar_documents_without_keys_or_rows(spark):
    rows = [(None, "a b c d e"), (7, "A b c d e"), (7, "A b c d e"), (None, "other words"), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard_join.similar_document_classes(documents)
    got = sorted((row.doc_id or 0, row.n_shingles, row.component_id or 0) for row in found.collect())
    assert got == [(0, 0, 0), (0, 1, 0), (0, 2, 7), (7, 2, 7), (7, 2, 7)]
    assert jaccard_join.similar_document_classes(documents.limit(0)).count() == 0


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= 3 * period:
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, period, end) for (start, end), period in found.items())


def repetitive_words(draw):
    words = []
    while len(words) < draw.randint(0, 400):
        letters = draw.choice([1, 2, 3, 90])
        unit = [draw.randint(0, letters) for _ in range(draw.randint(1, 70))]
        if draw.random() < 0.4:
            unit = unit[:3] * draw.randint(1, 9) + unit[3:6] * draw.randint(1, 6)
        words += (unit * 6)[: int(len(unit) * draw.uniform(0.3, 6))]
    return words


def test_runs_equal_those_of_a_plain_search():
    draw = random.Random(8)
    for _ in range(60):
        texts = [repetitive_words(draw) for _ in range(draw.randint(1, 6))]
        found = periodic_runs.find_runs([np.array(words, dtype=np.int64) for words in texts])
        assert [[(start, period, end) for start, end, period in runs.tolist()] for runs in found] == list(map(plain_runs, texts))


def test_collapse_runs(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 50)
    texts = ["x " + "la  le\nlu " * 9 + "end", "no no " * 11, "no " * 24, "", None, " \n", "só uma vez", "a b " * 30 + "c " + "d e f " * 10]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "z", 1)], "doc_id long, text string, runs int")
    found = {row.doc_id: ([tuple(run) for run in row.runs], row.collapsed) for row in periodic_runs.collapse_runs(documents).collect()}
    assert found == {
        0: ([(1, 27, 3)], "x la le lu end"),
        1: ([], " ".join(["no"] * 22)),
        2: ([(0, 24, 1)], "no"),
        3: ([], ""),
        4: ([], ""),
        5: ([], ""),
        6: ([], "só uma vez"),
        7: ([(0, 60, 2), (61, 30, 3)], "a b c d e f"),
        None: ([], "z"),
    }
    assert periodic_runs.collapse_runs(documents.limit(0)).count() == 0


def plain_ranking(queries, documents, k):
    pattern = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
    lower = {code: code + 32 for code in range(65, 91)}

    def terms(text):
        return pattern.findall((text or "").translate(lower))

    counts = [(key, Counter(terms(text))) for key, text in documents]
    total, words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(word for _, c in counts for word in c)
    ranking = []
    for item, text in queries:
        scores = []
        for key, c in counts:
            length = 25 + 75 * c.total() * total // max(1, words)
            weights = (
                math.floor(1000 * math.log((2 * total + 2) / (2 * holding[word] + 1))) * (10**9 * c[word] // (1000 * c[word] + 8 * length))
                for word in terms(text)
                if c[word]
            )
            scores.append((-sum(weights), key is None, key))
        best = [(key, -score) for score, _, key in sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k] if score]
        ranking += [(item, rank, key, score) for rank, (key, score) in enumerate(best, 1)]
    return ranking


@pytest.mark.parametrize("words_per_pass", [40, 1 << 14])
def test_best_documents(spark, monkeypatch, words_per_pass):
    monkeypatch.setattr(ranked_search, "WORDS_PER_PASS", words_per_pass)
    monkeypatch.setattr(ranked_search, "CELLS", 3000)
    monkeypatch.setattr(ranked_search, "FIRST_DOCUMENTS", 60)
    draw = random.Random(5)
    texts = [" ".join(draw.choices(WORDS[:120], k=draw.randint(1, 60))) for _ in range(300)]
    texts += [texts[3], texts[3].upper(), None, "", "...", "Ünder_score w1-w2", "w1 " * 500]
    documents = [(i, text) for i, text in enumerate(texts)] + [(None, texts[3])]
    queries = [(i, " ".join(draw.choices(WORDS[:150], k=draw.randint(1, 30)))) for i in range(25)]
    queries += [(50, texts[3]), (51, None), (52, ""), (53, "unseen"), (54, "ünder Ünder w2 w2")]
    found = ranked_search.best_documents(
        spark.createDataFrame(queries + queries[:2], "item_id long, text string"),
        spark.createDataFrame([(*row, 1) for row in documents], "doc_id long, text string, item_id int").repartition(4),
        k=7,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_ranking(queries, documents, 7)


def test_best_documents_of_empty_tables(spark):
    queries = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    documents = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert ranked_search.best_documents(queries, documents).count() == 0
    assert ranked_search.best_documents(queries, documents.limit(0)).count() == 0
    assert ranked_search.best_documents(queries.limit(0), documents).count() == 0

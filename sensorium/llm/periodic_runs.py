"""Periodic runs of words, found through string synchronising sets, and texts without the repetition.

A run is a stretch of a text whose words repeat with a smallest period: words one period apart
are equal, at least three periods fit in, and neither neighbouring word continues the pattern.

Runs are found scale by scale. At scale ``t`` a *synchronising set* picks positions by the
hashes of the ``t`` words that start there: a position is in the set if it, or the one ``t``
further on, has the smallest hash between the two. Whether a position is picked depends on the
``2 * t`` words after it alone, so equal passages are picked alike, and every ``t`` positions
hold one unless the text there repeats with a period of ``t / 3`` at most. Two picked positions
with the same ``2 * t`` words propose their distance as a period; extending the match both ways
gives the run. Stretches with such short periods would fill the set with equal hashes, so they are
left out of it; the runs of smaller scales, which are known by then, say where they are. Periods
too short for the smallest scale are read off directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.hashing import mix

SMALLEST_SCALE = 4
WORDS_AT_ONCE = 1 << 18
LAST = np.uint64(2**64 - 1)


def _passage_hashes(codes: np.ndarray, ends: dict[int, int]) -> list[np.ndarray]:
    """Element ``k``: for every position, a hash of the ``2 ** k`` words from there on.

    ``ends[k]`` says where the texts that are long enough for such a passage end.
    """
    hashes = [mix(codes.astype(np.uint64) + np.uint64(1))]
    for k in range(1, len(ends)):
        count, half = ends[k] - (1 << k) + 1, 1 << (k - 1)
        hashes.append(mix(hashes[-1][:count] * np.uint64(3) + hashes[-1][half : half + count]))
    return hashes


def _match(hashes: list[np.ndarray], left: np.ndarray, right: np.ndarray, ahead: bool) -> np.ndarray:
    """How many words agree from ``left`` and ``right`` on, or before them; ``left < right``."""
    agreed = np.zeros(len(left), dtype=np.int64)
    for k in reversed(range(len(hashes))):
        shift = agreed if ahead else -agreed - (1 << k)
        a, b = left + shift, right + shift
        inside = np.flatnonzero((a >= 0) & (b < len(hashes[k])))
        agreed[inside[hashes[k][a[inside]] == hashes[k][b[inside]]]] += 1 << k
    return agreed


def _short_period_runs(codes: np.ndarray, period: int) -> np.ndarray:
    """Rows ``start, end, period`` of all stretches with this period that hold it three times."""
    same = np.concatenate([[False], codes[period:] == codes[:-period], [False]])
    starts, stops = np.flatnonzero(same[1:] & ~same[:-1]), np.flatnonzero(same[:-1] & ~same[1:])
    long = stops - starts >= 2 * period
    return np.stack([starts[long], stops[long] + period, np.full(long.sum(), period)], axis=1)


def _covered(spans: np.ndarray, size: int) -> np.ndarray:
    """True for every position inside one of the spans ``start, end``."""
    changes = np.bincount(spans[:, 0], minlength=size + 1) - np.bincount(spans[:, 1], minlength=size + 1)
    return np.cumsum(changes[:size]) > 0


def _synchronising_set(hashes: np.ndarray, scale: int, repetitive: np.ndarray) -> np.ndarray:
    """Positions picked at this scale; ``repetitive`` marks those whose passage has a short period."""
    hashes = np.where(repetitive, LAST, hashes)
    lowest, width = hashes, 1
    while width <= scale:
        step = min(width, scale + 1 - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    picked = (lowest == hashes[:-scale]) | (lowest == hashes[scale:])
    return np.flatnonzero(picked & (lowest != LAST))


def _proposed_runs(hashes: list[np.ndarray], scale: int, picked: np.ndarray) -> Iterator[np.ndarray]:
    """Runs with periods from ``2 * scale`` to ``4 * scale``, proposed by picked positions in equal contexts."""
    context = hashes[scale.bit_length()]
    first, step = np.arange(len(picked)), 1
    while len(first := first[first + step < len(picked)]):
        period = picked[first + step] - picked[first]
        first, period = first[period < 4 * scale], period[period < 4 * scale]
        left, right = picked[first], picked[first + step]
        pair = (period >= 2 * scale) & (context[left] == context[right])
        left, right, period = left[pair], right[pair], period[pair]
        start, end = left - _match(hashes, left, right, False), right + _match(hashes, left, right, True)
        long = end - start >= 3 * period
        yield np.stack([start[long], end[long], period[long]], axis=1)
        step += 1


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """All runs of every text, given as word codes from 0: rows ``start, end, period`` by start, then period."""
    if not texts:
        return []
    # Longest first, so that a scale reads only the texts it can have runs in. Each ends in a code of its own.
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    top = max((int(text.max()) for text in texts if len(text)), default=0)
    codes = np.concatenate([part for n, i in enumerate(order, 1) for part in (texts[i], [top + n])]).astype(np.int64)
    sizes = np.array([len(texts[i]) for i in order])
    stops = np.cumsum(sizes + 1)

    def end_of(length: int) -> int:
        """Where the texts of at least this length end."""
        count = int((sizes >= length).sum())
        return int(stops[count - 1]) if count else 0

    longest = int(sizes[0])
    hashes = _passage_hashes(codes, {k: end_of(1 << k) for k in range(max(1, longest.bit_length()))})
    runs = np.concatenate([_short_period_runs(codes, period) for period in range(1, 2 * SMALLEST_SCALE)])
    scale = SMALLEST_SCALE
    while 6 * scale <= longest:
        size = end_of(6 * scale) - scale + 1
        known = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale) & (runs[:, 0] < size)]
        spans = np.stack([known[:, 0], np.minimum(known[:, 1] - scale + 1, size)], axis=1)
        picked = _synchronising_set(hashes[scale.bit_length() - 1][:size], scale, _covered(spans, size))
        runs = np.concatenate([runs, *_proposed_runs(hashes, scale, picked)])
        scale *= 2
    # A multiple of a run's smallest period proposes the same stretch again.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[np.concatenate([[True], ~again])[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], stops)
    found: list[np.ndarray] = [runs[:0]] * len(texts)
    for i, begin, low, high in zip(order, stops - sizes - 1, [0, *cuts[:-1]], cuts, strict=True):
        found[i] = runs[low:high] - [begin, begin, 0]
    return found


def _groups(texts: Iterable[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of consecutive texts, together about ``WORDS_AT_ONCE`` or those of one long text."""
    group, size = [], 0
    for text in texts:
        group.append((text or "").encode().split())
        size += len(group[-1])
        if size >= WORDS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def collapse_runs(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 24) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row.

    ``runs`` lists ``start`` (a word number from 0), ``length`` and ``period`` of the runs with at
    least ``min_words`` words, by start and period. ``collapsed`` is the text without the words
    that a run repeats, its words joined by single spaces. Words are runs of characters other than
    space and U+0009 to U+000D; a text without words, or a null text, has no runs and an empty
    ``collapsed``. Passages are compared by 64-bit hashes.
    """

    def repeated(texts: list[list[bytes]]) -> Iterator[tuple[list[int], list[int], list[int], str]]:
        numbers: dict[bytes, int] = {}
        codes = [np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64) for words in texts]
        for words, runs in zip(texts, find_runs(codes), strict=True):
            runs = runs[runs[:, 1] - runs[:, 0] >= min_words]
            if len(runs):
                dropped = _covered(np.stack([runs[:, 0] + runs[:, 2], runs[:, 1]], axis=1), len(words))
                words = [word for word, drop in zip(words, dropped, strict=True) if not drop]
            start, end, period = runs.T.tolist()
            length = [b - a for a, b in zip(start, end, strict=True)]
            yield start, length, period, b" ".join(words).decode()

    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in _groups(batch):
                yield pd.DataFrame(repeated(group), columns=["start", "length", "period", "collapsed"])

    # Spark copies deterministic functions into every later expression that uses their result.
    search = found.asNondeterministic()
    runs = documents.select(F.col(key).alias("doc_id"), search(F.col(text)).alias("found"))
    return runs.select(
        "doc_id",
        F.arrays_zip("found.start", "found.length", "found.period").alias("runs"),
        "found.collapsed",
    )

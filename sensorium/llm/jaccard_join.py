"""Documents linked by the Jaccard similarity of their word shingles, joined on rare shingles.

A document's set holds the distinct shingles of ``width`` words of its text, with A to Z
lower-cased; a text with fewer words is one shingle, and one without words has an empty set, which
is linked with nothing. Words are runs of characters other than space and U+0009 to U+000D.

Two documents link when ``100 * shared >= percent * all`` of their shingles. With the shingles of
every set in one global order, rarest first, two such sets must share one of their first few: of
``n`` shingles, all but ``percent`` of them and one more. These prefixes are the index. Most
documents drop out before: too few of their shingles occur anywhere else.

Documents that share an entry become candidates if their sizes allow enough shared shingles
(length filter), also with the entry's place in both orders (positional filter), and if the
shingles of both spread alike over ranges of hashes (suffix filter). Candidates are then compared
in full, each pair once. A crowded entry would pair each document with each. So each entry first links
its documents to its head, the one that has it earliest, usually the text the others were copied
from. Pairs that still lie in different components are found by what tells them from the head: the same
prefix filter on these differences leaves few pairs, however large a family of near copies is.

Shingles, and sets of equal documents, are told apart by hashes of 54 bits or more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.components import connected_components
from sensorium.llm.hashing import mix
from sensorium.llm.storage import stored

SHINGLES_AT_ONCE = 1 << 21
WORDS_KEPT = 1 << 20
HASH_BYTES = 6
SPREAD = 64


class WordHashes(dict):
    """Hashes of words; keeps those it has seen."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingle_set(text: str | None, width: int, known: WordHashes) -> np.ndarray:
    """Hashes of the distinct shingles, in rising order."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(width, len(words))
    if not width:
        return hashes
    count = len(hashes) - width + 1
    shingles = hashes[:count]
    for k in range(1, width):
        shingles = mix(shingles) * np.uint64(3) + hashes[k : k + count]
    return np.unique(mix(shingles))


def _set_id(shingles: np.ndarray) -> int | None:
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def document_sets(documents: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``node``, a number that documents with equal sets share."""

    @F.pandas_udf("n_shingles long, node long")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            sets = [shingle_set(one, width, known) for one in batch]
            yield pd.DataFrame({"n_shingles": [len(one) for one in sets], "node": pd.array([_set_id(one) for one in sets], dtype="Int64")})

    return documents.select(F.col(key).alias("doc_id"), measure.asNondeterministic()(text).alias("set")).select("doc_id", "set.*")


def _packed(shingles: np.ndarray) -> bytes:
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    shingles = np.zeros((len(packed) // HASH_BYTES, 8), dtype=np.uint8)
    shingles[:, :HASH_BYTES] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, HASH_BYTES)
    return shingles.reshape(-1).view("<i8")


def shared_shingles(documents: DataFrame, text: str, width: int, parts: int, percent: int) -> DataFrame:
    """``node``, ``size`` and ``shingles`` of the sets that can link: those shared by ``percent`` or more.

    ``shingles`` has the ones that other sets hold too, rarest first. Tasks cut their documents into
    chunks and send each chunk's shingles in ``parts`` blocks, by hash, to where they are counted;
    the shared ones come back to their chunk with their counts.
    """

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[dict[int, np.ndarray]]:
        known, sets, size = WordHashes(), {}, 0
        for batch in batches:
            for one in batch["text"]:
                found = shingle_set(one, width, known)
                if len(found):
                    sets[_set_id(found)] = found
                    size += len(found)
                if size >= SHINGLES_AT_ONCE:
                    yield sets
                    sets, size = {}, 0
        if sets:
            yield sets

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, sets in enumerate(chunks(batches)):
            sizes = np.array([len(one) for one in sets.values()])
            shingles = np.concatenate(list(sets.values()))
            part = (shingles >> np.uint64(48)) * np.uint64(parts) >> np.uint64(16)
            owner = np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            for one in range(parts):
                inside = order[cuts[one] : cuts[one + 1]]
                yield pd.DataFrame(
                    {
                        "part": [one],
                        "chunk": [(TaskContext.get().partitionId() << 32) + number],
                        # The first block tells the chunk's sets and sizes.
                        "nodes": [list(sets) if not one else []],
                        "sizes": [sizes if not one else []],
                        "counts": [np.bincount(owner[inside], minlength=len(sets))],
                        "shingles": [_packed(shingles[inside])],
                    }
                )

    def count(part: pd.DataFrame) -> pd.DataFrame:
        shingles = [_unpacked(one) for one in part["shingles"]]
        _, place, holders = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
        holders = np.split(holders[place], np.cumsum([len(one) for one in shingles])[:-1])
        rows = []
        for own, held, counts in zip(shingles, holders, part["counts"], strict=True):
            owner = np.repeat(np.arange(len(counts)), counts)[held > 1]
            rarity = np.ceil(4 * np.log2(held[held > 1])).clip(max=255).astype(np.uint8)
            rows.append((np.bincount(owner, minlength=len(counts)), _packed(own[held > 1]), rarity.tobytes()))
        found = pd.DataFrame(rows, columns=["counts", "shingles", "rarity"])
        return pd.concat([part[["part", "chunk", "nodes", "sizes"]].reset_index(drop=True), found], axis=1)

    def gather(chunk: pd.DataFrame) -> pd.DataFrame:
        nodes, sizes = (np.concatenate(chunk[name].to_list()).astype(np.int64) for name in ("nodes", "sizes"))
        owner = np.concatenate([np.repeat(np.arange(len(counts)), counts) for counts in chunk["counts"]])
        part = np.repeat(chunk["part"].to_numpy(), [counts.sum() for counts in chunk["counts"]])
        shingles = np.concatenate([_unpacked(one) for one in chunk["shingles"]]) + (part.astype(np.int64) << 8 * HASH_BYTES)
        rarity = np.frombuffer(b"".join(chunk["rarity"]), dtype=np.uint8)
        order = np.lexsort((shingles, rarity, owner))
        shared = np.bincount(owner, minlength=len(nodes))
        sets = np.split(shingles[order], np.cumsum(shared)[:-1])
        found = pd.DataFrame({"node": nodes, "size": sizes, "shingles": sets})
        return found[100 * shared >= percent * sizes]

    sent = documents.select(F.col(text).alias("text")).mapInPandas(
        blocks, "part int, chunk long, nodes array<long>, sizes array<int>, counts array<int>, shingles binary"
    )
    counted = sent.groupBy("part").applyInPandas(
        count, "part int, chunk long, nodes array<long>, sizes array<int>, counts array<int>, shingles binary, rarity binary"
    )
    return counted.groupBy("chunk").applyInPandas(gather, "node long, size int, shingles array<long>")


def _needed(size: Column, percent: int) -> Column:
    """The fewest shingles that a set of this size shares with a set it links to."""
    return F.ceil(percent * size / 100).cast("int")


def prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle``, ``place`` in the set's order, ``node`` and ``size``: the first shingles of every set."""
    alone = F.col("size") - F.size("shingles")
    first = F.slice("shingles", 1, F.greatest(F.lit(0), F.col("size") - _needed(F.col("size"), percent) + 1 - alone))
    entries = sets.select("node", "size", alone.alias("alone"), F.posexplode(first).alias("place", "shingle"))
    return entries.select("shingle", (F.col("place") + F.col("alone")).alias("place"), "node", "size")


def _can_link(a: Column, b: Column, percent: int) -> Column:
    """Length and positional filter for two entries (structs of ``place`` and ``size``) of one shingle."""
    before = F.least(a["place"], b["place"])
    after = F.least(a["size"] - a["place"], b["size"] - b["place"])
    shared = F.least(before + after, a["size"], b["size"])
    return (100 + percent) * shared >= percent * (a["size"] + b["size"])


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a`` and ``b``) whose sets are similar enough."""
    numbers = F.sequence(F.lit(0), F.lit(SPREAD - 1))
    spread = F.transform(numbers, lambda n: F.size(F.filter("shingles", lambda s: F.pmod(s, F.lit(SPREAD)) == n)))
    spreads = sets.select("node", "size", spread.alias("spread"))
    for end in ("a", "b"):
        pairs = pairs.join(spreads.select(F.col("node").alias(end), F.struct("size", "spread").alias(f"{end}_set")), end)
    most = F.aggregate(F.zip_with("a_set.spread", "b_set.spread", lambda one, other: F.least(one, other)), F.lit(0), lambda total, one: total + one)
    both = F.col("a_set.size") + F.col("b_set.size")
    pairs = pairs.where((100 + percent) * most >= percent * both).select("a", "b", both.alias("both"))
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("shingles").alias(f"{end}_shingles")), end)
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return pairs.where((100 + percent) * shared >= percent * F.col("both")).select("a", "b")


def heads(index: DataFrame, percent: int) -> DataFrame:
    """``head``, ``node`` and ``can_link``: every set beside those of about its size that have its entries earliest.

    Sets that link lie in the same band of sizes or in neighbouring ones, and each set counts for its own
    and the next. So an excerpt doesn't become the head of much longer texts.
    """
    entry = F.struct("place", "node", "size")
    band = F.floor(F.log("size") / math.log(101 / percent))
    index = index.withColumn("band", F.explode(F.array(band, band + 1)))
    earliest = index.groupBy("shingle", "band").agg(F.min(entry).alias("first"), F.count("*").alias("sets")).where("sets > 1")
    pairs = index.join(earliest, ["shingle", "band"]).where(F.col("node") != F.col("first.node"))
    can_link = F.max(_can_link(F.col("first"), entry, percent)).alias("can_link")
    return pairs.groupBy(F.col("first.node").alias("head"), "node").agg(can_link)


def differences(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """What tells the ``members`` (``head``, ``node``, ``component``, ``far``) from their heads, one row each.

    First come the shingles that only the member has, rarest first, then those that it lacks, most
    common first, as few others lack these. Shingles that only the head has are lacked by all members;
    one row, numbered -1, stands for them. ``place`` counts the differences before, ``left`` the others.
    ``seeks`` and ``sought`` tell if a set outside the head's component, or any, can find a partner there.
    """
    for end in ("node", "head"):
        members = members.join(sets.select(F.col("node").alias(end), F.struct("size", "shingles").alias(f"{end}_set")), end)
    added = F.array_except("node_set.shingles", "head_set.shingles")
    lacked = F.reverse(F.array_except("head_set.shingles", "node_set.shingles"))
    only_head = F.col("head_set.size") - F.size("head_set.shingles")
    alone = F.col("node_set.size") - F.size("node_set.shingles")
    rest = F.when(only_head > 0, F.array(F.lit(-1).cast("long"))).otherwise(F.array().cast("array<long>"))
    found = members.select(
        "head", "node", "component", "far", F.col("node_set.size").alias("size"), F.col("head_set.size").alias("head_size"),
        alone.alias("alone"), only_head.alias("only_head"), F.concat(added, lacked, rest).alias("all"),
    )
    total = F.col("alone") + F.size("all") + F.greatest(F.lit(0), F.col("only_head") - 1)
    found = found.withColumn("total", total).select("*", F.posexplode("all").alias("after", "shingle"))
    place = F.col("after") + F.col("alone")
    seeks = F.col("far") & (percent * place <= (100 - percent) * F.col("size"))
    sought = (100 + percent) * (2 * place - F.col("total")) < (100 - percent) * (F.col("size") - F.col("head_size"))
    found = found.select(
        "head", "shingle", "component", "node", "size", place.alias("place"), (F.col("total") - place).alias("left"),
        seeks.alias("seeks"), sought.alias("sought"),
    )
    return found.where("seeks OR sought")


def other_candidates(heads: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share an entry but lie in different components.

    Both have been compared with the entry's head, and at most one of them is in its component. The
    two differ from each other where only one of them differs from the head. So if they link, they
    share one of their first differences from it. Near copies of one text have few of these in common,
    however many copies there are.
    """
    members = heads.select("head", "node")
    for end in ("head", "node"):
        own = components.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component"))
        members = members.join(own, end, "left").withColumn(f"{end}_component", F.coalesce(f"{end}_component", end))
    far = F.col("node_component") != F.col("head_component")
    members = stored(members.select("head", "node", F.col("node_component").alias("component"), far.alias("far")), "members")
    members = members.join(members.where("far").select("head").distinct(), "head", "left_semi")
    found = stored(differences(members, sets, percent), "differences")

    def fits(least: Column, size: Column) -> Column:
        return (100 + percent) * least <= (100 - percent) * size

    # Whole components first: most shingles have no two that fit.
    key = ["head", "shingle"]
    bounds = [F.min("place").alias("place"), F.min("left").alias("low"), F.max("left").alias("high"), F.max("size").alias("size")]
    seeking = found.where("seeks").groupBy(*key, "component").agg(F.struct(*bounds).alias("a"))
    sought = found.where("sought").groupBy(*key, F.col("component").alias("other")).agg(F.struct(*bounds).alias("b"))
    apart = F.greatest(F.lit(0), F.col("a.low") - F.col("b.high"), F.col("b.low") - F.col("a.high"))
    across = seeking.join(sought, key).where("component != other")
    across = across.where(fits(F.col("a.place") + F.col("b.place") + apart, F.col("a.size") + F.col("b.size")))
    one = F.struct("node", "place", "left", "size")
    pairs = across.select(*key, "component", "other").join(found.where("seeks").select(*key, "component", one.alias("a")), [*key, "component"])
    pairs = pairs.join(found.where("sought").select(*key, F.col("component").alias("other"), one.alias("b")), [*key, "other"])
    least = F.col("a.place") + F.col("b.place") + F.abs(F.col("a.left") - F.col("b.left"))
    pairs = pairs.where(fits(least, F.col("a.size") + F.col("b.size")))
    return pairs.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()


def similar_document_classes(
    documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4, percent: int = 85
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    ``component_id`` is the smallest key that links lead to, the document's own if it has none.
    Documents with equal sets link, repeated rows too. Rows without a key count as documents but
    never name a class with other members.
    """
    found = stored(document_sets(documents, key, text, width), "document_sets")
    shingles = found.agg(F.sum("n_shingles")).first()[0] or 0
    parts = -(-shingles // SHINGLES_AT_ONCE) or 1
    sets = stored(shared_shingles(documents, text, width, parts, percent).dropDuplicates(["node"]), "shared_sets")
    index = stored(prefix_index(sets, percent), "prefix_index")
    beside = stored(heads(index, percent), "heads")
    first = beside.where("can_link").select(F.col("head").alias("a"), F.col("node").alias("b"))
    links = stored(linked(first, sets, percent), "links")
    rest = other_candidates(beside, connected_components(links), sets, percent)
    links = links.unionByName(stored(linked(rest, sets, percent), "links"))
    components = connected_components(links)
    placed = found.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.where("node IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )

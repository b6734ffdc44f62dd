"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A text, with A to Z lower-cased, is cut into words (runs of characters other than space and
U+0009 to U+000D) and overlapping shingles of ``width`` words. Each of the 64 fingerprint
bits is the majority vote of that bit in the shingles' XXH64 hashes. A text with fewer words
is one shingle; a text without words, or a null text, has fingerprint zero and is linked
like any other.

Documents are linked when their fingerprints differ in at most ``max_distance`` bits, and
links chain into classes.

Every table here grows with the documents, so all joins are merge joins. Files of fingerprints
are small for their rows; Spark would gather them on the driver to broadcast them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.components import connected_components
from sensorium.llm.storage import stored

SEED = 42
SEGMENT_BITS = 32
#: Fingerprints in a bucket that are compared one by one.
CROWDED = 64
VOTES_AT_ONCE = 1 << 16


def simhash(text: str | None, width: int = 3) -> int:
    """The fingerprint as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), VOTES_AT_ONCE):
        part = hashes[start : start + VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of every row."""

    @F.pandas_udf("long")
    def bits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(one, width) for one in batch], dtype="int64")

    return documents.select(F.col(key).alias("doc_id"), bits(F.col(text)).alias("bits"))


def ball(places: Iterable[int], radius: int) -> list[int]:
    """Bits to flip, out of ``places``, to reach every value within ``radius``; the value itself first."""
    places = list(places)
    masks = [sum(1 << place for place in flips) for size in range(radius + 1) for flips in combinations(places, size)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def segment_tables(distinct_bits: DataFrame, radius: int) -> DataFrame:
    """``bits`` and ``bucket``, a segment and a value of it, for every value in the ball around each segment's own."""
    buckets = []
    for segment in range(64 // SEGMENT_BITS):
        low = segment * SEGMENT_BITS
        for mask in ball(range(low, low + SEGMENT_BITS), radius):
            value = F.call_function("shiftrightunsigned", F.col("bits").bitwiseXOR(F.lit(mask).cast("long")), F.lit(low))
            value = value.bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1)) + F.lit(segment << SEGMENT_BITS)
            buckets.append(value)
    return distinct_bits.select("bits", F.explode(F.array(*buckets)).alias("bucket"))


def linked_in_crowds(crowded_bits: DataFrame, max_distance: int) -> DataFrame:
    """Edges between fingerprints of crowded buckets, which are split by the other segments too.

    Every fingerprint is filed under all values in the ball of half the distance around the whole of
    it. Two within the distance share such a value, halfway between them. An entry holds at most as
    many fingerprints as the ball has values, and each links to the smallest one there.
    """
    masks = F.array(*(F.lit(mask).cast("long") for mask in ball(range(64), -(-max_distance // 2))))
    filed = crowded_bits.select("bits", F.explode(masks).alias("mask"))
    filed = filed.select("bits", F.col("bits").bitwiseXOR(F.col("mask")).alias("entry"))
    return filed.select("bits", F.min("bits").over(Window.partitionBy("entry")).alias("found"))


def looked_up(probes: DataFrame, filed: DataFrame) -> DataFrame:
    """What each probe finds in its bucket, without a broadcast.

    Spark sizes the probes as if each fingerprint had one, so it would take dozens of rows for
    each to be few enough for the driver to gather.
    """
    return probes.hint("merge").join(filed, "bucket")


def linked_fingerprints(distinct_bits: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges ``a``, ``b`` whose components are those of all pairs within ``max_distance`` bits.

    Each segment of the fingerprints has a table of its own, by value. Of two fingerprints within the
    distance, some segment differs in at most the distance divided by the number of segments. So each
    fingerprint looks up the small Hamming ball around each of its segments and is compared in full with
    what it finds. A large family of near copies crowds some buckets. Comparing each with each
    there would take the square of its size, so whoever meets a bucket of more than ``CROWDED``
    fingerprints is looked up by all segments together.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    probes = segment_tables(distinct_bits, max_distance * SEGMENT_BITS // 64)
    own = segment_tables(distinct_bits, 0)
    sizes = own.groupBy("bucket").agg(F.count("*").alias("size"))
    # A crowded bucket has one row, without a fingerprint.
    found = F.when(F.col("size") <= CROWDED, F.col("bits")).alias("found")
    filed = own.hint("merge").join(sizes, "bucket").select("bucket", found).distinct()
    met = looked_up(probes, filed).where("found IS NULL OR found < bits")
    distance = F.bit_count(F.col("bits").bitwiseXOR(F.col("found")))
    met = stored(met.where(F.col("found").isNull() | (distance <= max_distance)).select("bits", "found").distinct(), "met")
    in_crowds = linked_in_crowds(met.where("found IS NULL").select("bits"), max_distance)
    links = met.where("found IS NOT NULL").unionByName(in_crowds.where((F.col("bits") != F.col("found")) & (distance <= max_distance)))
    return links.select(F.col("bits").alias("a"), F.col("found").alias("b")).distinct()


def linked_groups(found: DataFrame, first: Column, max_distance: int) -> DataFrame:
    """``bits``, ``first`` and ``component`` of every distinct fingerprint in ``found``.

    ``first`` aggregates the rows that share the fingerprint.
    """
    groups = stored(found.groupBy("bits").agg(first.alias("first")), "groups")
    nodes = connected_components(linked_fingerprints(groups.select("bits"), max_distance))
    return groups.hint("merge").join(nodes.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component")
    )


def near_duplicate_classes(
    documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, max_distance: int = 2
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest key of the class, the document's own if it has no
    near-duplicate. Repeated rows fall into one class. Rows without a key count as documents
    but never name a class with other members.
    """
    found = stored(fingerprints(documents, key, text, width), "fingerprints")
    placed = stored(linked_groups(found, F.min("doc_id"), max_distance), "placed")
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = stored(placed.hint("merge").join(smallest, "component").select("bits", "component_id"), "classes")
    return found.hint("merge").join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_class(
    documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, max_distance: int = 2
) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest key, with all its columns.

    Rows without a key come last in their class. Rows are told apart by key and text, so
    different texts that share a key, or have none, each count in their own class.
    """
    row = F.struct(F.col(key).isNull().alias("keyless"), F.col(key).alias("doc_id"), F.md5(F.col(text)).alias("digest"))
    found = fingerprints(documents.select(row.alias("row"), F.col(text).alias("text")), "row", "text", width)
    found = found.withColumnRenamed("doc_id", "row")
    kept = linked_groups(found, F.min("row"), max_distance).groupBy("component").agg(F.min("first").alias("row")).select("row")
    rows = documents.select(F.struct("*").alias("document"), row.alias("row"))
    return rows.hint("merge").join(stored(kept, "kept"), "row").dropDuplicates(["row"]).select("document.*")

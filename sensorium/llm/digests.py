"""Locality-sensitive digests of texts, and how alike two of them are.

Every window of four bytes gives three triplets that hold its first byte. The triplets are
hashed into 128 buckets. The digest stores for each bucket the quartile its count lies in, and
the text's length on a logarithmic scale. Texts that share most of their content keep most
quartiles, wherever the change is, so the distance of two digests bounds how much they differ.

Equal texts have equal digests. A null text counts as empty. Texts under four bytes have no
window, so their digest is that of the bytes padded with zeros to four.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 128
CHUNK = 1 << 18
#: Places of a triplet's second and third byte after its first.
TRIPLETS = ((1, 2), (1, 3), (2, 3))
WINDOW = 4
#: Distance at which two digests count as wholly unlike: what unrelated texts reach.
FARTHEST = 160


def digest(text: str | None) -> str:
    """66 hex digits: two for the length, then the quartile of four buckets in every two."""
    data = (text or "").encode()
    values = np.frombuffer(data.ljust(WINDOW, b"\0"), dtype=np.uint8)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(values) - WINDOW + 1, CHUNK):
        part = values[start : start + CHUNK + WINDOW - 1].astype(np.uint32)
        starts = len(part) - WINDOW + 1
        first = part[:starts] * np.uint32(0x9E3779B1)
        second, third = part * np.uint32(0x85EBCA77), part * np.uint32(0xC2B2AE3D)
        for salt, (i, j) in enumerate(TRIPLETS):
            mixed = first + second[i : i + starts] + third[j : j + starts] + np.uint32(salt * 0x27D4EB2F)
            mixed ^= mixed >> np.uint32(15)
            mixed *= np.uint32(0x2C1B3C6D)
            counts += np.bincount(mixed >> np.uint32(25), minlength=BUCKETS)
    quartiles = np.searchsorted(np.partition(counts, (31, 63, 95))[[31, 63, 95]], counts, side="left").astype(np.uint8)
    packed = quartiles[0::4] | quartiles[1::4] << 2 | quartiles[2::4] << 4 | quartiles[3::4] << 6
    return f"{min(255, round(8 * np.log2(1 + len(data)))):02x}{packed.tobytes().hex()}"


def likeness(one: str, other: str) -> float:
    """1 for equal digests, down to 0 at a distance of ``FARTHEST`` or more.

    A bucket adds the number of quartiles between its two values, and twice three for opposite
    ends; the lengths add one for every tenth of a doubling over the first half.
    """
    a, b = (np.frombuffer(bytes.fromhex(x), dtype=np.uint8) for x in (one, other))
    apart = sum(np.array([0, 1, 2, 6])[np.abs((a[1:] >> s & 3).astype(int) - (b[1:] >> s & 3))].sum() for s in (0, 2, 4, 6))
    length = max(0, abs(int(a[0]) - int(b[0])) - 4)
    return float(max(0.0, 1 - (apart + length) / FARTHEST))


def in_descending_runs(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``doc_id``, ``text`` and ``own``, cut into partitions that are each sorted by falling key.

    Each partition ends with a copy (``own`` false) of the document that follows its last
    one, so that a task sees every document's successor. The text is shuffled once.
    """
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("place", F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).cast("double"))
    parts = max(2, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = rows.approxQuantile("place", [i / parts for i in range(1, parts)], 0.1 / parts)
    runs = Bucketizer(splits=[-np.inf, *(sorted(set(cuts)) or [0.0]), np.inf], inputCol="place", outputCol="run").transform(rows)
    # One row per run: its highest document ends the run above it, that of the top run ends the lowest.
    tops = dict(runs.groupBy(F.col("run").cast("int")).agg(F.max("place")).orderBy("run").collect())
    above = dict(zip(tops, [*list(tops)[1:], *list(tops)[:1]], strict=True))
    run_top, run_above = (F.array(*(F.lit(of.get(i)).cast(kind) for i in range(parts + 1))) for of, kind in ((tops, "double"), (above, "int")))
    run = F.col("run").cast("int")
    copies = F.when(F.get(run_top, run) == F.col("place"), F.array(run, -1 - F.get(run_above, run))).otherwise(F.array(run))
    copied = runs.select("doc_id", "text", F.explode(copies).alias("run"))
    copied = copied.select("doc_id", "text", (F.col("run") >= 0).alias("own"), F.greatest("run", -1 - F.col("run")).alias("run"))
    return copied.repartition(parts, "run").sortWithinPartitions("run", F.desc("own"), F.desc_nulls_last("doc_id"), "text")


def replace_tail(text: str, other: str) -> str:
    """``text`` with its last third replaced by as many characters from the start of ``other``, or all it has."""
    third = len(text) // 3
    return text[: len(text) - third] + other[:third]


def compare_with_edits(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Digest of every document, and how alike it is to an edited copy and to the next document.

    The next document is the one with the next smaller key, and for the smallest key the one with
    the largest; rows that repeat a key follow each other by text. The edited copy is that of
    ``replace_tail`` with the next document's text.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            found = []
            for doc_id, content, own in zip(batch["doc_id"], batch["text"], batch["own"], strict=True):
                this = doc_id, content, own, digest(content)
                if last is not None and last[2]:
                    edited = replace_tail(last[1], content)
                    print_of_edited = digest(edited)
                    found.append(
                        (
                            last[0],
                            len(last[1]),
                            hashlib.sha256(edited.encode()).hexdigest(),
                            last[3],
                            print_of_edited,
                            likeness(last[3], print_of_edited),
                            likeness(last[3], this[3]),
                        )
                    )
                last = this
            yield pd.DataFrame(found, columns=fields).astype({"doc_id": "Int64"})

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double"
    )
    fields = [field.split()[0] for field in schema.split(",")]
    return in_descending_runs(documents, key, text).mapInPandas(compare, schema)

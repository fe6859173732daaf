"""Fingerprints of texts from the phrases of a Lempel-Ziv parse.

A text is read into phrases, each one the longest phrase seen so far plus one
byte. Texts that would compress well together share phrases, so the overlap of
their phrase sets measures a compression-like likeness. A fingerprint keeps the
smallest phrase hash of each of 256 bins, cut to one byte, which is enough to
estimate that overlap.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelkit.llm.documents import read_documents, scan_partitions

BINS = 256
#: A parse starts a new dictionary at this many phrases, so a very long text needs bounded memory. All its phrases count.
DICTIONARY = 1 << 18


class Phrases:
    """A Lempel-Ziv parse that can be copied and continued in two ways."""

    def __init__(self) -> None:
        self.seen: set[bytes] = set()
        self.open = b""
        self.least = np.full(BINS, 1 << 32, np.uint64)

    def copy(self) -> Phrases:
        twin = Phrases()
        twin.seen, twin.open, twin.least = self.seen.copy(), self.open, self.least.copy()
        return twin

    def read(self, data: bytes) -> Phrases:
        """Go on with the parse. The phrase that the data ends in stays open."""
        data = self.open + data
        seen, add, start, end, size = self.seen, self.seen.add, 0, len(data), 4
        while start < end:
            # Every beginning of a phrase is a phrase: look around the last length for the shortest new one.
            size = min(size, end - start)
            phrase = data[start : start + size]
            while phrase in seen and start + size < end:
                size += 1
                phrase = data[start : start + size]
            if phrase in seen:
                break
            while size > 1 and (shorter := data[start : start + size - 1]) not in seen:
                size -= 1
                phrase = shorter
            add(phrase)
            start += size
            if len(seen) >= DICTIONARY:
                self.settle()
                seen, add = self.seen, self.seen.add
        self.open = data[start:]
        return self

    def settle(self) -> None:
        """Move the hashes of the phrases so far into the bins and start a new dictionary."""
        if self.seen:
            mixed = np.fromiter(map(crc32, self.seen), np.uint64, len(self.seen))
            mixed = (mixed + np.uint64(0x9E3779B9)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            bins, hashes = (mixed >> np.uint64(56)).astype(np.intp), (mixed >> np.uint64(24)) & np.uint64(0xFFFFFFFF)
            np.minimum.at(self.least, bins, hashes)
        self.seen = set()

    def signature(self) -> np.ndarray:
        """One byte for each bin: 0 where it has no phrase, else 1 to 255."""
        if self.open:
            self.seen.add(self.open)
        self.settle()
        empty = self.least == 1 << 32
        return np.where(empty, 0, self.least % np.uint64(255) + np.uint64(1)).astype(np.uint8)


def signature(text: str) -> np.ndarray:
    """The signature of a whole text; an empty text has no phrases."""
    return Phrases().read(text.encode()).signature()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, 0 to 1; 1 for two texts without phrases."""
    used = np.count_nonzero(a | b)
    if not used:
        return 1.0
    same = np.count_nonzero((a == b) & (a > 0)) / used
    return float(max(0.0, (same - 1 / 255) / (1 - 1 / 255)))


def as_text(signature: np.ndarray) -> str:
    return base64.b64encode(signature.tobytes()).decode()


def beside_next(docs: DataFrame) -> DataFrame:
    """Lay documents out by descending doc_id so that each row is followed by the next one.

    Column ``range`` numbers contiguous ranges of ids. The first row of each
    range is copied to the end of the range before it (the very first row to
    the end of the last range), marked ``guest``. Texts are shuffled once; the
    submitting program only sees one id for each range.
    """
    tasks = scan_partitions(docs)
    ids = docs.select(F.col("doc_id").cast("double").alias("id"))
    cuts = ids.agg(F.percentile_approx("id", [i / (4 * tasks) for i in range(1, 4 * tasks)], 100_000)).first()[0] or []
    bounds = [-math.inf, *sorted({c for c in cuts if c is not None}), math.inf]
    ranges = Bucketizer(splits=bounds if len(bounds) > 2 else [-math.inf, 0.0, math.inf], inputCol="id", outputCol="range")
    placed = ranges.transform(docs.withColumn("id", F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf)))).drop("id")
    firsts = [tuple(r) for r in placed.groupBy("range").agg(F.max("doc_id")).orderBy(F.desc("range")).collect() if r[1] is not None]
    hosts = docs.sparkSession.createDataFrame(
        [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)], "first long, host double")
    own, guest = (F.struct(F.col(at).alias("range"), F.lit(is_guest).alias("guest")) for at, is_guest in (("range", False), ("host", True)))
    places = F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, guest))
    return (
        placed.join(F.broadcast(hosts), F.col("doc_id") == F.col("first"), "left")
        .select("doc_id", "text", F.inline(places))
        .repartition(tasks, "range")
        .sortWithinPartitions("range", "guest", F.desc_nulls_last("doc_id"), "text")
    )


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited form, and compare it with that form and with the next text.

    The edited form replaces the last half of the characters (rounded down) by
    as many from the start of the next document in descending doc_id; the last
    document is followed by the first. A null text counts as empty. Rows with
    equal ids follow each other by text, rows without an id come last. Returns
    doc_id, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited
    and near_next.
    """
    schema = StructType([docs.schema["doc_id"]]).add("n_chars", "long").add("edited_text", "string").add(
        "fingerprint", "string").add("edited_fingerprint", "string").add("near_edited", "double").add("near_next", "double")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row before: range, id, text, parse of its first half, signature
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                doc_id, text, place, guest = (batch.column(c)[i].as_py() for c in ("doc_id", "text", "range", "guest"))
                text = text or ""
                if last and last[0] != place:
                    rows.append(row(*last[1:], "", signature("")))
                    last = None
                kept = len(text) - len(text) // 2
                half = Phrases().read(text[:kept].encode())
                whole = half.copy().read(text[kept:].encode()).signature()
                if last:
                    rows.append(row(*last[1:], text, whole))
                last = None if guest else (place, doc_id, text, half, whole)
            yield pa.RecordBatch.from_pylist(rows, schema=fields)
        if last:
            yield pa.RecordBatch.from_pylist([row(*last[1:], "", signature(""))], schema=fields)

    def row(doc_id: int, text: str, half: Phrases, whole: np.ndarray, following: str, next_whole: np.ndarray) -> dict:
        tail = following[: len(text) // 2]
        edited = half.read(tail.encode()).signature()
        return {
            "doc_id": doc_id, "n_chars": len(text), "edited_text": text[: len(text) - len(text) // 2] + tail,
            "fingerprint": as_text(whole), "edited_fingerprint": as_text(edited),
            "near_edited": likeness(whole, edited), "near_next": likeness(whole, next_whole),
        }

    fields = to_arrow_schema(schema)
    return beside_next(docs).mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and its edited form.

    One row per document: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next.
    """
    return with_fingerprints(read_documents(spark, root)).select(
        "doc_id", "n_chars", F.sha2(F.encode("edited_text", "UTF-8"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next")

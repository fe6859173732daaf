"""Link vectors of one label that point in nearly the same direction.

Filters are caps around random directions; each direction joins one code word
of every part of the vector's coordinates, so few code words give very many
directions, and those that a vector exceeds are listed part by part. Vectors
meet where they lie in one cap. There, their random sign bits tell which are
close enough to look at, and these form clusters. Within each cluster the
vectors themselves are compared, so no link below the limit is reported.

The caps' size is calibrated: of sampled pairs exactly at the limit, all but
``MISSED`` share a cap. Every vector is turned ``TURNS`` ways and listed anew, so
that about one pair in 160,000 at the limit is missed. Closer pairs share more caps.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.documents import saved
from panelkit.sources.io import dataset_path

MISSED, TURNS = 0.05, 4
#: Directions for each vector of the largest label; a cap then holds a few unrelated vectors.
DIRECTIONS_A_VECTOR = 2
#: A group of more vectors is compared in parts, each pair of parts in a task of its own.
BLOCK = 2048
SIGN_WORDS = 4


class Caps:
    """Random directions for vectors of one length, and how close to one a vector must be to lie in its cap."""

    def __init__(self, length: int, vectors: int, limit: float):
        rng = np.random.default_rng(length)
        wanted = max(256, DIRECTIONS_A_VECTOR * vectors)
        parts = min(length, max(2, math.ceil(math.log(wanted, 512))))
        self.codes = math.ceil(wanted ** (1 / parts))
        self.turns = [np.linalg.qr(rng.normal(size=(length, length)))[0] for _ in range(TURNS)]
        ends = np.linspace(0, length, parts + 1).astype(int)
        self.parts = list(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True))
        self.books = [book / np.linalg.norm(book, axis=1, keepdims=True) for book in (rng.normal(size=(self.codes, b - a)) for a, b in self.parts)]
        self.planes = rng.normal(size=(length, 64 * SIGN_WORDS))
        differ = math.acos(limit) / math.pi  # share of sign bits that differ at the limit
        self.most_bits = 64 * SIGN_WORDS * differ + 6 * math.sqrt(64 * SIGN_WORDS * differ * (1 - differ))
        one, other = self.at_limit(rng, length, limit)
        self.least = math.sqrt(parts)
        while self.shared(one, other) < 1 - MISSED:
            self.least -= 0.01

    @staticmethod
    def at_limit(rng: np.random.Generator, length: int, limit: float, pairs: int = 2000) -> tuple[np.ndarray, np.ndarray]:
        x, y = rng.normal(size=(2, pairs, length))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        y -= (x * y).sum(axis=1, keepdims=True) * x
        size = np.linalg.norm(y, axis=1, keepdims=True)
        return x, limit * x + math.sqrt(1 - limit**2) * y / np.where(size > 1e-9, size, np.inf)

    def shared(self, one: np.ndarray, other: np.ndarray) -> float:
        """The share of pairs that lie in a cap together, turned one way."""
        found = [rows * self.codes ** len(self.parts) + caps for rows, caps in (self.decode(units @ self.turns[0]) for units in (one, other))]
        return len(np.unique(np.intersect1d(*found) // self.codes ** len(self.parts))) / len(one)

    def listed(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every cap that each unit vector lies in, turned all ways: its row and the cap's number."""
        found = [self.decode(units @ turn) for turn in self.turns]
        return np.concatenate([rows for rows, _ in found]), np.concatenate([caps + i * self.codes ** len(self.parts) for i, (_, caps) in enumerate(found)])

    def decode(self, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = [turned[:, a:b] @ book.T for (a, b), book in zip(self.parts, self.books, strict=True)]
        best = [s.max(axis=1) for s in scores]
        rows, caps, reached = np.arange(len(turned)), np.zeros(len(turned), np.int64), np.zeros(len(turned))
        for part, score in enumerate(scores):
            total = reached[:, None] + score[rows]
            later = sum(best[part + 1 :], np.zeros(len(turned)))[rows]
            kept, code = np.nonzero(total + later[:, None] >= self.least)
            rows, caps, reached = rows[kept], caps[kept] * self.codes + code, total[kept, code]
        return rows, caps

    def signs(self, units: np.ndarray) -> np.ndarray:
        return np.packbits(units @ self.planes > 0, axis=1).view(np.int64)


def unit_vectors(column: pa.ListArray, length: int) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def in_caps(vectors: DataFrame, limit: float) -> DataFrame:
    """A row for each cap that a vector lies in: label, length, cap, id and its sign bits."""
    sizes = vectors.groupBy("label", "length").count().groupBy("length").agg(F.max("count")).collect()
    shared = vectors.sparkSession.sparkContext.broadcast({length: Caps(length, n, limit) for length, n in sizes})
    signs = [f"signs{i}" for i in range(SIGN_WORDS)]
    found = vectors.select("label", "length", "id", "embedding")
    schema = found.select("label", "length", F.lit(0).cast("long").alias("cap"), "id", *(F.lit(0).cast("long").alias(s) for s in signs)).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in pc.unique(batch["length"]).to_pylist():
                same = batch.filter(pc.equal(batch["length"], length))
                for start in range(0, same.num_rows, 500):
                    part = same.slice(start, 500)
                    units = unit_vectors(part["embedding"], length)
                    rows, caps = shared.value[length].listed(units)
                    bits = shared.value[length].signs(units)[rows]
                    at = pa.array(rows)
                    yield pa.RecordBatch.from_arrays(
                        [part["label"].take(at), part["length"].take(at), pa.array(caps), part["id"].take(at), *(pa.array(bits[:, i].copy()) for i in range(SIGN_WORDS))],
                        names=schema.names)

    return found.mapInArrow(decode, schema).withColumn("most_bits", F.element_at(
        F.create_map(*(F.lit(x) for length, _ in sizes for x in (length, shared.value[length].most_bits))), F.col("length")) if sizes else F.lit(0.0))


def compared(rows: DataFrame, group: list[str], compare: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``compare`` to the rows of each group, which come with ``part`` and ``low`` and ``high``.

    A group of more than ``BLOCK`` rows is dealt into parts, and each two parts
    (numbered low and high, or one part alone) are compared together.
    """
    large = rows.groupBy(*group).count().where(F.col("count") > BLOCK).select(*group, F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))
    dealt = rows.join(large, group, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    keys = [*group, "low", "high"]
    dealt = dealt.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("parts", "other")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, new]).combine_chunks() if held else new
            changes = reduce(pc.or_, (pc.not_equal(held[k][1:], held[k][:-1]) for k in keys)).to_numpy() if held.num_rows > 1 else np.empty(0, bool)
            starts = [0, *(np.flatnonzero(changes) + 1).tolist()]
            for start, end in zip(starts[:-1], starts[1:], strict=True):
                if end - start > 1 and (found := compare(held.slice(start, end - start))):
                    yield found
            held = held.slice(starts[-1])
        if held and held.num_rows > 1 and (found := compare(held)):
            yield found

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(each, schema)


def smallest_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches by links."""
    while True:
        low = np.minimum(ids, np.where(linked, ids, np.iinfo(np.int64).max).min(axis=1))
        if (low == ids).all():
            return ids
        ids = low


def near_signs(rows: pa.Table) -> pa.RecordBatch | None:
    """Links (a, b) that join all vectors of a cap whose sign bits are alike."""
    ids, linked = rows["id"].to_numpy(), 0
    for i in range(SIGN_WORDS):
        signs = rows[f"signs{i}"].to_numpy().view(np.uint64)
        linked = linked + np.bitwise_count(signs[:, None] ^ signs).astype(np.int32)
    linked = linked <= rows["most_bits"][0].as_py()
    if linked.sum() == len(ids):
        return None
    low = smallest_reachable(linked, ids)
    return pa.RecordBatch.from_arrays([pa.array(ids[low < ids]), pa.array(low[low < ids])], names=["a", "b"])


def exact_links(limit: float) -> Callable[[pa.Table], pa.RecordBatch]:
    """For each vector of a cluster, how many rows it links to, and the smallest id it reaches among those at hand."""
    def compare(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        units = unit_vectors(rows["embedding"].chunk(0), rows["length"][0].as_py())
        ids, part = rows["id"].to_numpy(), rows["part"].to_numpy()
        linked = units @ units.T >= limit
        np.fill_diagonal(linked, False)
        low = smallest_reachable(linked, ids)
        if part.min() < part.max():  # links within a part are counted where it is alone
            linked &= part[:, None] != part
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(low), pa.array(linked @ rows["copies"].to_numpy())], names=["id", "low", "links"])

    return compare


def near_vectors(vectors: DataFrame, limit: float = 0.93) -> DataFrame:
    """Classes of vectors of equal ``label`` whose cosine is at least ``limit``.

    Reads vec_id, embedding and label. Returns a row for each row: vec_id,
    n_links (other rows linked directly), component_id (the smallest vec_id
    that links lead to) and kept (whether that is its own). Vectors that are null, empty or zero, or
    hold null or non-finite components, link with nothing; nor do rows without
    a label, or vectors of different lengths. Equal vectors are one until the end.
    """
    given = vectors.select("vec_id", "embedding", "label")
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = given.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
    distinct = saved(rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).withColumn("length", F.size("embedding")), "distinct-vectors")
    caps = saved(in_caps(distinct, limit), "vectors-in-caps")
    clusters = connected_components(compared(caps, ["label", "length", "cap"], near_signs, "a long, b long"))
    clusters = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    members = saved(distinct.join(clusters, distinct["id"] == clusters["node"]).select("root", "id", "length", "copies", "embedding"), "vector-clusters")
    links = saved(compared(members, ["root"], exact_links(limit), "id long, low long, links long"), "vector-links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.join(counts, "id", "left").join(components, F.col("id") == F.col("node"), "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return given.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_classes(spark: SparkSession, root: str) -> DataFrame:
    """The classes of near vectors in the ``embeddings`` table."""
    return near_vectors(spark.read.parquet(dataset_path(root, "embeddings")))

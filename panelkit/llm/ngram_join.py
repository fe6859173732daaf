"""Link documents that share most of their five-word shingles, without losing a link.

Documents with equal shingle sets are one node. A first shuffle by shingle finds
the shingles that several nodes hold; a node needs three quarters of its own
among them to have any partner. The nodes left are sorted so that similar ones
stand together and are cut into groups. A token-group matrix records which
shingles each group holds. A node visits a group only if one of its rarest
shingles is there, and the group is opened only if its union of shingles could
cover enough of the node's. Inside, overlaps are counted exactly.

Shingles are 64-bit hashes, packed into arrays of thousands for the shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.llm.components import connected_components
from panelkit.llm.documents import read_documents, saved, scan_partitions
from panelkit.llm.pieces import grouped

WORDS = 5
#: Two sets are linked from 75 common members for 100 of their union.
PERCENT = 75
#: Nodes in a group: what one task holds at once when it opens a group.
GROUP = 2048

U64 = np.uint64


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> U64(27))) * U64(0x94D049BB133111EB)
    return values ^ (values >> U64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles. Letters A to Z count as lower case, words end at ASCII white space.

    A text of fewer than five words is one shingle; without words there is none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), U64, len(words))
    width = min(WORDS, len(words))
    if not width:
        return hashes
    count = len(words) - width + 1
    joined = np.full(count, width, U64)
    for i in range(width):
        joined = (joined ^ hashes[i : i + count]) * U64(0x9E3779B97F4A7C15)
        joined ^= joined >> U64(32)
    return np.unique(mixed(joined))


def node_of(tokens: np.ndarray) -> int | None:
    """A number for a shingle set, equal for equal sets."""
    if not len(tokens):
        return None
    return int(mixed(np.array([mixed(tokens ^ U64(0xA5A5A5A5A5A5A5A5)).sum() + U64(len(tokens))], U64)).view(np.int64)[0])


def least_overlap(size: np.ndarray | int) -> np.ndarray | int:
    """Common shingles that a set of this size needs with any partner."""
    return (PERCENT * size + 99) // 100


def packed(key: str, parts: int, keys: np.ndarray, columns: dict[str, np.ndarray], **fixed: int) -> Iterator[pa.RecordBatch]:
    """Rows of byte strings: one for each value of ``keys`` modulo ``parts`` that occurs."""
    place = (keys.view(U64) % U64(parts)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    place = place[order]
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    ends = [*starts[1:].tolist(), len(place)]
    cut = {name: (values := column[order], [values[a:b].tobytes() for a, b in zip(starts.tolist(), ends, strict=True)])[1] for name, column in columns.items()}
    row = {key: pa.array(place[starts], pa.int32())} | {n: pa.array([v] * len(starts), pa.int32()) for n, v in fixed.items()}
    yield pa.RecordBatch.from_pydict(row | {name: pa.array(v, pa.binary()) for name, v in cut.items()})


def unpacked(batches: Iterator[pa.RecordBatch], key: str, types: dict[str, type]) -> Iterator[tuple[int, dict[int, dict[str, np.ndarray]]]]:
    """For each key of rows sorted by it: its arrays, by the rows' kind. Callers take arrays out, so that each is freed after its use."""
    current, held = None, {}

    def joined() -> dict[int, dict[str, np.ndarray]]:
        pa.default_memory_pool().release_unused()
        arrays: dict[int, dict[str, np.ndarray]] = {}
        while held:
            kind, columns = held.popitem()
            arrays[kind] = {n: np.frombuffer(b"".join(columns.pop(n)), types[n]) for n in types}
        return arrays

    for batch in batches:
        for at in range(batch.num_rows):
            row = {n: batch.column(n)[at].as_py() for n in (key, "kind", *types)}
            if row[key] != current:
                if held:
                    yield current, joined()
                current = row[key]
            columns = held.setdefault(row["kind"], {n: [] for n in types})
            for name in types:
                columns[name].append(row[name])
    if held:
        yield current, joined()


SIZE, TOKEN = 0, 1


def document_nodes(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and node of every document; node is null without shingles."""
    schema = StructType([docs.schema["doc_id"]]).add("n_shingles", "long").add("node", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), node_of(s)) for s in (shingles(t.as_py()) for t in batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in sets], pa.int64()), pa.array([x for _, x in sets], pa.int64())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(count, schema)


def nodes_with_partners(docs: DataFrame) -> DataFrame:
    """Nodes that share enough shingles with other nodes to have a partner: node, size, tokens.

    ``tokens`` holds the shared ones, rarest first (by powers of two of the
    number of nodes that have them, then by hash).
    """
    parts = 4 * scan_partitions(docs)  # a task holds all shingles of one part

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in grouped(batch.column("text").to_pylist()):
                sets = {node_of(s): s for s in map(shingles, texts)}
                sets.pop(None, None)
                if not sets:
                    continue
                nodes = np.fromiter(sets, np.int64, len(sets))
                sizes = np.fromiter(map(len, sets.values()), np.int64, len(sets))
                tokens = np.concatenate(list(sets.values()))
                yield from packed("part", parts, nodes, {"nodes": nodes, "tokens": sizes}, kind=SIZE)
                yield from packed("part", parts, tokens, {"nodes": np.repeat(nodes, sizes), "tokens": tokens}, kind=TOKEN)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held in unpacked(batches, "part", {"nodes": np.int64, "tokens": U64}):
            if SIZE in held:
                nodes, sizes = (held[SIZE].pop(n) for n in ("nodes", "tokens"))
                yield from packed("part", parts, nodes, {"nodes": nodes, "tokens": sizes, "rarity": np.zeros(len(nodes), np.uint8)}, kind=SIZE)
            if TOKEN not in held:
                continue
            nodes, tokens = (held[TOKEN].pop(n) for n in ("nodes", "tokens"))
            order = np.argsort(tokens)
            nodes, tokens = nodes[order], tokens[order]
            again = tokens[1:] == tokens[:-1]
            again = np.concatenate([again, [False]]) | np.concatenate([[False], again])
            nodes, tokens = nodes[again], tokens[again]
            del order, again
            order = np.lexsort((nodes, tokens))
            nodes, tokens = nodes[order], tokens[order]
            fresh = np.concatenate([[True], (tokens[1:] != tokens[:-1]) | (nodes[1:] != nodes[:-1])])[: len(tokens)]
            nodes, tokens = nodes[fresh], tokens[fresh]
            _, which, counts = np.unique(tokens, return_inverse=True, return_counts=True)
            holders = counts[which]
            nodes, tokens, holders = (x[holders > 1] for x in (nodes, tokens, holders))
            if len(nodes):
                yield from packed("part", parts, nodes, {"nodes": nodes, "tokens": tokens, "rarity": np.log2(holders).astype(np.uint8)}, kind=TOKEN)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held in unpacked(batches, "part", {"nodes": np.int64, "tokens": U64, "rarity": np.uint8}):
            if TOKEN not in held:
                continue
            known, first = np.unique(held[SIZE]["nodes"], return_index=True)
            sizes = held[SIZE]["tokens"][first].astype(np.int64)
            nodes, tokens, rarity = (held[TOKEN].pop(n) for n in ("nodes", "tokens", "rarity"))
            order = np.lexsort((tokens, rarity, nodes))
            nodes, tokens = nodes[order], tokens[order]
            del order, rarity
            starts = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
            ends = np.append(starts[1:], len(nodes))
            sizes = sizes[np.searchsorted(known, nodes[starts])]
            enough = ends - starts >= least_overlap(sizes)
            rows = zip(starts[enough].tolist(), ends[enough].tolist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[starts[enough]]), pa.array(sizes[enough]), pa.array([tokens[a:b].tobytes() for a, b in rows], pa.binary())],
                names=["node", "size", "tokens"])

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition(parts, "part").sortWithinPartitions("part")

    postings = docs.select("text").mapInArrow(spread, "part int, kind int, nodes binary, tokens binary")
    common = dealt(postings).mapInArrow(shared, "part int, kind int, nodes binary, tokens binary, rarity binary")
    return dealt(common).mapInArrow(gather, "node long, size long, tokens binary")


def grouped_nodes(nodes: DataFrame) -> DataFrame:
    """Put similar nodes into groups of at most GROUP: adds ``group``.

    Nodes are sorted by the smallest of three different hashes of their
    shingles, which similar sets mostly share, and cut into consecutive groups.
    """

    def sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(t.as_py(), U64) for t in batch.column("tokens")]
            lows = [pa.array([int(mixed(s ^ U64(seed)).min() >> U64(1)) for s in sets], pa.int64()) for seed in (1, 2, 3)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lows], names=[*batch.schema.names, "low1", "low2", "low3"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), 0
        for batch in batches:
            places = pa.array(seen + np.arange(batch.num_rows))
            seen += batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array([part] * batch.num_rows, pa.int32()), places, *batch.columns], names=["part", "place", *batch.schema.names])

    lows = ["low1", "low2", "low3"]
    keyed = saved(nodes.mapInArrow(sort_keys, "node long, size long, tokens binary, low1 long, low2 long, low3 long"), "shingle-nodes")
    ordered = keyed.repartitionByRange(scan_partitions(keyed), *lows).sortWithinPartitions(*lows, "node").drop(*lows)
    ordered = saved(ordered.mapInArrow(number, "part int, place long, node long, size long, tokens binary"), "sorted-nodes")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each partition
    starts = ordered.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    group = F.floor((F.col("start") + F.col("place")) / GROUP)
    return ordered.join(starts, "part").select(group.alias("group"), "node", "size", "tokens")


def visits(members: DataFrame) -> DataFrame:
    """Which groups a node has to visit: node, group. A pair of groups is visited from one side only.

    Two linked sets share one of the rarest shingles of each: leaving those out,
    what remains is too little for a link. Only these enter the matrix.
    """

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, node, size, tokens in zip(*(batch.column(c).to_pylist() for c in ("group", "node", "size", "tokens")), strict=True):
                found = np.frombuffer(tokens, np.int64)
                found = found[: len(found) - least_overlap(size) + 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.full(len(found), group)), pa.array(np.full(len(found), node))], names=["token", "group", "node"])

    tokens = saved(members.mapInArrow(rarest, "token long, group long, node long"), "rarest-shingles")
    matrix = tokens.select("token", F.col("group").alias("other")).distinct()
    return tokens.join(matrix, "token").where("other < group").select("node", F.col("other").alias("group")).distinct()


class OpenGroup:
    """The members of one group, with an index from each shingle of their union to its holders."""

    def __init__(self, nodes: list[int], sizes: list[int], sets: list[np.ndarray]):
        self.nodes, self.sizes = np.array(nodes), np.array(sizes)
        tokens = np.concatenate(sets)
        holders = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(tokens)
        self.holders = holders[order]
        self.union, self.starts, self.counts = np.unique(tokens[order], return_index=True, return_counts=True)
        self.label = np.arange(len(sets))
        for i, (size, tokens) in enumerate(zip(sizes, sets, strict=True)):
            near = np.unique(self.label[self.linked(size, tokens)])
            if len(near) > 1:
                self.label[np.isin(self.label, near)] = self.label[i]

    def linked(self, size: int, tokens: np.ndarray) -> np.ndarray:
        """Members whose similarity to a set reaches PERCENT."""
        at = np.minimum(np.searchsorted(self.union, tokens), len(self.union) - 1)
        at = at[self.union[at] == tokens]
        if len(at) < least_overlap(size):
            return np.empty(0, np.int64)
        counts = self.counts[at]
        ends = np.cumsum(counts)
        spots = np.arange(ends[-1]) + np.repeat(self.starts[at] - (ends - counts), counts)
        common = np.bincount(self.holders[spots], minlength=len(self.nodes))
        return np.flatnonzero(100 * common >= PERCENT * (size + self.sizes - common))


def links(docs: DataFrame) -> DataFrame:
    """Links that connect exactly the nodes that similar pairs connect: a, b."""
    members = grouped_nodes(nodes_with_partners(docs))
    guests = visits(members).join(members.drop("group"), "node").select("group", F.lit(1).alias("guest"), "node", "size", "tokens")
    all_rows = members.select("group", F.lit(0).alias("guest"), "node", "size", "tokens").unionByName(guests)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own, opened = None, [], None

        def inside() -> pa.RecordBatch:
            return batch_of(opened.nodes, opened.nodes[opened.label])

        for batch in batches:
            found = []
            for row in batch.to_pylist():
                tokens = np.frombuffer(row["tokens"], U64)
                if (row["group"] != current or row["guest"]) and own:
                    opened = OpenGroup(*map(list, zip(*own, strict=True)))
                    own = []
                    yield inside()
                current = row["group"]
                if not row["guest"]:
                    own.append((row["node"], row["size"], tokens))
                    continue
                near = opened.nodes[np.unique(opened.label[opened.linked(row["size"], tokens)])]
                found += [(row["node"], other) for other in near.tolist()]
            if found:
                yield batch_of(*map(np.array, zip(*found, strict=True)))
        if own:
            opened = OpenGroup(*map(list, zip(*own, strict=True)))
            yield inside()

    def batch_of(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    dealt = all_rows.repartition(2 * scan_partitions(members), "group").sortWithinPartitions("group", "guest", "node")
    return dealt.mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """The class of every document under links of similarity: doc_id, n_shingles, component_id.

    component_id is the smallest doc_id that links reach, the document's own
    included. A document without words has no shingles and no links; repeated
    rows belong together.
    """
    nodes = saved(document_nodes(docs), "document-nodes")
    roots = connected_components(links(docs))
    placed = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return placed.join(lowest, "root", "left").select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents: doc_id, n_shingles, component_id."""
    return similar_documents(read_documents(spark, root))

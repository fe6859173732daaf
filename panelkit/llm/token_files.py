"""Token ids of a corpus as ORC files that can be read stripe by stripe.

ORC stores the ids run-length encoded. Its row indexes and Bloom filters on
the document id let a reader skip stripes and row groups that cannot hold a
wanted document. Files are in ascending order of document id.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from panelkit.llm.bpe import vocabulary_path
from panelkit.llm.documents import read_documents, scan_partitions, shared_folder
from panelkit.llm.pieces import PieceCache, grouped

END_OF_DOCUMENT = 0
#: A piece with one space before it and no white space after it. In a row, such pieces get the same ids as alone.
PLAIN = re.compile(r" \S(?:.*\S)?", re.DOTALL)
#: Plain pieces in one string, and strings or other pieces in one call of the library.
PIECES_JOINED, STRINGS_A_CALL = 50, 20
#: Pieces that a Python worker keeps; each takes some 200 bytes.
PIECES_KEPT = 800_000


def piece_encoder(tokenizer) -> Callable[[list[str]], list[bytes]]:
    """Ids of each piece from a ``tokenizers`` tokenizer, as little-endian 32-bit integers.

    The library spends most of its time on each string it is given, so plain
    pieces are joined and their ids cut apart again by the bytes that each id
    stands for. Where these don't add up to the pieces, each is encoded alone.
    """
    sizes = np.zeros(1 + max(tokenizer.get_vocab().values()), np.int64)
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        sizes[i] = len(token)  # a byte-level vocabulary has a character for each byte

    def alone(pieces: list[str]) -> Iterator[np.ndarray]:
        for start in range(0, len(pieces), STRINGS_A_CALL):
            for found in tokenizer.encode_batch_fast(pieces[start : start + STRINGS_A_CALL], add_special_tokens=False):
                yield np.array(found.ids, "<u4")

    def in_rows(pieces: list[str]) -> Iterator[bytes]:
        rows = [pieces[i : i + PIECES_JOINED] for i in range(0, len(pieces), PIECES_JOINED)]
        for row, ids in zip(rows, alone(["".join(row) for row in rows]), strict=True):
            ends, upto = np.cumsum(list(map(len, map(str.encode, row)))), np.cumsum(sizes[ids])
            last = np.searchsorted(upto, ends)
            if len(ids) and upto[-1] == ends[-1] and (upto[last] == ends).all():
                data, cuts = ids.tobytes(), (4 * last + 4).tolist()
                yield from map(data.__getitem__, map(slice, [0, *cuts[:-1]], cuts))
            else:
                yield from map(np.ndarray.tobytes, alone(row))

    def encode(pieces: list[str]) -> list[bytes]:
        plain = [PLAIN.fullmatch(piece) is not None for piece in pieces]
        joined = in_rows(list(compress(pieces, plain)))
        others = map(np.ndarray.tobytes, alone([piece for piece, is_plain in zip(pieces, plain, strict=True) if not is_plain]))
        return [next(joined if is_plain else others) for is_plain in plain]

    return encode


@functools.lru_cache(maxsize=1)
def piece_cache(run: str, vocabulary: str) -> PieceCache:
    """The pieces that a Python worker knows; it keeps them from one task of a run to the next, since rare words are spread over all tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return PieceCache(piece_encoder(tokenizer), [t.content for t in tokenizer.get_added_tokens_decoder().values()], PIECES_KEPT)


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode each text with the ``tokenizers`` library and write its ids, ``end_id`` last, as ORC.

    Rows are doc_id, token_ids and file_number, which ascends with doc_id. A
    null text counts as empty and gives the end id alone. ``vocabulary`` is a
    path on the submitting machine.
    """
    with open(vocabulary or vocabulary_path(), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange(scan_partitions(docs), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    schema = StructType([docs.schema["doc_id"], StructField("token_ids", ArrayType(IntegerType()))])
    run = uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, end = piece_cache(run, shared.value), end_id.to_bytes(4, "little")
        for batch in batches:
            start = 0
            for texts in grouped(batch.column("text").to_pylist()):
                ids = cache.encode(texts)
                offsets = [0]
                for one in ids:
                    offsets.append(offsets[-1] + len(one) // 4 + 1)
                flat = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(end.join([*ids, b""]))])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(texts)), lists], names=schema.names)
                start += len(texts)

    (
        ordered.mapInArrow(encode, schema)
        .withColumn("file_number", F.spark_partition_id())
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", "10000")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows: doc_id, token_ids, file_number."""
    return spark.read.orc(path)


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document stands in the stream of all ids, read from the files.

    One row per document: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32 (of its ids as little-endian 32-bit integers).
    Repeated document ids keep one row each. Only a count per file is summed in
    one place; documents are numbered within their file.
    """
    tokens = read_token_files(spark, path)
    schema = StructType([*(tokens.schema[c] for c in ("doc_id", "file_number"))]).add("n_tokens", "long").add("ids_crc32", "long")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            ids = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
            ends = [4 * x for x in lists.offsets.to_pylist()]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            sizes = [(b - a) // 4 for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("file_number"), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                names=schema.names)

    rows = tokens.mapInArrow(digest, schema)
    earlier = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    files = tokens.groupBy("file_number").agg(F.sum(F.size("token_ids").cast("long")).alias("_ids"))
    files = files.select("file_number", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_first"))
    within = Window.partitionBy("file_number").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(files, "file_number").select(
        "doc_id",
        (F.col("_first") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32")


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's ids as token files, then index the documents from those files."""
    path = shared_folder(spark, "token-files")
    write_token_files(read_documents(spark, root), path)
    return token_file_index(spark, path)

"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

Merges run over all distinct words of a group of documents at once. An index
maps each mergeable pair to every position where it stands; the pairs present
are merged in ascending rank, and each merge only touches the index entries of
the neighbours it changes. The vocabulary is a ``tokenizers`` JSON file of a
byte-level BPE; it is read once and broadcast (a few MB whatever the corpus).
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StringType, StructField, StructType

from panelkit.llm.documents import read_documents
from panelkit.llm.pieces import PieceCache, grouped

#: The split pattern of byte-level BPE vocabularies; its white space is Unicode's own class.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

VOCABULARY_FILE = "byte_bpe_50k.json"
#: So many symbols are looked up at once when a call begins, to keep the memory for it small.
BLOCK = 500_000
#: Characters of text that a task encodes at a time.
CHARACTERS = 2_000_000


def vocabulary_path() -> str:
    """The default vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in ascending order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class PairIndexBPE:
    """Encoder and decoder for one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        symbols = byte_symbols()
        self.of_byte = np.array([ids[s] for s in symbols], np.int32)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.size = max([*ids.values(), *self.special.values()]) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        made_by: dict[int, int] = {}
        left, right, made = (np.empty(len(pairs), np.int64) for _ in range(3))
        for rank, (a, b) in enumerate(pairs):
            left[rank], right[rank], made[rank] = ids[a], ids[b], ids[a + b]
            if made_by.setdefault(made[rank], rank) != rank or max(made_by.get(left[rank], -1), made_by.get(right[rank], -1)) >= rank:
                raise ValueError(f"merge {rank} uses a symbol that no earlier merge makes; ascending ranks would not be exact")
        self.left, self.right, self.made = left, right, made
        keys = left * self.size + right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.none = len(pairs)
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.bytes_of = [b""] * self.size
        for token, i in ids.items():
            self.bytes_of[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or ``none`` where it never merges. Symbols below 0 separate words."""
        keys = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.size + right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], self.none)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Apply all merges in place; merged-away positions become -2. Words are separated by -1."""
        n = len(symbols)
        after = np.arange(1, n + 1, dtype=np.int32)
        before = np.arange(-1, n - 1, dtype=np.int32)
        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(where: np.ndarray, ranks: np.ndarray) -> None:
            held = ranks < self.none
            where, ranks = where[held], ranks[held]
            if not len(where):
                return
            order = np.argsort(ranks, kind="stable")
            where, ranks = where[order], ranks[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1))
            ends = [*starts[1:].tolist(), len(ranks)]
            for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), ends, strict=True):
                if rank not in positions:
                    positions[rank] = []
                    heapq.heappush(active, rank)
                positions[rank].append(where[start:end])

        for start in range(0, n - 1, BLOCK):
            end = min(start + BLOCK, n - 1)
            index(np.arange(start, end, dtype=np.int32), self.ranks(symbols[start:end], symbols[start + 1 : end + 1]))
        while active:
            rank = heapq.heappop(active)
            lists = positions.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[(symbols[at] == self.left[rank]) & (symbols[after[at]] == self.right[rank])]
            if self.left[rank] == self.right[rank] and len(at) > 1:
                at = self.apart(at, after)
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = self.made[rank], -2
            following = after[gone]
            after[at], before[following] = following, at
            index(at, self.ranks(symbols[at], symbols[following]))
            previous = before[at]
            index(previous, self.ranks(symbols[previous], symbols[at]))
        return symbols

    @staticmethod
    def apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """In a run of one symbol, pairs overlap: keep every second, from the left."""
        linked = np.concatenate([[False], after[at[:-1]] == at[1:]])
        start = np.maximum.accumulate(np.where(linked, 0, np.arange(len(at))))
        return at[(np.arange(len(at)) - start) % 2 == 0]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian 32-bit integers."""
        data = bytearray(b"\n")
        split: list[int] = [0]
        fixed: list[tuple[int, int]] = []
        ends = []
        for piece in pieces:
            for part in self.cut.split(piece) if self.cut and any(token in piece for token in self.special) else (piece,):
                if part in self.special:
                    fixed.append((len(data), self.special[part]))
                    data += b"?\n"
                    split.append(len(data) - 1)
                    continue
                for word in (part,) if part.isalpha() else WORDS.findall(part):
                    data += word.encode()
                    data += b"\n"
                    split.append(len(data) - 1)
            ends.append(len(data))
        symbols = self.of_byte[np.frombuffer(bytes(data), np.uint8)]
        symbols[split] = -1
        for at, _ in fixed:
            symbols[at] = -1
        symbols = self.merge(symbols)
        for at, token in fixed:
            symbols[at] = token
        kept = symbols >= 0
        upto = np.concatenate([[0], np.cumsum(kept)])[[0, *ends]] * 4
        ids = symbols[kept].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip(upto[:-1].tolist(), upto[1:].tolist(), strict=True)]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def with_tokens(docs: DataFrame, text: str = "text", ids: str = "token_ids", decoded: str = "decoded_text",
                vocabulary: str | None = None, compare: bool = False) -> DataFrame:
    """Add each text's token ids and the text decoded from them.

    ``ids`` holds little-endian unsigned 32-bit integers, the layout of binary
    token files. A null text counts as empty: no ids, and an empty decoded
    text. Other columns pass through; existing columns of the two names are
    replaced. ``vocabulary`` is a path on the submitting machine. With
    ``compare``, ``decoded`` only says whether decoding gives the text back.
    """
    with open(vocabulary or vocabulary_path(), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop(ids, decoded)
    schema = StructType([*docs.schema.fields, StructField(ids, BinaryType()), StructField(decoded, BooleanType() if compare else StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = PairIndexBPE(shared.value)
        cache = PieceCache(bpe.encode_pieces, bpe.special)
        for batch in batches:
            start = 0
            for texts in grouped((value.as_py() for value in batch.column(text)), CHARACTERS):
                found = cache.encode(texts)
                rows = batch.slice(start, len(texts))
                start += len(texts)
                back = map(bpe.decode, found)
                last = pa.array(map(str.__eq__, back, texts), pa.bool_()) if compare else pa.array(back, pa.string())
                columns = [*rows.columns, pa.array(found, pa.binary()), last]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(encode, schema)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of its decoded text.

    One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    docs = with_tokens(read_documents(spark, root).select("doc_id", "text"))
    return docs.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"),
    )

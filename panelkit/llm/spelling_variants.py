"""Group rare spellings with the frequent word they are one typing error away from.

Every word's neighbourhood is generated: each letter removed, and each letter
replaced by every other letter in use. An inserted letter is the other word's
removed one. Blocked Bloom filters of the vocabulary, one for each word length,
tell which of these edits may be words; only those are shuffled, to an exact
join with the vocabulary. The edits' hashes follow from the word's own, so numpy
tests them without spelling them out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.documents import saved

#: Runs of Latin letters; of those, A-Z become small.
LETTERS = r"[A-Za-zÀ-ÿ]"
SMALL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: A filter has a 64-bit block for every so many words, and each word sets so many of its bits.
WORDS_A_BLOCK, BITS_A_WORD = 2, 5
#: All filters together take at most so many blocks (64 MB). Beyond it more edits pass them, and the join removes those too.
MOST_BLOCKS = 8_000_000
#: Letters of words that numpy handles at a time.
LETTERS_AT_ONCE = 1_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)
ODD_INVERSE = np.uint64(pow(int(ODD), -1, 2**64))


def word_counts(docs: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """The distinct runs of ``shortest`` letters and more that ``docs`` hold ``least`` times at least: word, n."""
    run = re.compile(f"{LETTERS}{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                found.update(run.findall(text.encode().translate(SMALL).decode()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    counts = docs.where("text IS NOT NULL").select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def powers(length: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(length - 1, ODD)])) if length else np.empty(0, np.uint64)


def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Words of one length at a time, and their code points in rows."""
    for batch in batches:
        groups: dict[int, list[str]] = {}
        for word in batch.column(0).to_pylist():
            groups.setdefault(len(word), []).append(word)
        for length, words in groups.items():
            some = max(1, LETTERS_AT_ONCE // length)
            for start in range(0, len(words), some):
                part = words[start : start + some]
                yield part, np.frombuffer("".join(part).encode("utf-32-le"), np.uint32).reshape(-1, length).astype(np.uint64)


def places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter block of each hash, and the bits that it sets there."""
    mixed = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    spread = mixed * np.uint64(0x94D049BB133111EB)
    mask = np.zeros_like(hashes)
    for i in range(BITS_A_WORD):
        mask |= np.uint64(1) << (spread >> np.uint64(64 - 6 * (i + 1)) & np.uint64(63))
    return mixed % np.uint64(blocks), mask


def length_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter of the words of each length."""
    sizes = dict(words.groupBy(F.length("word")).count().collect())
    share = min(1.0, MOST_BLOCKS * WORDS_A_BLOCK / max(1, sum(sizes.values())))
    blocks = {length: 1 + int(n * share) // WORDS_A_BLOCK for length, n in sizes.items()}

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, codes in by_length(batches):
            length = codes.shape[1]
            block, mask = places((codes * powers(length)).sum(axis=1), blocks[length])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(part), length, np.int32)), pa.array(block.astype(np.int64)), pa.array(mask.view(np.int64))], names=["length", "block", "mask"])

    marks = words.select("word").mapInArrow(bits, "length int, block long, mask long").groupBy("length", "block").agg(F.bit_or("mask").alias("mask")).toArrow()
    length, block, mask = (marks.column(c).to_numpy() for c in ("length", "block", "mask"))
    filters = {n: np.zeros(size, np.uint64) for n, size in blocks.items()}
    for n, bits_of in filters.items():
        bits_of[block[length == n]] = mask[length == n].view(np.uint64)
    return filters


def possible_neighbours(words: DataFrame) -> DataFrame:
    """Edits of each word that its length's filter takes for words: word, near. Of two words of one length, only the one that sorts first gives the other."""
    letters = [ord(r[0]) for r in words.select(F.explode(F.split("word", ""))).distinct().collect() if r[0]]
    shared = words.sparkSession.sparkContext.broadcast(length_filters(words))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def known(hashes: np.ndarray, length: int) -> np.ndarray:
            block, mask = places(hashes, len(shared.value[length]))
            return shared.value[length][block] & mask == mask

        for part, codes in by_length(batches):
            length, found = codes.shape[1], []
            terms = codes * powers(length)
            upto = np.cumsum(terms, axis=1)
            whole = upto[:, -1:]
            for letter in letters:
                row, at = np.nonzero(codes < np.uint64(letter))
                hits = known(whole[row, 0] + (np.uint64(letter) - codes[row, at]) * powers(length)[at], length)
                found += [(part[r], part[r][:i] + chr(letter) + part[r][i + 1 :]) for r, i in zip(row[hits].tolist(), at[hits].tolist(), strict=True)]
            if length - 1 in shared.value:
                # Removing any letter of a double one gives the same word.
                row, at = np.nonzero(np.diff(codes, axis=1, prepend=np.uint64(0)))
                hits = known(upto[row, at] - terms[row, at] + (whole[row, 0] - upto[row, at]) * ODD_INVERSE, length - 1)
                found += [(part[r], part[r][:i] + part[r][i + 1 :]) for r, i in zip(row[hits].tolist(), at[hits].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], names=["word", "near"])

    return words.select("word").mapInArrow(probe, "word string, near string")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow word -> form to the end: word, root. Each pass doubles the steps taken."""
    steps = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(steps.join(further, "root", "left"), "forms")
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Every word of the column ``text`` with the frequent word that it is probably a variant of.

    Words are runs of ``shortest`` Latin letters and more that occur ``least``
    times at least; A-Z count as small letters. Two words are near if they
    differ by one inserted, removed or replaced letter. A word's ``form`` is its
    most frequent near word (the first in code-point order of equals), if that
    occurs ``times`` as often as the word; otherwise it is null. ``root`` is where
    following forms ends, the word itself without a form. One row per word:
    word, form, root, n, n_near (its near words), form_n. Null texts have no words.
    """
    words = saved(word_counts(docs, shortest, least), "words")
    other = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = saved(possible_neighbours(words).join(other, "near").join(words, "word"), "near-words")
    both = pairs.unionByName(pairs.select(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    variant = -F.col("best.less") >= times * F.col("n")
    found = saved(words.join(best, "word", "left").select(
        "word", F.when(variant, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(variant, -F.col("best.less")).alias("form_n")), "word-forms")
    return found.join(last_forms(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

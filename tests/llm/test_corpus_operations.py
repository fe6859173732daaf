"""Each corpus operation against a brute-force version or an exact round trip, on small invented texts.

The rows hold what real corpora do: nulls, empty and long texts, repeated
rows, clashing column names and texts that differ in one word.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm import (
    bpe, decontamination, fingerprints, line_dedup, ngram_join, private_data, secret_scan, sharding, token_files, toxicity,
)
from panelkit.llm.documents import shared_folder
from panelkit.llm.pieces import PieceCache

DOCS = "doc_id long, text string, lang string, score string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abdeklmnorst") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents, with odd rows and a column whose name an operation also uses."""
    rng = random.Random(7)
    base = words(rng, 120)
    texts = [None, "", " ", "one", "One  two\nthree", "x" * 30_000, base, base, base.upper(), base + " more", words(rng, 5) + " " + base[60:]]
    texts += [words(rng, rng.randint(1, 60)) + rng.choice(["", "\n", " \n ", "  é漢🙂 <|endoftext|> z"]) for _ in range(60)]
    rows = [(i, t, "en", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, base, None, None), (None, None, None, None), rows[6]], DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def classes(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    parent = {i: i for i in sets}

    def root(i: int) -> int:
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(3)
    rows, families = [(0, None), (1, ""), (2, "short one"), (3, "SHORT one")], [words(rng, 80).split() for _ in range(4)]
    for i in range(4, 130):  # families whose members are linked in part only
        text = list(rng.choice(families))
        for _ in range(rng.randint(0, 6)):
            text[rng.randrange(len(text))] = words(rng, 1)
        rows.append((i, " ".join(text)))
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == classes(rows)


def test_small_groups_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "GROUP", 3)
    test_similar_documents_equal_brute_force(spark)


def test_similar_documents_keeps_odd_rows(docs, none):
    assert ngram_join.similar_documents(docs).count() == docs.count()
    assert ngram_join.similar_documents(none).count() == 0


def plain_phrases(data: bytes) -> set[bytes]:
    seen, phrase = set(), b""
    for i in range(len(data)):
        phrase += data[i : i + 1]
        if phrase not in seen:
            seen.add(phrase)
            phrase = b""
    return seen | ({phrase} if phrase else set())


@pytest.mark.parametrize("text", ["", "a", "aaaaaaaaaa", "abababababab", "the cat and the cat and the hat", "ééé漢"])
def test_phrases_equal_a_plain_parse(text):
    parse = fingerprints.Phrases().read(text[: len(text) // 2].encode()).read(text[len(text) // 2 :].encode())
    assert parse.seen | ({parse.open} if parse.open else set()) == plain_phrases(text.encode())


def test_edited_texts_take_the_start_of_the_next_document(docs, none):
    rows = docs.where("doc_id is not null").distinct()
    ordered = sorted(rows.collect(), key=lambda r: -r.doc_id)
    found = {r.doc_id: r for r in fingerprints.with_fingerprints(rows).collect()}
    for row, following in zip(ordered, [*ordered[1:], ordered[0]], strict=True):
        text, half = row.text or "", len(row.text or "") // 2
        assert found[row.doc_id].edited_text == text[: len(text) - half] + (following.text or "")[:half]
    assert found[6].fingerprint == found[7].fingerprint and found[6].near_edited < 1
    assert fingerprints.with_fingerprints(docs).count() == docs.count()
    assert fingerprints.with_fingerprints(none).count() == 0


def test_jump_hash_moves_rows_only_to_the_new_shard():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 20_000)
    before, after = sharding.jump(keys, 24), sharding.jump(keys, 25)
    assert set(after[before != after]) == {24} and 600 < (before != after).sum() < 1000
    assert np.bincount(before, minlength=24).min() > 700


def test_slots_have_no_gaps(docs, none):
    placed = sharding.with_slots(docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), 5))).collect()
    for shard in range(5):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.with_slots(none.withColumn("shard", sharding.shard_of(F.col("doc_id"), 5))).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabulary files")
    return tokenizers.Tokenizer.from_file(bpe.vocabulary_path())


def test_bpe_equals_the_library_and_decodes(docs, none, tokenizer):
    for row in bpe.with_tokens(docs).collect():
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded_text == (row.text or "") and row.score in ("kept", None)
    assert bpe.with_tokens(none).count() == 0


def test_token_files_hold_every_id_in_order(spark, docs, tokenizer):
    path = shared_folder(spark, "test-token-files")
    rows = docs.where("doc_id is not null").distinct()
    token_files.write_token_files(rows, path)
    texts, start = {r.doc_id: r.text or "" for r in rows.collect()}, 0
    for row in sorted(token_files.token_file_index(spark, path).collect()):
        ids = [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_many_pieces_take_few_strings_and_keep_their_ids(tokenizer):
    class Counting:
        strings, get_vocab = 0, tokenizer.get_vocab

        def encode_batch_fast(self, strings, **options):
            self.strings += len(strings)
            return tokenizer.encode_batch_fast(strings, **options)

    rng, counting = random.Random(3), Counting()
    odd = ["", " ", "head", " \u00e9t\u00e9", " \u4f60\u597d\U0001f600", " line\n", " two\n\tlines", " \x85", " x\u00a0", " <|endoftext|>", " 'll"]
    pieces = [" " + words(rng, 1) for _ in range(2_000)] + odd + [" last"]
    got = token_files.piece_encoder(counting)(pieces)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [tokenizer.encode(piece, add_special_tokens=False).ids for piece in pieces]
    assert counting.strings < len(pieces) / 10


def test_a_full_cache_keeps_the_pieces_in_use():
    asked = []
    cache = PieceCache(lambda pieces: asked.extend(pieces) or [piece.encode() for piece in pieces], limit=3)
    texts = ["a b c", "a b c d e", "a b c"]
    assert [cache.encode([text]) for text in texts] == [[text.encode()] for text in texts]
    assert sorted(piece for piece in asked if piece != "a") == [" b", " c", " d", " e"]


def test_toxicity_on_held_out_texts(spark, docs, none):
    rng = random.Random(5)  # made-up insults with endings of their own
    texts = [(i, f"{words(rng, 30)} {rng.choice(['grumvolt', 'blixnarg'])}{words(rng, 1)} {words(rng, 9)}" if i % 4 == 0 else words(rng, 40)) for i in range(400)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    labels = rows.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(rows, labels)
    unseen = model.score(rows).where(toxicity.held_out(F.col("doc_id"))).collect()
    right = sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in unseen)
    assert right >= 0.95 * len(unseen)
    assert all(0 <= r.score <= 1 for r in model.score(docs).collect())
    assert toxicity.fit(none, labels.limit(0)).score(docs).where("score >= 0.5").count() == 0


def test_repeated_chunks_go_and_the_first_stays(spark, docs, none):
    rng = random.Random(9)
    line = lambda: words(rng, 9).capitalize() + ".\n"
    passage, own = "".join(line() for _ in range(6)), [line() for _ in range(12)]
    texts = [own[0] + passage + own[1], own[2] + own[3] + passage, passage + own[4], own[5] + own[6], own[7] + own[0], None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_chunks(rows).collect()}
    assert got == {0: texts[0], 1: own[2] + own[3], 2: own[4], 3: texts[3], 4: texts[4], 5: None, 6: ""}
    assert line_dedup.without_repeated_chunks(docs).count() == docs.count()
    assert line_dedup.without_repeated_chunks(none).count() == 0


def test_texts_with_doubled_marks_are_compared(spark):
    rng = random.Random(12)
    shouted = " ".join(words(rng, 3).upper() + mark for mark in ["!!", "?!", "..."] * 8)
    rows = spark.createDataFrame([(0, shouted), (1, shouted)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_chunks(rows).collect()} == {0: shouted, 1: ""}


def test_fifty_repeated_words_are_found_wherever_they_stand(spark):
    rng, texts = random.Random(13), []
    for i in range(60):  # one long sentence, or several that other line ends follow; always in the middle of a sentence
        passage = words(rng, 50).split()
        if i % 2:
            passage[15] += "."
            passage[30] += "!"
        again = [w + ("\n" if w[-1] in ".!" else " ") for w in passage]
        texts += [f"{words(rng, 1 + i % 20)} {' '.join(passage)} {words(rng, 9)}", f"{words(rng, 30 - i % 25)} {''.join(again)}{words(rng, 1 + i % 7)}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for row in line_dedup.without_repeated_chunks(rows).collect():
        removed = len(texts[row.doc_id].split()) - len(row.text.split())
        assert 25 <= removed <= 50 if row.doc_id % 2 else removed == 0


def test_the_first_of_two_neighbouring_lines_stays(spark):
    rng = random.Random(21)
    x, y, a, b, c, d = (words(rng, 12).capitalize() + ".\n" for _ in range(6))
    texts = [x + a + b, c + d + y, x + a + b + c + d + y, a + b + c + d, a + b + c + d]
    rows = spark.createDataFrame([(i, t, "own", 7) for i, t in enumerate(texts)], "doc_id long, text string, chunks string, removed_lines int")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_chunks(rows).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: b + c, 3: "", 4: ""}
    assert line_dedup.without_repeated_chunks(rows).columns == rows.columns


def test_lines_are_compared_by_a_few_bits_and_then_exactly(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MOST_BITS", line_dedup.ROW_BITS)
    rng = random.Random(34)
    texts = ["".join(words(rng, 9).capitalize() + ".\n" for _ in range(60)) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts + texts[:200])), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_chunks(rows).collect()}
    assert got == dict(enumerate(texts + [""] * 200))


def test_repeated_hashes_are_sent_in_less_than_their_own_size(spark):
    hashes = spark.range(200_000).select(F.xxhash64("id").alias("hash"))
    table, bits = line_dedup.bit_set(hashes, "hash")
    assert table.agg(F.sum(F.size("bits"))).first()[0] * 64 == bits <= 32 * 200_000
    assert line_dedup.maybe_among(hashes, "hash", table, bits).count() == 200_000
    others = spark.range(200_000, 400_000).select(F.xxhash64("id").alias("hash"))
    assert line_dedup.maybe_among(others, "hash", table, bits).count() < 20_000


def test_questions_are_found_with_other_numbers(spark, docs, none):
    question = "A farmer sells 12 apples for 3 euros and later buys 12 pears, how much is left after the market closes today?"
    texts = [f"Intro words here. {question} Then more.", question.replace("12", "40").replace("3 euros", "5 euros"),
             question.replace("12", "40", 1), "Nothing to see in this text about farmers and their apples at the market.", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, question), (2, None), (3, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.changed_slots > 0) for r in decontamination.contaminated(rows, items).collect()}
    assert got == {(0, 1, False), (1, 1, True)}  # the third text gives one number two values
    assert decontamination.contaminated(docs, items).count() == 0
    assert decontamination.contaminated(none, items).count() == 0


def test_an_exact_question_counts_beside_its_variant(spark):
    question = "A farmer sells 12 apples for 3 euros and later buys 12 pears, how much is left after the market closes today?"
    rows = spark.createDataFrame([(0, f"{question} {question.replace('12', '40', 1)}")], "doc_id long, text string")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert [tuple(r) for r in decontamination.contaminated(rows, items).collect()] == [(0, 1, 1.0, 0)]


def test_words_with_digits_move_no_slot(spark):
    question = "In the morning Anna bakes bread for the village and in the evening Anna sells what is left to Bert for 5 euros"
    rows = spark.createDataFrame([(0, f"We read that Covid19 spread and 0kg or 0.5mg was left. {question}")], "doc_id long, text string")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert [tuple(r) for r in decontamination.contaminated(rows, items).collect()] == [(0, 1, 1.0, 0)]


def test_short_questions_are_found_inside_documents(spark):
    rows = [(0, "Some words come first. What is 12 times 7? More words follow here."), (1, "What is 9 times 7?"), (2, "What is this, times of 7?")]
    items = spark.createDataFrame([(1, "What is 12 times 7?")], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1.0, 0), (1, 1, 1.0, 1)]


def test_different_numbers_may_become_equal(spark):
    rows = [(0, "What is 9 times 9?"), (1, "What is 9 times 8?")]
    items = spark.createDataFrame([(1, "What is 12 times 7?"), (2, "What is 5 times 5?")], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 1), (0, 2), (1, 1)]


def plain_spans(pattern: str, text: str, kind: str, keep=lambda m: True) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if keep(m)]


def test_known_secrets_equal_plain_matching(spark, docs, none):
    # Credentials made up for the test.
    parts = ["password=", "Token : '", "api_key", "secret=token:", "AKIA", "ABCD1234EFGH", "0123456789abcdef" * 2, "é ", " ", "=", "hunter2hunter2", "\n"]
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))) for i in range(400)]
    assign = r"""(?:%s)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""" % "|".join(
        "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))
    found = secret_scan.with_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    for row in found.collect():
        got = [f"{secret_scan.KINDS[s.rank]}:{s.start}:{s.end}" for s in row.known]
        assert got == [*plain_spans(assign, row.text, "assign", lambda m: len(m[1]) >= 8),
                       *plain_spans("AKIA[A-Z0-9]+", row.text, "access", lambda m: len(m[0]) >= 16),
                       *plain_spans("[0-9a-f]+", row.text, "hex", lambda m: len(m[0]) >= 32)]
    assert secret_scan.with_secrets(docs).where(F.size("known") + F.size("random") > 0).count() == 0
    assert secret_scan.with_secrets(none).count() == 0


def test_random_strings_are_told_from_identifiers(spark):
    # Keys and identifiers made up for the test; no text holds a secret of a known form.
    rng = random.Random(8)
    key = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(32))
    name = lambda: "_".join(words(rng, 4).split())
    texts = [(i, f"{words(rng, 20)} {name()} {words(rng, 9)}") for i in range(1000)] + [(i, f"{words(rng, 5)} {key()} now") for i in range(1000, 1500)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id for r in secret_scan.with_secrets(rows).where(F.size("random") > 0).collect()}
    assert len([i for i in found if i >= 1000]) >= 450 and len([i for i in found if i < 1000]) <= 10


def luhn(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_equals_plain_matching(spark, docs, none):
    # Addresses and numbers made up for the test.
    parts = ["ann@mail.example.com", "bob", "@", ".", "x.y@", "10.0.0.1", "300.1.1.1", "010.255.0.9", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999", "+", " ", "-", "7", "é"]
    rng = random.Random(4)
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 10)))) for i in range(600)]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    for row in private_data.with_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        text = dict(rows)[row.doc_id]
        got = [f"{private_data.KINDS[s.rank]}:{s.start}:{s.end}" for s in row.personal]
        assert got == [*plain_spans(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text, "email"),
                       *plain_spans(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text, "ip", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
                       *plain_spans(r"[0-9]([\x20-]?[0-9])+", text, "card", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
                       *plain_spans(r"\+[0-9][\x20().0-9-]+[0-9]", text, "phone", lambda m: 10 <= len(digits(m)) <= 15)]
    assert private_data.with_personal_data(docs).count() == docs.count()
    assert private_data.with_personal_data(none).count() == 0


def test_words_that_always_accompany_an_address_are_reported(spark):
    # A made-up address whose owner's nickname gives it away.
    rows = [(i, f"Write to zorbulon at zb@mail.example.com today, note {i}") for i in range(4)] + [(i, "Write to them at noon today") for i in range(4, 40)]
    found = {r.doc_id: r.disclosing for r in private_data.with_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "zorbulon" in {s.value for s in found[0]} and "today" not in {s.value for s in found[0]} and not found[9]


def test_disclosing_words_are_reported_far_from_the_address_and_in_other_documents(spark):
    # A made-up address and nickname.
    far = "zorbulon said that we can all write to them at any time of the day, the address is zb@mail.example.com and Zorbulon answers"
    rows = [(i, far) for i in range(8)] + [(8, "we met zorbulon at the day")] + [(i, far.replace("zb@mail.example.com", "here").replace("orbulon", "oe")) for i in range(9, 200)]
    found = {r.doc_id: r.disclosing for r in private_data.with_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.start, s.value) for s in found[0]] == [(0, "zorbulon"), (far.index("Zorbulon"), "Zorbulon")]
    assert [(s.start, s.value) for s in found[8]] == [(7, "zorbulon")] and not found[9]


def test_disclosing_words_equal_a_plain_count(spark):
    # Made-up addresses.
    rng, names = random.Random(6), ["ka", "lo", "mi", "nu", "pe", "ri", "so", "tu"]
    texts = [" ".join([*rng.choices(names, k=3), *(f"{n}@mail.example.com" for n in rng.sample(names[:3], rng.randint(0, 2)))]) for _ in range(60)]
    texts += ["zo ka@mail.example.com lo@mail.example.com"] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = [(set(re.findall(r"\S+@\S+", t)), set(re.findall(r"[a-z]+", t))) for t in texts]
    carriers = spark.createDataFrame([((i,), sorted(v), sorted(w)) for i, (v, w) in enumerate(held) if v], "document struct<id:long>, values array<string>, words array<string>")
    expected = set()
    for value in set().union(*(v for v, _ in held)):
        everything = -np.log(sum(value in v for v, _ in held) / len(held))
        for word in set().union(*(w for _, w in held)):
            both, alone = sum(value in v and word in w for v, w in held), sum(word in w for _, w in held)
            if both >= private_data.LEAST_DOCUMENTS and np.log(both / alone) + everything >= private_data.LEAST_DISCLOSURE * everything:
                expected.add(word)
    assert {r.word for r in private_data.disclosing_words(docs, carriers).collect()} == expected and "zo" in expected


def test_personal_data_is_generalised_or_removed(spark):
    # Made-up addresses; the second one also holds the form of an IP address.
    rows = spark.createDataFrame([(0, "é write to zb@mail.example.com, or x@10.0.0.1 now"), (1, None), (2, "")], "doc_id long, text string")
    cleaned = lambda generalise: {r.doc_id: r.text for r in private_data.without_personal_data(rows, generalise).collect()}
    assert cleaned(True) == {0: "é write to [email], or [email] now", 1: None, 2: ""}
    assert cleaned(False) == {0: "é write to , or  now", 1: None, 2: ""}

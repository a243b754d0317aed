"""Operators on texts against brute force, on small tables with odd rows (all texts are made up)."""

from __future__ import annotations

import os
import random
import re
import struct
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Regex, Tokenizer, pre_tokenizers

from jobledger.llm import contamination, licenses, ngram_join, packing, pseudonyms, token_files, toxicity
from jobledger.llm.tokens import Encoder
from jobledger.llm.words import shingles, word_hashes

# "id", "weight" and "keys" clash with names used inside the operators.
SCHEMA = "doc_id bigint, text string, id string, weight int, keys string, label int"
RANDOM = random.Random(3)
WORDS = ["alpha", "beta", "gamma", "delta", "épée", "Zürich", "eta", "theta", "iota", "kappa"]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) + str(RANDOM.randrange(30)) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "k", 0) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = prose(80)
    near = [" ".join(w if i != k else "changed" for i, w in enumerate(base.split())) for k in (3, 40, 77)]
    return [None, "", " ,. ", "short", "Short!", base, base.upper(), *near, prose(80), prose(4000), base + " " + prose(90)]


def shingle_set(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(found))
    return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if found else set()


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = [shingle_set(t) for t in texts]
    linked = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= .8 * len(a | b)] for i, a in enumerate(sets)]
    smallest = list(range(len(sets)))
    for _ in sets:
        smallest = [min([smallest[i], *(smallest[j] for j in near)]) for i, near in enumerate(linked)]
    found = ngram_join.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(i, smallest[i], len(near), smallest[i] == i) for i, near in enumerate(linked)]
    assert ngram_join.near_duplicates(table(spark, texts).limit(0)).isEmpty()


def test_benchmark_items_inside_documents(spark):
    items = [prose(n) for n in (6, 12, 40, 90)] + [None, "too short"]
    docs = [None, "", prose(3000) + " " + items[0] + " " + prose(2000), items[3], items[2].encode().upper().decode() + ".", prose(500),
            " ".join([prose(700), " ".join(items[1].split()[:7])])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    sets = [shingle_set(t) if t and len(t.split()) >= 5 else set() for t in items]
    expected = {(d, i) for d, t in enumerate(docs) for i, s in enumerate(sets) if s and len(s & shingle_set(t)) >= .8 * len(s)}
    assert {(2, 0), (3, 3), (4, 2)} <= expected
    found = contamination.find_benchmark_items(table(spark, docs), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    assert contamination.find_benchmark_items(table(spark, docs), benchmark.limit(0)).isEmpty()


def test_license_automaton(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    bsd = licenses.TEMPLATES["bsd-text"]
    filled = re.sub(r"<<\d+>>", "Example Corp and friends", bsd).replace("[[", "").replace("]]", "")
    bare = re.sub(r"\[\[.*?\]\]", "", bsd)
    docs = [None, "", notice, f"x {notice} y {notice}", filled, bare, bare.replace("source code", "source"), "CC-BY", "cc bypass"]
    rows = licenses.scan_licenses(table(spark, docs)).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["", "", "apache,apache-2.0", "apache,apache-2.0", "bsd-text", "bsd-text", "", "cc-by", ""]
    assert [(r.n_base, r.first_word, r.last_word) for r in rows[:4]] == [(0, None, None), (0, None, None), (1, 3, 3), (2, 4, 13)]
    assert rows[2].score == 1 and rows[4].score == 1 and all(0 <= r.score <= 1 for r in rows)


def test_standard_license_notices(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
           "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    expected = {
        gnu.format("General", "3"): "gpl,gpl-3.0-header", gnu.format("General", "2"): "gpl,gpl-2.0-header",
        gnu.format("Lesser General", "2.1"): "lgpl-2.1-header", gnu.format("Affero General", "3"): "agpl-3.0-header",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.": "mpl-2.0-header",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-4.0-name",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "cc-by-sa-3.0-name",
        "Creative Commons Attribution License": "cc-by-name"}
    rows = licenses.scan_licenses(table(spark, list(expected))).orderBy("doc_id").collect()
    assert [(r.labels, r.score) for r in rows] == [(labels, 1) for labels in expected.values()]


def test_toxicity_on_unseen_texts(spark):
    marked = [(i, prose(60) + (" dreadful" if i % 4 == 0 else "") + " " + prose(9), int(i % 4 == 0)) for i in range(600)]
    docs = table(spark, [t for _, t, _ in marked] + [None, ""])
    labels = spark.createDataFrame([(i, y if i != 5 else None) for i, _, y in marked], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels.where("doc_id < 450"))
    scores = [r.score for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()]
    right = [(scores[i] >= .3) == bool(y) for i, _, y in marked[450:]]
    assert np.mean(right) > .95 and len(model.features) < 20_000
    assert scores[600] == scores[601] and all(0 <= s <= 1 for s in scores)


def test_pseudonyms(spark):
    # Invented personal values.
    docs = ["Call +1 (555) 010-9999 or ann.b@example.org, card 4111111111111111.", "again +1 (555) 010-9999!",
            "on 1984-02-29 not 1984-02-31, from 192.0.2.77 not 300.1.1.1", "plain text 42, version 2.0", None, "",
            "ids 123-45-6789 4111 1111 1111 1111 " + "ab12" * 10]
    new = [r.text for r in pseudonyms.pseudonymize(table(spark, docs), "k").orderBy("doc_id").collect()]
    phone = r"\+1 \(\d{3}\) \d{3}-\d{4}"
    assert re.search(phone, new[0])[0] == re.search(phone, new[1])[0] != "+1 (555) 010-9999"
    card = re.search(r"card (\d{16})\.", new[0])[1]
    digits = [int(c) for c in card][::-1]
    assert card != "4111111111111111"
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert "1984-02-29" not in new[2] and "1984-02-31" in new[2] and "192.0.2.77" not in new[2] and "300.1.1.1" in new[2]
    assert new[3:6] == docs[3:6] and "ann.b" not in new[0] and "@example.org" in new[0]
    assert re.fullmatch(r"ids \d{3}-\d{2}-\d{4} \d{4} \d{4} \d{4} \d{4} [0-9a-f]{40}", new[6]) and new[6] != docs[6]


def test_pseudonyms_are_one_to_one(spark):
    numbers = [f"123-{i // 100:02d}-{i % 100:04d}" for i in range(3000)]
    assert pseudonyms.pseudonymize(table(spark, numbers), "k").select("text").distinct().count() == len(set(numbers))


def test_pseudonyms_of_other_formats(spark):
    # Invented or documentation values.
    values = [
        "(555) 123-4567", "555-123-4567", "1-555-123-4567", "+33 6 12 34 56 78", "+34 612 34 56 78", "+91 98765 43210",
        "+41 79 123 45 67", "+65 9123 4567", "+55 (11) 98765-4321", "+44 (0)20 7946 0958", "0033 6 12 34 56 78",
        "06 12 34 56 78", "020 7946 0958", "(030) 123456", "0171/1234567", "612 34 56 78", "03/12/1980", "12.03.1980",
        "12/31/1980", "3782 822463 10005", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432",
        "ES91 2100 0418 4502 0005 1332"]
    docs = table(spark, [f"see {value}, BIC {value} NOW 12." for value in values])
    for value, row in zip(values, pseudonyms.pseudonymize(docs, "k").orderBy("doc_id").collect(), strict=True):
        found = re.fullmatch(r"see (.+), BIC (.+) NOW 12\.", row.text)
        assert found[1] == found[2] != value
        assert re.sub("[0-9]", "0", found[1]) == re.sub("[0-9]", "0", value)
        if value[0].isalpha():
            plain = found[1].replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_pseudonyms_link_ways_to_write_a_value(spark):
    # Invented values; the last dates don't exist.
    docs = ["+33 6 12 34 56 78", "06 12 34 56 78", "+1 (555) 010-9999", "555-010-9999", "1980-12-03", "03.12.1980", "31.02.1980 13/13/1980"]
    new = [r.text for r in pseudonyms.pseudonymize(table(spark, docs), "k").orderBy("doc_id").collect()]
    assert new[0][4:] == new[1][1:] and re.sub(r"\D", "", new[2])[1:] == re.sub(r"\D", "", new[3])
    assert new[4].split("-") == new[5].split(".")[::-1] and new[6] == docs[6]


def test_pseudonyms_of_dates_and_phones_are_one_to_one(spark):
    dates = [f"{a:02d}/{b:02d}/{year}" for year in range(1980, 1988) for a in range(1, 32) for b in range(1, 32) if min(a, b) <= 12]
    phones = [f"{a:03d}-555-{b:04d}" for a in (0, 20, 201, 999) for b in range(500)]
    found = pseudonyms.pseudonymize(table(spark, dates + phones), "k").select("text").distinct().count()
    assert found == len(dates + phones)


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


ODD = ["", None, "  a  b\n\n\tc   ", "it's  don't", "a\x1cb !", "<|endoftext|>", "e\u0301 x", "\u3000 ΑΣ Σ", "\r\n x12", "a\0 b.c, d,", "a\n\n\nb "]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_whole_text_encoding(tokenizer_dir, name):
    path = os.path.join(tokenizer_dir, name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    docs = ODD + [prose(300)]
    expected = [np.array(whole.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in docs]
    encoder = Encoder(path, remember=10)
    assert encoder.encode(docs) == expected == encoder.encode(docs)


def test_encoder_learns_words_without_their_punctuation(tokenizer_dir):
    encoder = Encoder(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    encoder.encode(["one été", "one; été!", "one? été..."])
    assert set(encoder.known) == {"one", " été", ";", "!", "?", "..."}


def test_encoder_prepares_plain_words_only_where_letters_stay_letters(tokenizer_dir):
    """A tokenizer that cuts words before capitals, or has words of its own, prepares all words itself."""
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    encoder, adding = Encoder(path), Encoder(path)
    assert encoder.letters[ord("a")] == "a"
    adding.tokenizer.add_tokens(["own"])
    assert adding._letters() == {}
    encoder.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex("[A-Z]"), "merged_with_next"), encoder.tokenizer.pre_tokenizer])
    assert encoder._letters() == {}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_cuts_no_token(tokenizer_dir, name):
    """Made-up texts of letters, marks and white space of all kinds, in any order."""
    draw = random.Random(5)
    signs = [*"aBzéÉßªñ×жД中。한12٣.,;'<=_|-!\0\x1c\x1f\u0301\u0338\u0331\u200b😀", "'s", "'ll", "the", "H\u0331", *"   \n\n\t\r\v\f\x85\xa0\u2003\u2028\u3000"]
    docs = [".", " ", *("".join(draw.choices(signs, k=draw.randrange(12))) for _ in range(20_000))]
    path = os.path.join(tokenizer_dir, name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    expected = [np.array(code.ids, "<u4").tobytes() for code in whole.encode_batch_fast(docs, add_special_tokens=False)]
    encoder = Encoder(path)
    assert encoder.encode(docs) == expected
    assert [encoder.encode([doc])[0] for doc in docs[:50]] == expected[:50] and encoder.encode([None]) == [b""] and encoder.encode([]) == []


def test_token_files_round_trip(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    docs = ODD + [prose(3000), prose(10)]
    folder = tempfile.mkdtemp(prefix="token-files-")
    files = token_files.write_token_files(table(spark, docs), folder, path, end_id=1, length=16)
    start, rows = 0, token_files.read_token_files(files).orderBy("doc_id").collect()
    for doc, (row, code) in enumerate(zip(rows, Encoder(path).encode(docs), strict=True)):
        code += (1).to_bytes(4, "little")
        assert tuple(row) == (doc, start, len(code) // 4, zlib.crc32(code))
        start += len(code) // 4
    reader = token_files.SequenceReader(files.orderBy("part").first().path)
    ids, mask = reader.sequence(0)
    assert len(ids) == len(mask) == 16 and mask.any()
    assert token_files.read_token_files(token_files.write_token_files(table(spark, docs).limit(0), folder, path, 1)).isEmpty()


def test_packing_places_every_piece_once(spark, tokenizer_dir):
    docs = ODD + [prose(n) for n in (1, 5, 9, 30, 700, 60, 60, 60)]
    pieces = packing.token_pieces(table(spark, docs), os.path.join(tokenizer_dir, "byte_bpe_50k.json"), 64, 2)
    rows = packing.pack(pieces, 64).orderBy("sequence_id", "offset").collect()
    assert {r.doc_id for r in rows} == set(range(len(docs))) and len(rows) == pieces.count()
    ends = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        ends[r.sequence_id] = r.offset + r.length
        assert r.length <= 64 and (r.piece == 0 or r.length == 64)
    assert max(ends.values()) <= 64 and len(ends) <= -(-sum(r.length for r in rows) // 64) + 1


def test_packing_plan_uses_all_pieces():
    counts = {n: RANDOM.randrange(40) for n in range(1, 101)}
    used = dict.fromkeys(counts, 0)
    sequences = packing.plan(counts, 100)
    for lengths, times in sequences:
        assert sum(lengths) <= 100 and times > 0
        for n in lengths:
            used[n] += times
    assert used == counts
    assert sum(t for _, t in sequences) <= 1.01 * max(fewest(counts, 100, k) for k in range(51)) + 1


def test_packing_fills_gaps_exactly():
    """Every sequence can be filled by a pair beside its longest piece; best fit alone needs seven more."""
    counts = {43: 20, 39: 20, 37: 40, 36: 20, 29: 20, 28: 20, 27: 20, 24: 20}
    sequences = packing.plan(counts, 100)
    assert sum(times for _, times in sequences) == 60 and {sum(lengths) for lengths, _ in sequences} == {100}
    assert packing.SumIndex({50: 1, 20: 2, 10: 1}, 100).fill(50, 50) == (50, 20, 20, 10)
    assert packing.SumIndex({50: 1, 20: 1, 10: 3}, 100).fill(50, 50) is None


def test_packing_checksums_and_starts_equal_those_of_whole_texts(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    docs = ODD + [prose(n) for n in (1, 40, 300)]
    found = {}
    for r in packing.pack(packing.token_pieces(table(spark, docs), path, 64, 2, with_ids=False), 64).collect():
        found[r.doc_id, r.piece] = r.start, r.length, r.ids_crc32
    whole, expected = Tokenizer.from_file(path), {}
    whole.encode_special_tokens = True
    for doc, text in enumerate(docs):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[doc, piece] = a, b - a, zlib.crc32(struct.pack(f"<{b - a}I", *ids[a:b]))
    assert found == expected


def fewest(counts, capacity, k):
    """A lower bound: pieces over half the capacity never share, and those under k are left out."""
    large = {n: c for n, c in counts.items() if n > capacity - k}
    middle = {n: c for n, c in counts.items() if capacity / 2 < n <= capacity - k}
    small = sum(n * c for n, c in counts.items() if k <= n <= capacity / 2)
    room = sum((capacity - n) * c for n, c in middle.items())
    return sum(large.values()) + sum(middle.values()) + max(0, -(-(small - room) // capacity))


def test_word_hashes_follow_the_words():
    a, b = word_hashes("Alpha beta, ALPHA épée"), word_hashes("épée alpha")
    assert a[0] == a[2] == b[1] and a[3] == b[0] and len(set(a.tolist())) == 3
    assert len(shingles(a, 5)) == 1 and len(shingles(word_hashes(None))) == 0

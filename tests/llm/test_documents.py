"""Packing, near duplicates, decontamination and pseudonyms against plain versions of themselves."""

from __future__ import annotations

import datetime
import random
import re
import zlib
from itertools import combinations

import pytest
from tokenizers import Tokenizer

from sootcast.llm import decontamination, near_duplicates, packing, pii
from sootcast.llm.graph import components
from sootcast.llm.queries import word_vocabulary

WORDS = [a + b for a in "ba ce di fo gu la me ni po ru".split() for b in ("n", "st", "rk", "ll", "m", "ndo", "x")]
SCHEMA = "doc_id long, text string, score string, class int, part int"
ODD = [None, "", " \n\t", "one", "one", "Two words", "x" * 5000, "word, " * 30_000, "a'll. é. İ. 日本 \x1c <|endoftext|>"]


def table(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "a", 1, None) for i, t in enumerate(texts)], SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_components_are_those_of_a_plain_search(spark):
    rng = random.Random(3)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(k, k + 1) for k in range(100, 140)] + [(7, 7), (200, 201), (201, 200)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {n: r for n, r in root.items() if any(a != b and n in (a, b) for a, b in links)}
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


@pytest.mark.parametrize("length", [7, 4096])
def test_packed_pieces_join_to_the_tokenizers_ids(spark, length):
    vocabulary = word_vocabulary()
    plain = Tokenizer.from_str(vocabulary)
    texts = ["<|endoftext|>", "so<|startoftext|>on. <|endoftext|>, <|ENDOFTEXT|>"] + ODD[:7] + ["word, " * 900] + ODD[8:] + ["The end."] * 3
    rows = packing.pack_documents(table(spark, texts).repartition(3), vocabulary, length).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert b"".join(r.ids for r in pieces) == b"".join(t.to_bytes(4, "little") for t in want)
        assert {r.doc_tokens for r in pieces} == {len(want)} and [r.start for r in pieces][0] == 0
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        filled[r.sequence_id] = r.offset + r.length
    assert sorted(filled) == list(range(len(filled))) and all(n == length for k, n in filled.items() if k < len(filled) - 1)
    assert packing.pack_documents(table(spark, []), vocabulary).count() == 0


def brute_groups(texts, size, percent=80):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k: k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set())
    root = list(range(len(texts)))
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        before = list(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return [(len(s), r) for s, r in zip(sets, root)]


@pytest.mark.parametrize("block", [None, 6000])
def test_near_duplicates_are_those_of_all_pairs(spark, monkeypatch, block):
    """With small blocks, families are compared in several tiles."""
    if block:
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    rng = random.Random(5)
    texts = list(ODD)
    for edits in (0, 1, 2, 3, 4, 6, 9):
        original = prose(rng, 150).split()
        for _ in range(14):
            copy = list(original)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS).upper()
            texts.append(" ".join(copy))
    shared = prose(rng, 60)
    texts += [shared + " " + prose(rng, 40) for _ in range(15)] + [prose(rng, n) for n in (1, 3, 5, 80)]
    got = sorted(near_duplicates.near_duplicates(table(spark, texts), size=4).collect())
    assert [(r.n_shingles, r.component_id) for r in got] == brute_groups(texts, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_copies_meet_among_many_texts_that_share_half(spark, monkeypatch):
    """With few short bands, strangers that share a long passage lead most buckets."""
    monkeypatch.setattr(near_duplicates, "BANDS", 6)
    monkeypatch.setattr(near_duplicates, "BAND_REGISTERS", 1)
    rng = random.Random(6)
    shared = prose(rng, 80)
    texts = [shared + " " + prose(rng, 75) for _ in range(200)]
    texts += [t + " " + prose(rng, 12) for t in texts[100:]]
    got = near_duplicates.near_duplicates(table(spark, texts), size=4).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: k if k < 200 else k - 100 for k in range(300)}


def test_near_duplicates_with_repeated_ids_and_empty_table(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other words altogether stand in this row"), (2, "a b c d e f"), (None, "a b c d e f"), (3, None)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows) and {(r.doc_id, r.component_id) for r in got} == {(1, 1), (2, 1), (None, 1), (3, 3)}
    assert near_duplicates.near_duplicates(table(spark, [])).count() == 0


def test_leaks_are_found_whether_exact_or_edited(spark):
    rng = random.Random(9)
    items = [prose(rng, n) for n in (40, 25, 60, 30, 12)] + ["zz yy", None, ""]
    edited = items[1].split()
    edited[5], edited[12] = "changed", "words"
    del edited[18]
    texts = ODD + [prose(rng, 300) + " " + items[0].upper() + "! " + prose(rng, 50), prose(rng, 20) + " " + " ".join(edited), items[2], "zz, yy.", prose(rng, 4000)]
    benchmark = spark.createDataFrame([(100 + k, t) for k, t in enumerate(items)], "item_id long, text string")
    got = decontamination.contaminated_passages(table(spark, texts), benchmark).collect()
    n = len(ODD)
    assert {(r.doc_id, r.item_id) for r in got} == {(n, 100), (n + 1, 101), (n + 2, 102), (n + 3, 105)}
    exact = next(r for r in got if r.doc_id == n)
    assert (exact.score, exact.start_word, exact.end_word) == (1.0, 300, 340)
    assert decontamination.contaminated_passages(table(spark, []), benchmark).count() == 0
    assert decontamination.contaminated_passages(table(spark, texts), benchmark.limit(0)).count() == 0


def test_short_items_must_be_there_nearly_whole(spark):
    rng = random.Random(4)
    filler = [prose(rng, 30) + " what is the " + prose(rng, 30) for _ in range(60)]
    items = ["What is the capital of Atlantis?", "what", "is the", "who wrote the ballad of Zanzibar"]
    texts = filler + ["so what is the capital of Atlantis then", "what is the colour of it", "he wrote the ballad", "who wrote the ballad of zanzibar"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.contaminated_passages(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(60, 0), (63, 3)}


def test_alignment_equals_the_full_table():
    import numpy as np

    rng = random.Random(1)
    for _ in range(50):
        a, b = ([rng.randrange(5) for _ in range(rng.randint(1, 12))] for _ in range(2))
        h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                h[i][j] = max(0, h[i - 1][j - 1] + (2 if x == y else -1), h[i - 1][j] - 1, h[i][j - 1] - 1)
        assert decontamination.align(np.array(a), np.array(b))[0] == max(map(max, h))


# made-up personal data
PERSONAL = ["bob.smith42@mail.example.com", "4539578763621486", "4539 5787 6362 1486", "+1 (876) 555-3199", "123-45-6789", "10.20.30.255",
            "1984-02-29", "31/12/1999", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"]
HARMLESS = ["4539578763621487", "1.2.3.4.5", "2020-13-45", "31.02.1999", "v2", "a@b", "300.1.1.1", "no data at all", "GB83 WEST 1234 5698 7654 32"]


def test_pseudonyms_keep_format_and_links(spark):
    texts = ODD[:7] + [f"see {v}, {v}; twice" for v in PERSONAL] + [f"see {v} there" for v in HARMLESS] + [" ".join(PERSONAL)]
    got = [r.text for r in pii.pseudonymise(table(spark, texts), "key").orderBy("doc_id").collect()]
    assert got[:7] == ODD[:7] and got[17:26] == texts[17:26]
    new = []
    for old, text in zip(PERSONAL, got[7:17]):
        first, second = re.fullmatch(r"see (.*), (.*); twice", text).groups()
        assert first == second != old and len(first) == len(old) or "." in old
        new.append(first)
    assert got[26] == " ".join(new)
    assert new[0].endswith("@mail.example.com") and new[3].startswith("+1 (") and new[1] == new[2].replace(" ", "")
    assert sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(new[1]))) % 10 == 0
    assert all(0 <= int(o) < 256 for o in new[5].split("."))
    datetime.date.fromisoformat(new[6]), datetime.datetime.strptime(new[7], "%d/%m/%Y")
    plain = new[8].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert pii.pseudonymise(table(spark, []), "key").count() == 0


def test_card_numbers_beside_other_numbers(spark):
    """Made-up card numbers, with a security code, an expiry date or other numbers next to them."""
    card, spaced = "4539578763621486", "4539 5787 6362 1486"
    frames = ["{} 124", "{} 12/27", "1234 {}", "{} 1250 5", "{} 123-45-6789"]
    texts = [f.format(c) for f in frames for c in (card, spaced)] + [card + " 123"]  # all 19 digits pass the check too
    got = [r.text for r in pii.pseudonymise(table(spark, texts + [card, spaced]), "key").orderBy("doc_id").collect()]
    assert got[:8] == [f.format(c) for f in frames[:4] for c in got[-2:]]
    assert got[10] == got[-2] + " 123"
    assert all(g.startswith(c + " ") and "123-45-6789" not in g for g, c in zip(got[8:10], got[-2:]))


def test_month_first_dates_and_local_phone_numbers(spark):
    """Made-up dates and phone numbers."""
    phones = ["+33 6 12 34 56 78", "+61 2 9876 5432", "+44 (0)20 7946 0958", "555-123-4567", "1-555-123-4567", "555.123.4567", "555 123 4567", "06 12 34 56 78", "020 7946 0958", "0171 1234567"]
    dates = [f"{m:02}/{d}/{y}" for m in range(1, 13) for d in range(13, 29) for y in (1999, 2004)]
    got = [r.text for r in pii.pseudonymise(table(spark, [f"on {v}, then" for v in phones + dates]), "key").orderBy("doc_id").collect()]
    new = [re.fullmatch("on (.*), then", g)[1] for g in got]
    for old, text in zip(phones, new):
        assert text != old and re.sub("[0-9]", "0", text) == re.sub("[0-9]", "0", old)
        assert sum(a != b for a, b in zip(old, text)) >= 5
    found = [datetime.datetime.strptime(t, "%m/%d/%Y") for t in new[len(phones):]]
    assert len(set(found)) == len(dates) and all(d.day > 12 for d in found)


def test_phone_numbers_stay_linked_across_spellings(spark):
    """Made-up phone numbers."""
    spellings = [["+1 (876) 555-3199", "+1 876 555 3199", "+1-876-555-3199", "+18765553199", "(876) 555-3199", "876-555-3199", "1-876-555-3199"],
                 ["+44 (0)20 7946 0958", "+442079460958", "020 7946 0958"], ["+33 6 12 34 56 78", "06 12 34 56 78"]]
    for same in spellings:
        got = [r.text for r in pii.pseudonymise(table(spark, [f"call {v}!" for v in same]), "key").orderBy("doc_id").collect()]
        digits = [re.sub("[^0-9]", "", g) for g in got]
        least = min(digits, key=len).lstrip("0") if same[0][1] != "1" else min(digits, key=len)
        assert all(d.endswith(least) for d in digits) and not re.sub("[^0-9]", "", same[0]).endswith(least)
        assert [re.sub("[0-9]", "0", g) for g in got] == [re.sub("[0-9]", "0", f"call {v}!") for v in same]


def test_pseudonyms_in_very_long_texts(spark):
    """A megabyte each of digits, lists of numbers and dotted labels, around a made-up card number and address."""
    card, address = "4539 5787 6362 1486", "bob.smith42@mail.example.com"
    fill = ["7" * 1_000_000, "12 " * 333_000, "2 " * 100_000, "12345-" * 160_000, "a@" + "b." * 500_000, "x.1" * 330_000, "+1 " * 330_000, "(0) " * 250_000, "AB12 " * 200_000, "@" * 1_000_000]
    texts = [f"{f}; {card} {address} ;" for f in fill] + [f"12 {card} {address}"]
    got = [r.text for r in pii.pseudonymise(table(spark, texts), "key").orderBy("doc_id").collect()]
    new = re.fullmatch(r"12 ([0-9 ]{19}) (.*)", got[-1]).groups()
    assert new[0] != card and new[1] != address
    for text, old in zip(got, texts[:-1]):
        assert f"; {new[0]} {new[1]} ;" in text and len(text) == len(old)


def test_pseudonyms_are_a_permutation(spark):
    texts = [f"198.51.{a}.{b}" for a in range(4) for b in range(256)] + [f"{d:03}-00-0000" for d in range(1000)]
    got = [r.text for r in pii.pseudonymise(table(spark, texts), "key").collect()]
    assert len(set(got)) == len(texts)
    other = [r.text for r in pii.pseudonymise(table(spark, texts), "other key").collect()]
    assert sum(a == b for a, b in zip(got, other)) < 5


def test_checksum_of_ids_is_the_common_one(spark):
    row = packing.pack_documents(table(spark, ["a b"]), word_vocabulary()).selectExpr("crc32(ids) AS c", "ids").first()
    assert row.c == zlib.crc32(row.ids)

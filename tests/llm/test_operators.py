"""The training-data operators on small made-up rows, compared with plain Python versions."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import dom, extraction, golay, packing, preference, quality, repeats, shards, simhash, urls, warc
from quarry.llm.dom import Page
from quarry.llm.tables import smallest_hashes

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sol", "va") for c in ("", "da", "po", "xi", "ge")]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, a shared passage, an inner repeat, odd white space, NULLs and a column named like results."""
    shared = _text(1, 40)
    texts = [_text(2, 60), _text(2, 60), f"{_text(3, 9)}\n{shared}\t {_text(4, 30)}", f"{shared}  {_text(5, 25)}",
             f"{_text(6, 22)} {_text(6, 22)}", None, "", " \n", "one", "ka " * 50, f"{_text(7, 300)} é ü", _text(2, 60) + " end"]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, shared, 0), (3, texts[3], 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(3)


def test_shards_differ_by_one_row_and_slots_have_no_gaps(docs):
    got = shards.shuffle_into_shards(docs, 4, ["doc_id", "text"], seed=5)
    slots = collections.defaultdict(list)
    for r in got.collect():
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [3, 3, 4, 4]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = shards.shuffle_into_shards(docs.repartition(1), 4, ["doc_id", "text"], seed=5)
    assert sorted(map(str, got.collect())) == sorted(map(str, again.collect()))
    assert shards.shuffle_into_shards(docs.limit(0), 4, ["doc_id"]).count() == 0


@pytest.mark.parametrize("n", [1, 2, 7, 50, 101])
def test_permutation_reaches_every_number(spark, n):
    got = shards.permuted(spark.range(n), "id", "to", n, 3).collect()
    assert sorted(r.to for r in got) == list(range(n))


def test_repeated_passages_match_a_plain_search(docs):
    rows = {(r.doc_id is None, r.doc_id or 0, r.text): r.spans for r in repeats.repeated_spans(docs, sketch_bits=12).collect()}
    seen = set()
    for key in sorted(rows, key=lambda k: k[:2]):
        words = WORD.findall(key[2] or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert repeats.removed_words(key[2], rows[key]) == (len(words), len(gone), kept)
        assert WORD.findall(repeats.without_words(key[2], rows[key]) or "") == kept.split(" " if kept else None)
    assert repeats.repeated_spans(docs.limit(0), sketch_bits=12).count() == 0


@pytest.mark.parametrize("text", ["ka\n" * 3_000_000 + "lo mi", f"ka lo {'x' * (repeats.CHUNK + 1)}\tmi ka"])
def test_words_of_very_long_texts_keep_their_hashes(text):
    hashes, counts = repeats._word_hashes([text, "ka lo mi"])
    ka, lo, mi = hashes[-3:]
    words = WORD.findall(text)
    assert counts.tolist() == [len(words), 3]
    assert all(hashes[i] == {"ka": ka, "lo": lo, "mi": mi}[w] for i, w in enumerate(words) if len(w) == 2)


def test_quality_measures_match_a_plain_count(docs):
    for r in quality.judged(docs).collect():
        words = WORD.findall(r.text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = collections.Counter(windows)
        again = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))


def test_longest_site_rule_wins(spark):
    pages = [("http://A.Example.org/es/1", "example.org/es/", "block"), ("http://x.org/en/1", "org/", "allow"),
             ("https://example.org/en/17?q", "example.org/en/1", "block"), ("http://b.com/fr/", "com/fr/", "allow"),
             ("http://b.com/de/a#b", "com/de/", "block"), ("http://x.org", None, "allow"), ("nothing", None, "allow"),
             (None, None, "allow"), ("http://best-casino.net/en/", None, "block"), ("http://notexample.net/es/", None, "allow")]
    frame = spark.createDataFrame([(u, "clash") for u, _, _ in pages], "url string, host string")
    got = {r.url: (r.rule, r.verdict) for r in urls.judge_urls(frame, urls.SITE_RULES + urls.WORD_RULES).collect()}
    assert got == {u: (rule, verdict) for u, rule, verdict in pages}


def test_words_within_two_errors_share_a_codeword():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << golay.LENGTH, 500)
    for a, b in rng.integers(0, golay.LENGTH, (20, 2)):
        pairs = zip(golay.near_codewords(words), golay.near_codewords(words ^ (1 << a) ^ (1 << b) * (a != b)))
        assert all((set(x) & set(y)) - {-1} for x, y in pairs)


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(2)
    prints = [rng.getrandbits(63) for _ in range(30)]
    for _ in range(200):  # chains of fingerprints, each a few bits from an earlier one
        near = rng.choice(prints)
        prints.append(near ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 6))))
    prints = sorted(set(prints))
    root = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4 and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {p: new if r == old else r for p, r in root.items()}
    groups = simhash.fingerprint_groups(spark.createDataFrame([(p,) for p in prints], "print long"))
    got = {r.node: r.root for r in groups.collect()}
    assert {p: got.get(p, p) for p in prints} == root


def test_one_document_of_each_group_stays(spark, docs):
    kept = simhash.keep_one_of_each_group(spark, docs, "").collect()
    assert {0, 2, 3, 4, 5, 8, 9, 10} <= {r.doc_id for r in kept} and not {1, 6, 7} & {r.doc_id for r in kept}
    assert len({r.doc_id for r in kept}) == len(kept)


def test_encoder_agrees_with_the_tokenizer():
    """Made-up texts with odd white space, accents, digits, contractions and the special token's text."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(8)
    bits = [" ", "  ", "\n", " \n", "\t", "\r\n", "\xa0", "\u2003", "\x1c", "\x85", "it's", "I'LL", "é", "e\u0301", "12", "3.5", "!?", "a", "The", "𝄞", "_", "''"]
    texts = ["", " ", "  ", " a", "a ", "\n", "a <|endoftext|> b", *["".join(rng.choices(bits, k=30)) for _ in range(400)]]
    tokenizer = Tokenizer.from_file(path)
    for text in texts:
        assert packing.encoded(text, path).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.packed(packing.token_pieces(docs, path, ["doc_id"], length=64, with_ids=True), 64)
    filled = collections.defaultdict(list)
    for r in rows.collect():
        filled[r.sequence_id].append((r.offset, r.length, len(r.ids)))
    for pieces in filled.values():
        at = 0
        for offset, length, ids in sorted(pieces):
            assert offset == at and length == ids
            at += length
        assert at <= 64
    assert packing.sequences(rows).count() == len(filled)


def test_tightest_open_sequence_is_taken():
    sequence, offset = packing.best_fit(np.array([7, 6, 4, 3, 3]), 10)
    assert sequence.tolist() == [0, 1, 1, 0, 2] and offset.tolist() == [0, 0, 6, 7, 0]


def test_preferences_separate_held_out_texts(spark):
    rows = [(i, _text(i, 50) + "." if i % 2 else " ".join(f"{w}!!" for w in _text(i, 50).upper().split())) for i in range(80)]
    frame = spark.createDataFrame([*rows, (80, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    got = {r.doc_id: r for r in preference.scored(frame, labels).collect()}
    assert len(got) == 81 and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].predicted == i % 2 for i in range(40, 80)) >= 38


def test_derived_records_name_their_source(spark):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: b\r\n\r\n<title>T</title><p>a &amp; b<script>x</script><p>c"
    rows = [("<urn:1>", "http://a/", "2024-05-05T00:00:00Z", "sha1:ABC", bytearray(block)), (None, None, None, None, None)]
    made = warc.derivatives(spark.createDataFrame(
        rows, "record_id string, uri string, date string, payload_digest string, block binary")).collect()
    text = next(r for r in made if r.type == "conversion" and r.refers_to == "<urn:1>")
    assert text.block == "T\na & b\nc" and text.headers["WARC-Payload-Digest"] == "sha1:ABC"
    assert text.block_digest == warc.digest(text.block.encode()) and len(made) == 4
    assert '["X-A", "b"]' in next(r for r in made if r.type == "metadata" and r.refers_to).block


def test_articles_are_cut_out_of_new_layouts(spark):
    pages = spark.createDataFrame([(i, f"<p>{'</p><p>'.join(_text(100 * i + k, 5 + 9 * k) + '.' for k in range(6))}</p>")
                                   for i in range(40)], "page_id long, html string")
    forest = extraction.learned(pages)
    page = (f"<html><body><nav><ul><li><a href=/>Home</a></li></ul></nav><article><h1>A title</h1><p>{_text(1, 40)}.</p>"
            f"<p>{_text(2, 50)}.</p></article><footer>&copy; someone</footer></body></html>")
    assert extraction.main_texts([page, None, ""], forest) == [f"A title\n{_text(1, 40)}.\n{_text(2, 50)}.", "", ""]


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<body>", ""])
def test_head_may_lack_its_end_tag(start):
    page = dom.Page(f"<html><head><meta charset=utf-8><title>T</title>\n<noscript><img src=a></noscript>{start}some words")
    assert page.text([True] * len(page.tag)) == "some words"


def test_digest_of_empty_text():
    assert hashlib.sha256(repeats.removed_words(None, None)[2].encode()).hexdigest().startswith("e3b0c442")


@pytest.mark.parametrize("page", ["<p>one</p>" + "<a " * 300_000, "<p>one</p>" + "<a '" * 300_001, "<p>one</p>" + "<!" * 300_000,
                                  "<p>one</p>" + "<" * 1_000_000])
def test_a_page_of_tags_without_an_end_is_read_in_one_pass(page):
    began = time.monotonic()
    tree = Page(page)
    assert tree.tag[:2] == ["#", "p"] and time.monotonic() - began < 10


def test_a_quote_that_never_ends_costs_one_tag_only():
    assert [tag for tag in Page("<p class='x>one</p><div id=a>two</div>").tag] == ["#", "p", "div"]


def test_columns_named_like_helpers_are_kept(spark):
    row = spark.createDataFrame([("so it is", "a", "b", "http://x.com/de/1", "c")], "text string, _words string, _text string, url string, best string")
    measured = quality.judged(row).first()
    assert (measured["_words"], measured["_text"], measured.best, measured.n_words) == ("a", "b", "c", 3)
    judged = urls.judge_urls(row, urls.SITE_RULES).first()
    assert (judged["best"], judged["_words"], judged.verdict) == ("c", "a", "block")


def test_rows_for_fitting_are_those_with_the_smallest_hashes(spark):
    ids = spark.range(5000)
    expected = [r.id for r in ids.orderBy(F.xxhash64("id")).limit(100).collect()]
    assert [r.id for r in smallest_hashes(ids, "id", 100).collect()] == expected
    assert smallest_hashes(ids.limit(3), "id", 100).count() == 3 and smallest_hashes(ids.limit(0), "id", 100).count() == 0

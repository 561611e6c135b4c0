"""The text operators against brute force, round trips and the tokenizers' own libraries."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from text_rows import SCHEMA, documents, mixed_texts, sentence
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import (byte_pairs, language, packing, personal_data, quality, repeats, simhash,
                          sketches, token_counts, url_rules)
from starmart.llm.vocabulary import load_ranks, tokenizer_path


@pytest.fixture
def docs(spark):
    return documents(spark, mixed_texts())


def test_encoding_in_chunks_equals_whole_and_decodes_back(docs):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    texts = Counter((r.doc_id, r.text or "") for r in docs.collect())
    found = byte_pairs.decode(byte_pairs.encode(docs, path, chunk_chars=200, overlap_chars=60),
                              path).collect()
    assert Counter((r.doc_id, bytes(r.decoded).decode()) for r in found) == texts
    encode = load_ranks(path).encode_ordinary
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == \
        Counter((i, tuple(encode(t))) for i, t in texts.elements())


def test_token_counts_equal_the_library(docs):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    expected = Counter((r.doc_id, len((r.text or "").encode()),
                        len(library.encode(r.text or "", add_special_tokens=False).ids))
                       for r in docs.collect())
    found = token_counts.count_tokens(docs, path, chunk_chars=100).collect()
    assert Counter(map(tuple, found)) == expected


def test_packing_is_complete_and_gapless(docs):
    pieces = packing.cut(docs, tokenizer_path("byte_bpe_50k.json"), 64)
    packed = packing.pack(pieces, 64, group_pieces=20).collect()
    assert Counter(tuple(r)[:5] for r in packed) == Counter(map(tuple, pieces.collect()))
    ends: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def test_packed_sequences_hold_the_tokens(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    table = docs.where("doc_id between 1 and 8")
    found: dict[int, list[int]] = {}
    packed = packing.pack(packing.cut(table, path, 64), 64).collect()
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {r.doc_id: [*library.encode(r.text or "", add_special_tokens=False).ids, 0]
                     for r in table.collect()}


def test_swaps_empty_bins_that_best_fit_leaves():
    rng = random.Random(1)
    lengths = [rng.randint(1, 60) for _ in range(500)]
    bins = packing.pack_lengths(lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(500))
    assert all(sum(lengths[i] for i in b) <= 100 for b in bins)
    assert len(bins) <= -(-sum(lengths) // 100) + 1


def test_personal_data_equals_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]", "card": r"[0-9]([\x20-]?[0-9])+"}
    valid = {"email": lambda d: True, "phone": lambda d: 10 <= len(d) <= 15,
             "card": lambda d: 14 <= len(d) <= 19 and personal_data.passes_luhn(d)}
    parts = ["@", "a", "b.c", ".", "1", "23", "+", "-", " ", "4111 1111 1111 1111", "é", "x@y.de"]
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        expected = {(m.start(), m.end(), kind) for kind, p in patterns.items()
                    for m in re.finditer(p, text) if valid[kind](re.sub("[^0-9]", "", m[0]))}
        assert {s for s in personal_data.find_spans(text) if s[2] in patterns} == expected


# the identifiers here are made up for the test or are published examples
@pytest.mark.parametrize("before, identifier, after", [
    ("IBAN: ", "DE89 3704 0044 0532 0130 00", " and more"),
    ("IBAN ", "DE89370400440532013000", "."),
    ("my account is ", "GB82 WEST 1234 5698 7654 32", ""),
    ("account number: ", "12345678", ", due 2024"),
    ("Account no. ", "12345678", ""),
    ("account ", "1234 5678 90", " euros"),
    ("SSN ", "123-45-6789", ""),
    ("passport ", "C01X00T47", ""),
    ("passport no: ", "C01X00T47", ""),
    ("token = \"", "04dbebab91ab85687d33", "\""),
    ("password ", "hunter2hunter", ""),
    ("user_id: ", "user-1234", ""),
])
def test_identifiers_are_found_in_usual_spellings(before, identifier, after):
    assert personal_data.mask(before + identifier + after) == f"{before}[account]{after}"


@pytest.mark.parametrize("text", [
    "IBAN: DE89 3704 0044 0532 0130 01", "SSN 000-45-6789", "SSN 123-45-67890", "an account of 2024",
    "accounting 12345678", "passport control 2024", "the token 1000000", "account no"])
def test_wrong_formats_are_no_identifiers(text):
    assert personal_data.find_spans(text) == []


def test_masking_keeps_rows_and_columns(docs):
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    # an invented address
    assert personal_data.mask("to ann@example.com, now") == "to [email], now"


def test_repeats_equal_brute_force(docs):
    length = 50
    data = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    windows = Counter(b[i:i + length] for _, b in data for i in range(len(b) - length + 1))
    expected = Counter()
    for doc_id, b in data:
        gone = {j for i in range(len(b) - length + 1) if windows[b[i:i + length]] > 1
                for j in range(i, i + length)}
        expected[doc_id, bytes(x for i, x in enumerate(b) if i not in gone)] += 1
    found = repeats.remove_repeats(docs, length).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == expected
    cut = repeats.cut_repeats(docs, length)
    assert cut.columns == docs.columns and cut.count() == len(data)


def test_passages_of_over_fifty_words_are_cut(spark):
    rng = random.Random(6)
    # "w" and "v" differ, so the words beside a passage are never the same
    own = [" ".join(f"{c}{rng.randrange(10**6)}" for _ in range(30)) for c in "wvwvwv"]
    long, short = sentence(rng, 51), sentence(rng, 50)
    texts = [f"{own[0]} {long} {own[1]}", f"{own[2]}\n{long.replace(' ', '  ')}", None,
             f"{own[3]} {short}", f"{short} {own[4]}", "\u4e2d\u6587" * 9 + own[5]]
    table = documents(spark, texts).distinct()
    cut = repeats.cut_passages(table, corpus_pipeline.PASSAGE_WORDS)
    assert cut.columns == table.columns
    assert {r.doc_id: r.text for r in cut.where("doc_id is not null").collect()} == dict(enumerate(
        [f"{own[0]} {own[1]}", f"{own[2]}\n", *texts[2:]]))


@pytest.mark.parametrize("block", [simhash.BLOCK, 5])
def test_simhash_components_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)  # keys with more are split
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = {i: c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
              for i, c in enumerate(rng.choices(centres, k=400))}
    signed = [(i, p - (1 << 64) * (p >> 63)) for i, p in prints.items()]
    found = simhash.near_duplicates(
        spark.createDataFrame(signed, "doc_id bigint, fingerprint bigint"), 3).collect()
    component = {i: i for i in prints}
    for _ in prints:
        new = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
               for i in prints}
        if new == component:
            break
        component = new
    assert {r.doc_id: r.component_id for r in found} == component


def test_one_document_of_each_group_stays(docs):
    kept = [r.doc_id for r in simhash.keep_one_of_each(docs, 3, 3).collect()]
    assert None in kept and 1 in kept and not {2, 3} & set(kept)  # 1 to 3 have no words


def test_one_row_stays_however_ids_repeat(spark):
    rng = random.Random(8)
    first, second, third = (sentence(rng, 90) for _ in range(3))
    rows = [(1, first), (1, first), (None, first), (None, second), (None, second), (1, third)]
    table = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in rows], SCHEMA)
    kept = simhash.keep_one_of_each(table, 3, 3)
    assert kept.columns == table.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == \
        Counter([(1, first), (None, second), (1, third)])


def test_rows_are_judged_by_their_own_text(spark):
    good = sentence(random.Random(9), 90)
    rows = [(1, good), (1, "too short"), (None, good), (None, "too short"), (2, None)]
    table = spark.createDataFrame([(i, t, "en", None, 0) for i, t in rows], SCHEMA)
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    kept = quality.keep_good(table, none)
    assert kept.columns == table.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, good), (None, good)])


def test_cutoffs_are_certified_only_with_enough_labels():
    histogram = np.zeros((2, quality.GRID + 1), int)
    histogram[0, 30], histogram[1, 2] = 100, 1000
    assert quality.best_cutoff(histogram, 0.01, 0.01) is not None
    histogram[1, 2] = 100
    assert quality.best_cutoff(histogram, 0.01, 0.01) is None


def test_quality_without_labels_uses_base_rules(spark, docs):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    judged = quality.judge(docs, none).collect()
    assert len(judged) == docs.count() and all(r.kept != r.base_failed for r in judged)
    assert quality.repeated_words("a b c d e x a b c d e".encode().split()) == 10


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("".join(rng.choices(letters, k=5)) for _ in range(40)), lang, None, 0)
            for i in range(60) for lang, letters in (("aa", "abcde"), ("zz", "vwxyz"))]
    table = spark.createDataFrame([*rows, (999, None, "aa", None, 0), (998, "12", None, None, 0)],
                                  SCHEMA)
    found = language.identify(table, language.learn(table.where("doc_id < 30"))).collect()
    expected = Counter((r.doc_id, r.lang if r.doc_id < 900 else "und") for r in table.collect())
    assert Counter((r.doc_id, r.lang_pred) for r in found) == expected


def test_url_rules(spark):
    urls = ["http://A.example.net/en/1?x", "http://b.net/de/", "http://x.org/fr/2", "nothing", None,
            "http://example.com/de/3", "http://q.com/de/4", "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
             "org/fr/": "allow"}
    found = {r.page_id: r for r in url_rules.judge_urls(pages, rules).collect()}
    assert [found[i].rule for i in range(8)] == ["example.net/en/", "net/", "org/fr/", None, None,
                                                 "example.com/de/", None, None]
    assert found[0].host == "a.example.net" and found[0].path == "/en/1"
    assert found[6].verdict == "block" and found[4].verdict == "allow"


def test_mined_url_rules_hold_beyond_their_labels(spark):
    urls = [f"http://{host}/{path}/{host}{path}{i}" for i in range(5)
            for host, path in (("example.com", "de"), ("b.net", "de"), ("b.net", "fr"))]
    asked = ["http://example.com/fr/", "http://example.com/es/", "http://x.org/de/"]
    pages = spark.createDataFrame(list(enumerate(asked + urls)), "page_id bigint, url string")
    found = {r.page_id: r.verdict for r in url_rules.judge_urls(
        pages, {"net/": "block", "example.com/de/": "block"}).collect()}
    # "de" is blocked by both listed rules, each without the other; "com" by one only
    assert [found[i] for i in range(3)] == ["allow", "allow", "block"]


def test_fingerprints_compare_texts(spark):
    rng = random.Random(4)
    texts = [sentence(rng, 2000), sentence(rng, 2000), "one", ""]
    table = spark.createDataFrame([(i * 10, t) for i, t in enumerate(texts)],
                                  "doc_id bigint, text string")
    rows = {r.doc_id: r for r in sketches.edit_stability(table).collect()}
    assert len(rows) == 4 and abs(rows[0].near_edited - 1 / 3) < 0.1 and rows[0].near_next < 0.05
    assert rows[30].fingerprint == "" and rows[20].fingerprint != ""


def test_fingerprints_compare_ordinary_texts(spark):
    rng = random.Random(10)
    table = spark.createDataFrame([(i, sentence(rng, 250)) for i in range(100)],
                                  "doc_id bigint, text string")
    found = [r.near_edited for r in sketches.edit_stability(table).collect()]
    assert all(abs(x - 1 / 3) < 0.2 for x in found)


def test_operators_take_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeats.cut_repeats(none, 50).count() == 0
    assert simhash.keep_one_of_each(none, 3, 3).count() == 0
    assert personal_data.mask_personal_data(none).count() == 0
    assert sketches.edit_stability(none).count() == 0
    assert packing.pack(packing.cut(none, tokenizer_path("byte_bpe_50k.json"), 64), 64).count() == 0

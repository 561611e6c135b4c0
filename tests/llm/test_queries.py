"""The queries over stored tables against plain Python that states what they return."""

from __future__ import annotations

import random
import re
import zlib
from hashlib import sha256

import pytest
import xxhash
from text_rows import SCHEMA, mixed_texts, sentence

from starmart.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# numbers, addresses and names below are made up for the test
PERSONAL = ["ann@site.org, ann@site and a.b+c@x-y.co.uk.", "10.0.0.1 1.2.3.4.5.6.7.8 300.1.1.1 é 9.9.9.999",
            "4111 1111 1111 1111 and 4111-1111-1111-1112, 12345678901234", "+44 (20) 7946-0958 or +1 2 3",
            "+4111 1111 1111 1111 10.1.1.1@a.b"]


def made_up_texts():
    rng = random.Random(8)
    long = sentence(rng, 300)
    return [*mixed_texts(), *PERSONAL, long, long[:900] + " zz", long.upper(), "a b c d e\n" * 5 + "| # a",
            "one two three four five six seven eight nine", "Line one\n\n \nLine one\nline two\n", "é" * 7]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A folder of made-up tables, and the documents' texts by id."""
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = {i * 3 - 20: t for i, t in enumerate(made_up_texts())}
    spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in texts.items()],
                          SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in texts], "doc_id bigint, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    return folder, {i: t or "" for i, t in texts.items()}


def hexed(text):
    return sha256(text.encode()).hexdigest()


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[ -]", "", m)) <= 19
                 and luhn(re.sub("[ -]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.findall("[0-9]", m)) <= 15)}
    order = list(kinds)
    return sorted(((m.start(), order.index(kind), m.end(), kind) for kind, (pattern, valid) in kinds.items()
                   for m in re.finditer(pattern, text) if valid(m[0])))


def test_personal_data(spark, stored):
    folder, texts = stored
    for row in queries.personal_data_spans(spark, folder).collect():
        spans = base_spans(texts[row.doc_id])
        assert row[1:5] == tuple(sum(s[3] == k for s in spans) for k in ("email", "ip", "card", "phone"))
        assert row.base_sha256 == hexed(",".join(f"{k}:{a}:{b}" for a, _, b, k in spans))
        assert {f"{k}:{a}:{b}" for a, _, b, k in spans} <= set(row.spans.split(","))


def test_url_verdicts(spark, tmp_path):
    rng = random.Random(1)
    hosts = ["example.com", "shop.example.com", "example.net", "a.net", "annet", "b.org", "Org", "x.y"]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/de/a', '/en/', '/fr/x?y#z'])}"
            for _ in range(300)] + [None, "", "no scheme", "a://B.NET/?q=://c", "x://example.com#/de/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string") \
        .write.parquet(f"{tmp_path}/pages.parquet")
    for row in queries.url_verdicts(spark, str(tmp_path)).collect():
        _, found, rest = (urls[row.page_id] or "").partition("://")
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [rule for rule in queries.URL_RULES
                   if f".{host}".endswith("." + rule.partition("/")[0])
                   and path.startswith("/" + rule.partition("/")[2])]
        rule = max(fitting, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == queries.URL_RULES[rule] if rule else row.verdict in ("allow", "block")


def test_fingerprint_stability(spark, stored):
    folder, texts = stored
    rows = {r.doc_id: r for r in queries.fingerprint_stability(spark, folder).collect()}
    ids = sorted(texts)
    assert sorted(rows) == ids
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, half = texts[i], len(texts[i]) // 2
        edited = text[:len(text) - half] + texts[following][:half]
        row = rows[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hexed(edited))
        assert 0 <= row.near_edited <= 1
        if rows[following].fingerprint == row.fingerprint:
            assert row.near_next == 1
        if edited == text:
            assert row.near_edited == 1 and row.edited_fingerprint == row.fingerprint


def simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [words[i:i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_fingerprints(spark, stored):
    folder, texts = stored
    prints = {i: simhash(t) for i, t in texts.items()}
    rows = queries.simhash_components(spark, folder).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    for r in rows:
        linked = {i for i, p in prints.items() if (p ^ prints[r.doc_id]).bit_count() <= 3}
        assert r.component_id <= min(linked)


def test_quality_verdicts(spark, stored):
    folder, texts = stored
    for row in queries.quality_verdicts(spark, folder).collect():
        text = texts[row.doc_id]
        words, seen, repeated = WORD.findall(text), set(), set()
        for i in range(len(words) - 4):
            if sum(words[j:j + 5] == words[i:i + 5] for j in range(len(words) - 4)) > 1:
                repeated |= set(range(i, i + 5))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        duplicates = sum(line in seen or seen.add(line) is not None for line in lines)
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert row[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                            duplicates, len(repeated), failed)
        assert not (failed and row.kept)


def test_languages_learn_from_other_documents(spark, tmp_path):
    """Two made-up languages with their own letters; held-out labels are wrong on purpose."""
    rng = random.Random(3)
    rows = []
    for i in range(120):
        lang = "xa" if i % 2 else "xb"
        text = " ".join("".join(rng.choices("abcde" if i % 2 else "defgh", k=5)) for _ in range(40))
        held_out = zlib.crc32(str(i).encode()) % 3 == 1
        rows.append((i, text, "wrong" if held_out else lang, None, 0))
    rows += [(500, None, "xa", None, 0), (501, "12 34 !", "xb", None, 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    for row in queries.languages(spark, str(tmp_path)).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert row.lang_pred == ("und" if row.doc_id >= 500 else "xa" if row.doc_id % 2 else "xb")
        assert 0 <= row.score <= 1


@pytest.mark.parametrize("query,columns", [
    (queries.byte_pair_ids, "doc_id n_tokens ids_sha256 decoded_sha256"),
    (queries.repeated_passages, "doc_id n_bytes n_removed n_spans kept_sha256 kept_text"),
    (queries.packed_sequences, "doc_id piece start length ids_crc32 sequence_id offset"),
    (queries.word_token_counts, "doc_id n_bytes n_tokens over_limit"),
    (queries.exact_copy_groups, "doc_id keep_id group_size kept text_sha256"),
    (queries.filter_order_audit, "part filter_order step kept removed redundant unique_fails good_lost "
                                 "toxic_lost shapley"),
    (queries.tamper_check, "doc_id leaf subroot root proof_sha256 folded_root verified"),
], ids=lambda x: getattr(x, "__name__", ""))
def test_columns_and_digests(spark, stored, query, columns):
    folder, texts = stored
    found = query(spark, folder)
    assert found.columns == columns.split()
    for row in found.collect():
        if "decoded_sha256" in found.columns:
            assert row.decoded_sha256 == hexed(texts[row.doc_id])
        if "kept_text" in found.columns:
            assert row.kept_sha256 == hexed(row.kept_text)
            assert row.n_bytes - row.n_removed == len(row.kept_text.encode())
        if "verified" in found.columns:
            assert row.verified == (zlib.crc32(str(row.doc_id).encode()) % 7 != 0)

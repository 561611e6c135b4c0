"""The operators of this package over the stored tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (byte_pairs, exact_copies, filter_audit, language, manifest, packing, personal_data, quality, repeats, simhash,
                          sketches, token_counts, url_rules)
from starmart.llm.vocabulary import tokenizer_path
from starmart.sources.tables import materialize, read_table

SEQUENCE_TOKENS = 2048
REPEAT_BYTES = 400
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
             "org/fr/": "allow"}
BASE_KINDS = ("email", "ip", "card", "phone")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data: counts by kind and all spans."""
    found = personal_data.personal_spans(read_table(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the listed rule that says so."""
    return url_rules.judge_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def fingerprint_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint, and how like it is to an edited text's and to the next one's."""
    return sketches.edit_stability(read_table(spark, sf_dir, "documents"))


def byte_pair_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids, and of the bytes they decode to."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode(read_table(spark, sf_dir, "documents"), ranks)
    return byte_pairs.decode(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash and the component of near duplicates it belongs to."""
    prints = materialize(simhash.fingerprints(read_table(spark, sf_dir, "documents"),
                                              SHINGLE_WORDS))
    return simhash.near_duplicates(prints, MAX_DISTANCE).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats long passages of the corpus, and a digest of the rest."""
    cut = repeats.remove_repeats(read_table(spark, sf_dir, "documents"), REPEAT_BYTES)
    return cut.select("doc_id", "n_bytes",
                      (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"), "kept_text")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences, and a digest of them."""
    pieces = packing.cut(read_table(spark, sf_dir, "documents"),
                         tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality counts, and whether the rules keep it."""
    judged = quality.judge(read_table(spark, sf_dir, "documents"),
                           read_table(spark, sf_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "n_capitals", "n_lines")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language as predicted from its text; a third is held out of the learning."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language.identify(docs, language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def word_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's size in tokens, and whether it exceeds one training sequence."""
    return token_counts.count_tokens(
        read_table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json")
    ).withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def filter_order_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five text filters removes from each source, in each order of applying them."""
    return filter_audit.audit_orders(materialize(filter_audit.count_failures(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))))


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of equal texts, and whether it is the one that stays."""
    return exact_copies.equal_texts(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))


def tamper_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, tried on rows of which some were changed afterwards.

    Where 7 divides the id's CRC-32, the document's n_chars grows by one, and
    its proof must no longer lead to the root.
    """
    docs = read_table(spark, sf_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [F.col("n_chars") + 1 if i == 3 else field for i, field in enumerate(fields)]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select("doc_id", "lang", manifest.leaf_digest(*fields).alias("leaf"),
                         F.when(tampered, manifest.leaf_digest(*changed)).alias("found"))
    folded = manifest.fold(F.coalesce("row.found", "row.leaf"), F.col("proof"))
    return manifest.prove(leaves, "lang", "doc_id").select(
        "row.doc_id", "row.leaf", "subroot", "root",
        manifest.siblings_digest(F.col("proof")).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))

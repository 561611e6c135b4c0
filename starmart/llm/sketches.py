"""Document fingerprints that can be merged and that compare texts of very unequal length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.tables import materialize

SHINGLE_WORDS = 5
#: One shingle hash in so many is kept, so a text of 250 words has about 60.
SCALE = 4


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE) -> Column:
    """The text's distinct shingle hashes below a fixed bound, in order.

    The bound doesn't depend on the text, so the union of two sketches is the
    sketch of both texts, and the share of one in another estimates how much
    of the text is in the other.  The smallest hash always stays, so that
    short texts have one.  Words are lower-cased; a text with fewer words than
    a shingle is one shingle, and one without words (or null) has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"),
                     lambda w: w != "")
    bound = -(1 << 63) + (1 << 64) // scale

    def hashed(words: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - shingle_words + 1)),
            lambda i: F.xxhash64(F.slice(words, i, shingle_words)))
        # inside a transform, `h` is computed once however often it is used
        return F.transform(F.array(hashes), lambda h: F.array_sort(F.array_distinct(
            F.array_append(F.filter(h, lambda x: x < bound), F.array_min(h)))))[0]

    return F.transform(F.array(words), lambda w: F.when(
        F.size(w) > 0, hashed(w)).otherwise(F.array().cast("array<bigint>")))[0]


def written(hashes: Column) -> Column:
    """A sketch as a string of 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of both texts' shingles that they have in common, from 0 to 1."""
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
        F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the first text's shingles that are in the second."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def followers(ids: DataFrame) -> DataFrame:
    """Adds next_id to rows with distinct doc_ids; the last is followed by the first.

    Ids are sorted in ranges, and each range's last id takes the first of the
    next range.  So only one row for each range is compared across ranges.
    """
    ranges = materialize(ids.repartitionByRange("doc_id")
                         .withColumn("range", F.spark_partition_id()))
    heads = ranges.groupBy("range").agg(F.min("doc_id").alias("head"))
    in_order = Window.orderBy("range")
    first = F.first("head").over(in_order)
    next_heads = heads.select("range", F.coalesce(F.lead("head").over(in_order), first)
                              .alias("next_head"))
    within = F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    return (ranges.withColumn("within", within).join(next_heads, "range")
            .withColumn("next_id", F.coalesce("within", "next_head"))
            .drop("range", "within", "next_head"))


def edit_stability(docs: DataFrame) -> DataFrame:
    """How each text's fingerprint compares with its edited text's and the next text's.

    The edited text has its last half replaced by as much of the next
    document's start, in order of doc_id.  Gives (doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next,
    kept_in_edited).

    Null texts are empty.  Rows without an id have no place in the order and
    are left out; rows that repeat an id are each compared with every row of
    the next id.
    """
    texts = (docs.where("doc_id is not null")
             .select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    order = (followers(texts.groupBy("doc_id").agg(F.max(half).alias("half")))
             .withColumnRenamed("doc_id", "id"))
    # both joins read `texts` unchanged, so Spark shuffles the texts once
    starts = (texts.join(order, F.col("doc_id") == F.col("next_id"))
              .select(F.col("id").alias("doc_id"), F.left("text", F.col("half")).alias("next_start"),
                      sketch(F.col("text")).alias("next_sketch")))
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_start", half))
    sketched = (texts.join(starts, "doc_id")
                .select("doc_id", "text", "next_sketch", edited.alias("edited"))
                .select("doc_id", F.length("text").cast("long").alias("n_chars"),
                        F.sha2("edited", 256).alias("edited_sha256"), "next_sketch",
                        sketch(F.col("text")).alias("own"),
                        sketch(F.col("edited")).alias("changed")))
    own, changed = F.col("own"), F.col("changed")
    return sketched.select("doc_id", "n_chars", "edited_sha256",
                           written(own).alias("fingerprint"),
                           written(changed).alias("edited_fingerprint"),
                           likeness(own, changed).alias("near_edited"),
                           likeness(own, F.col("next_sketch")).alias("near_next"),
                           containment(own, changed).alias("kept_in_edited"))

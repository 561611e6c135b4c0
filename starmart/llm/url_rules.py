"""Allowing and blocking URLs by listed rules, and by rules mined from what those decide."""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of the labelled URLs that a token combination needs.
MIN_SUPPORT = 0.01
#: Share of a combination's URLs that must have the verdict.
MIN_CONFIDENCE = 0.8
DEFAULT = "allow"
LABEL = "verdict="


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without a `://`."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def listed_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits the columns host and path, or null.

    A rule is a host and a path's start, as in `example.com/de/`.  It fits the
    host and its subdomains.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, path = rule.split("/", 1)
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) \
            & F.col("path").startswith("/" + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def tokens() -> Column:
    """The distinct words of the columns host and path, marked by where they stand."""
    def marked(mark: str, column: str) -> Column:
        words = F.filter(F.split(F.lower(column), r"[^\p{L}\p{N}]+"), lambda w: w != "")
        return F.transform(words, lambda w: F.concat(F.lit(mark), w))

    return F.array_distinct(F.concat(marked("host:", "host"), marked("path:", "path")))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (words, verdict, confidence, support) from (host, path, verdict).

    FP-growth finds the combinations of words that are common among the
    labelled URLs; those that mostly go with one verdict become rules.
    """
    baskets = labelled.select(F.array_append(tokens(), F.concat(F.lit(LABEL), "verdict"))
                              .alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=min_support,
                     minConfidence=min_confidence).fit(baskets).associationRules
    return (mined.where(F.col("consequent")[0].startswith(LABEL))
            .select(F.col("antecedent").alias("words"),
                    F.substring(F.col("consequent")[0], len(LABEL) + 1, 100).alias("verdict"),
                    "confidence", "support"))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Each row of `urls` (host, path, ...) with each mined rule that fits it.

    An inverted index files each rule under its longest word, which is rarely
    a common one, so a URL meets few rules besides those that fit.
    """
    longest = F.element_at(F.array_sort(F.transform(
        "words", lambda w: F.struct(F.length(w).alias("n"), w.alias("word")))), -1)["word"]
    return (urls.withColumn("tokens", tokens()).withColumn("word", F.explode("tokens"))
            .join(rules.withColumn("word", longest), "word")
            .where(F.size(F.array_except("words", "tokens")) == 0).drop("word", "tokens"))


def confirmed_rules(labelled: DataFrame, rules: DataFrame, min_support: float = MIN_SUPPORT,
                    min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """The mined rules that also hold on labels they were not mined from.

    `labelled` (host, path, rule, verdict) says which listed rule gave each
    label.  A mined rule may just repeat a listed one with conditions
    dropped.  So each listed rule's URLs are left out in turn: where the
    others alone would give the mined rule, it must hold on those left out.  A
    rule that is never tested so, or fails once, is dropped.
    """
    counts = (fitting_rules(labelled.withColumnsRenamed({"rule": "listed", "verdict": "label"}), rules)
              .groupBy(*rules.columns, "listed")
              .agg(F.count("*").alias("n"), F.count_if(F.col("label") == F.col("verdict")).alias("hits"))
              .groupBy(*rules.columns)
              .agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"),
                   F.collect_list(F.struct("n", "hits")).alias("parts")))

    def given_by_others(part):
        n, hits = F.col("n") - part["n"], F.col("hits") - part["hits"]
        # support is hits over all labels, so this is the share that the others keep
        return (hits >= min_confidence * n) & (
            F.col("support") * hits >= min_support * F.col("hits")) & (hits > 0)

    tested = F.filter("parts", given_by_others)
    return (counts.where((F.size(tested) > 0) & F.forall(
        tested, lambda part: part["hits"] >= min_confidence * part["n"])).select(*rules.columns))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest rule's verdict for distinct (host, path); URLs that no rule fits are left out.

    Ties go to the better supported rule, then to the one with more words.
    """
    return (fitting_rules(urls.select("host", "path"), rules)
            .groupBy("host", "path")
            .agg(F.max(F.struct("confidence", "support", F.size("words").alias("n"), "verdict"))
                 .alias("best"))
            .select("host", "path", F.col("best.verdict").alias("mined"), "best.confidence"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """A verdict for every row: (page_id, host, path, rule, verdict, confidence).

    Listed rules decide first, and what they decide are the labels that
    further rules are mined from, if they hold beyond those labels.  URLs that nothing fits are allowed, null
    and malformed ones too.  `confidence` is that of a mined rule.  Repeated
    rows and rows without an id each give a row; a URL is judged once.
    """
    host, path = split_url(F.col(url_col))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    split = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    listed = split.withColumn("rule", listed_rule(rules)).withColumn(
        "listed", verdicts[F.col("rule")])
    labelled = listed.where("listed is not null").select("host", "path", "rule",
                                                         F.col("listed").alias("verdict"))
    mined = confirmed_rules(labelled, mine_rules(labelled))
    open_urls = listed.where("listed is null").select("host", "path").distinct()
    return (listed.join(match_rules(open_urls, mined), ["host", "path"], "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("listed", "mined", F.lit(DEFAULT)).alias("verdict"),
                    F.when(F.col("listed").isNull(), F.col("confidence")).alias("confidence")))

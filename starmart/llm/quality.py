"""Quality rules whose cutoffs come with a limit on how many good documents they reject."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import column_ddl, map_rows
from starmart.sources.tables import materialize

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
SPACES = "\t\n\v\f\r "

#: Shares of a text that are high in junk; a rule rejects a text above its cutoff.
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "repeated words": "n_repeat_words / n_words",
    "repeated lines": "n_dup_lines / n_lines",
}
#: Cutoffs tried are multiples of 1 / GRID.
GRID = 50
#: Largest share of a stratum's good documents that one rule may reject.
MOST_REJECTED = 0.01
#: Probability that any rule in any stratum exceeds that share.
ERROR = 0.05

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals",
          "n_lines")


def measure(docs: DataFrame, stratum_col: str = "lang", id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """Counts of every row's whole text: (doc_id, stratum, *COUNTS, base_failed).

    A null text has no words.  base_failed marks texts of under 10 words, and
    those with over a fifth of their words in repeated passages.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return map_rows(texts, lambda: lambda doc_id, stratum, text: (doc_id, stratum, *counts(text)),
                    f"{column_ddl(texts, 'doc_id')}, stratum string, "
                    + ", ".join(f"{c} bigint" for c in COUNTS)).withColumn(
        "base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))


def counts(text: str) -> tuple[int, ...]:
    """The numbers named in `COUNTS`."""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    capitals = np.frombuffer(data, np.uint8) - np.uint8(65) < 26
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), int(np.count_nonzero(capitals)),
            len(lines))


def repeated_words(words: list[bytes]) -> int:
    """Words within windows of `WINDOW_WORDS` words that the text has twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        j = first.setdefault(window, i)
        if j != i:
            covered[i:i + WINDOW_WORDS] = covered[j:j + WINDOW_WORDS] = b"\1" * WINDOW_WORDS
    return sum(covered)


def fit_cutoffs(measured: DataFrame, labels: DataFrame,
                most_rejected: float = MOST_REJECTED, error: float = ERROR) -> DataFrame:
    """Cutoffs (stratum, rule, cutoff) from labelled documents (doc_id, quality of 0 or 1).

    A cutoff is certified if so few of the stratum's good documents lie above
    it that, were their true share above `most_rejected`, this would be
    improbable by the exact binomial distribution.  The error is divided by
    the number of rules and strata; cutoffs are tested from the most lenient
    on until one fails, which needs no further correction.  The certified
    cutoff that best tells bad from good is taken.  A rule without one
    rejects nothing in that stratum.

    Spark counts documents by stratum, rule and step of the grid; only these
    counts reach the driver.
    """
    steps = F.explode(F.array(*(
        F.struct(F.lit(rule).alias("rule"),
                 F.least(F.lit(GRID), F.ceil(share(rule) * GRID)).cast("int").alias("step"))
        for rule in RULES))).alias("at")
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    table = (measured.where("not base_failed").join(known, "doc_id")
             .select("stratum", "quality", steps)
             .groupBy("stratum", "at.rule", "at.step", "quality").count().collect())
    histograms: dict[tuple[str, str], np.ndarray] = {}
    for stratum, rule, step, quality, n in table:
        histograms.setdefault((stratum, rule), np.zeros((2, GRID + 1), int))[quality, step] += n
    chosen = [(stratum, rule, cutoff)
              for (stratum, rule), histogram in sorted(histograms.items())
              if (cutoff := best_cutoff(histogram, most_rejected, error / len(histograms)))]
    return measured.sparkSession.createDataFrame(chosen, "stratum string, rule string, cutoff double")


def share(rule: str):
    return F.coalesce(F.expr(f"try_divide({RULES[rule].replace(' / ', ', ')})"), F.lit(0.0))


def best_cutoff(histogram: np.ndarray, most_rejected: float, error: float) -> float | None:
    """The certified cutoff with the largest gap between the bad and good shares above it."""
    bad, good = histogram
    best, cutoff = 0.0, None
    for step in range(GRID - 1, 0, -1):
        above = int(good[step + 1:].sum())
        if binomial_cdf(above, int(good.sum()), most_rejected) > error:
            break
        gap = bad[step + 1:].sum() / max(bad.sum(), 1) - above / good.sum()
        if gap > best:
            best, cutoff = gap, step / GRID
    return cutoff


def binomial_cdf(k: int, n: int, p: float) -> float:
    """The probability of at most `k` successes in `n` trials."""
    return min(1.0, sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                                 + i * math.log(p) + (n - i) * math.log1p(-p))
                        for i in range(k + 1)))


def judge(docs: DataFrame, labels: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Counts and verdict of every row: the columns of `measure`, and kept.

    Repeated rows and rows without an id each give a row.  Without labels
    only the base rules reject.
    """
    measured = materialize(measure(docs, stratum_col))
    return with_verdict(measured, cutoffs_by_stratum(measured, labels))


def cutoffs_by_stratum(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """(stratum, cutoffs) with a map from rule to cutoff."""
    return (fit_cutoffs(measured, labels).groupBy("stratum")
            .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))


def with_verdict(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Adds kept to measured rows."""
    fails = [F.coalesce(share(rule) > F.col("cutoffs")[rule], F.lit(False)) for rule in RULES]
    rejected = F.col("base_failed")
    for fail in fails:
        rejected = rejected | fail
    return (measured.join(cutoffs, "stratum", "left").withColumn("kept", ~rejected)
            .drop("cutoffs"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` (doc_id, text, lang, ...) that the rules keep.

    Each row is judged by its own text, whether its id is repeated or missing.
    A null text has no words, so it goes.  An empty table stays empty, and
    other columns are kept as they are, whatever their names.
    Texts are measured once for the cutoffs and once for the verdicts, so no
    text is stored or shuffled.  The cutoffs are a few rows for each stratum,
    already gathered when they were fitted, so they are broadcast.
    """
    cutoffs = F.broadcast(cutoffs_by_stratum(measure(docs), labels))
    rows = docs.select(F.struct("*").alias("row"), "lang", "text")
    return (with_verdict(measure(rows, id_col="row"), cutoffs).where("kept")
            .select(*(F.col("doc_id")[c].alias(c) for c in docs.columns)))

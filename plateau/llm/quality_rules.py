"""Quality rules with a verdict per host, in DataFrame expressions only.

Every document is measured on its whole text and held against a few rules.
Failures are summed per host (the document's ``source``), and each host's
failure rate is shrunk towards the corpus rate with a beta prior fitted to all
hosts, so a host with three documents is not condemned for two bad ones. A
document is kept when it passes the base rule and its host's rate is acceptable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.llm.text import has_word, let, words
from plateau.session import stage_table

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
MAX_HOST_RATE = 0.5
_LEAST_PRIOR, _MOST_PRIOR = 1.0, 1e6


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a five-word window which occurs at least twice in the text."""
    starts = F.when(F.size(tokens) >= WINDOW, F.sequence(F.lit(0), F.size(tokens) - WINDOW))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(WINDOW)]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(placed, lambda p: F.filter(p, lambda w, k: (
            (F.get(p, k - 1)["h"] == w["h"]) | (F.get(p, k + 1)["h"] == w["h"]))))
        ordered = F.array_sort(F.transform(repeated, lambda w: w["i"]))
        gaps = let(ordered, lambda o: F.transform(o, lambda at, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(o, k + 1) - at, F.lit(WINDOW)))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def measured(documents: DataFrame) -> DataFrame:
    """``documents`` with the measures of the rules and ``base_failed``, ``rule_failed``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def measures(tokens: Column) -> Column:
        return F.struct(F.size(tokens).cast("long").alias("n_words"),
                        F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
                        repeated_words(tokens).cast("long").alias("n_repeat_words"))

    lines = F.filter(F.split(text, "\n"), has_word)
    m = F.col("_m")
    measured = documents.withColumn("_m", let(words(text), measures)).withColumns({
        "n_words": m["n_words"], "word_chars": m["word_chars"],
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": let(lines, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("long"),
        "n_repeat_words": m["n_repeat_words"]}).drop("_m")
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", base).withColumn(
        "rule_failed", base | (2 * F.col("n_symbols") > F.col("n_words")))


def host_rates(measures: DataFrame) -> DataFrame:
    """Per ``source``: its documents, failures and shrunk failure rate ``host_rate``.

    The prior's mean is the corpus rate. Its strength follows from how much more
    the hosts' rates vary than chance alone would make them.
    """
    hosts = stage_table(measures.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("rule_failed").alias("failed")), "hosts")
    n, failed, total = F.col("n"), F.col("failed"), F.sum("n")
    rate = F.sum("failed") / total
    chance = rate * (1 - rate)
    spread = F.sum(failed * failed / n) - total * rate * rate - (F.count(F.lit(1)) - 1) * chance
    variance = F.try_divide(spread, total - F.sum(n.cast("double") * n) / total)
    strength = F.when(variance > 0, F.greatest(F.lit(_LEAST_PRIOR), F.least(
        F.lit(_MOST_PRIOR), chance / variance - 1))).otherwise(F.lit(_MOST_PRIOR))
    mean, weight = hosts.agg(rate).scalar(), hosts.agg(strength).scalar()
    return hosts.withColumn("host_rate", (failed + weight * mean) / (n + weight))


def judged_documents(documents: DataFrame) -> DataFrame:
    """Per document its measures, ``host_rate`` and whether it is ``kept``.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. A NULL text has no words and fails the base rule; documents with a
    NULL source form one host. Repeated rows are judged alike. An empty table
    gives an empty result.
    """
    measures = stage_table(measured(documents.select("doc_id", "text", "source")).drop("text"), "measures")
    rates = stage_table(host_rates(measures).select(F.col("source").alias("host"), "host_rate"), "host-rates")
    return (measures.join(rates, F.col("source").eqNullSafe(F.col("host")), "left").drop("host", "rule_failed")
            .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= MAX_HOST_RATE)))


def kept_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules keep, with their own columns.

    The texts stay where they are: they are measured again instead of being
    shuffled to meet a verdict, and only the rejected hosts are joined.
    """
    measures = measured(documents.select("text", "source"))
    rejected = stage_table(host_rates(measures).where(F.col("host_rate") > MAX_HOST_RATE)
                           .select(F.col("source").alias("_host")), "rejected-hosts")
    rows = measured(documents.select(F.struct("*").alias("_row"), "text", "source")).where("NOT base_failed")
    return (rows.join(rejected, F.col("source").eqNullSafe(F.col("_host")), "left_anti")
            .select("_row.*"))


def documents_by_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judged_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))

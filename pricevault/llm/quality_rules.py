"""Quality rules for single documents, sharpened by how their host does as a whole.

A document fails outright if it is very short or mostly repeats itself. Milder faults (many symbols, many
repeated lines, odd word lengths) are common on good pages too. They count only on hosts where they are the
rule: per host, the share of faulty documents is shrunk towards the corpus by a beta prior fitted to all
hosts, so a host with few documents is never condemned by one of them. Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.sources.tables import read_table, reliable_checkpoint

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _trim(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACES))


def split_words(text: Column) -> Column:
    """The words of a text, cut at ASCII white space."""
    trimmed = _trim(text)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _covered(places: Column, span: int) -> Column:
    """How many positions runs of ``span`` words cover that begin at these sorted places."""
    gaps = F.zip_with(places, F.slice(places, 2, F.size(places)), lambda a, b: F.least(F.lit(span), F.coalesce(b - a, F.lit(span))))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of three words found twice or more in the text."""

    def places(hashes: Column) -> Column:
        """Where runs begin that are not unique: equal hashes are neighbours once sorted."""
        marked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(marked, lambda s: F.sort_array(F.filter(F.transform(
            F.arrays_zip(s["i"].alias("i"), s["h"].alias("h"), F.slice(s["h"], 2, F.size(s)).alias("after"), F.concat(F.array(F.lit(None).cast("long")), s["h"]).alias("before")),
            lambda z: F.when((z["before"] == z["h"]) | (z["after"] == z["h"]), z["i"]),
        ), lambda i: i.isNotNull())))

    runs = lambda w: F.transform(F.slice(F.arrays_zip(w, F.slice(w, 2, F.size(w)), F.slice(w, 3, F.size(w))), 1, F.size(w) - 2), lambda z: F.xxhash64(z))
    count = _let(_let(words, runs), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_let(places(h), lambda p: _covered(p, 3))))
    return F.when(F.size(words) < 4, 0).otherwise(count).cast("long")


def rule_figures(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per row: ``doc_id``, ``host``, a hash of the text and the counts that the rules use. Null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: _trim(x) != "")
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"), text.alias("text"), split_words(text).alias("words"), lines.alias("lines"))
        .select(
            "doc_id", "host", F.xxhash64("text").alias("text_key"),
            F.size("words").cast("long").alias("n_words"),
            F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
            (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
        )
    )


def judge_documents(docs: DataFrame, host: str = "source", min_words: int = 50, most_repeated: int = 50, host_limit: float = 0.5) -> DataFrame:
    """Figures and verdict of every row: ``base_failed`` by the outright rules, ``kept`` by all of them.

    A document is dropped if it fails outright, or if it has a milder fault and its host's shrunk share of
    faulty documents is over ``host_limit``. Null hosts form one host. Repeated rows stay and count each.
    """
    n = F.col("n_words")
    figures = rule_figures(docs, host).withColumns({
        "base_failed": (n < min_words) | (100 * F.col("n_repeat_words") > most_repeated * n),
        "faulty": (10 * F.col("n_symbols") > n) | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines")) | (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n),
    })
    figures = reliable_checkpoint(figures)
    hosts = figures.groupBy("host").agg(F.count("*").alias("n"), F.sum((F.col("base_failed") | F.col("faulty")).cast("long")).alias("bad"))
    rate = F.col("bad") / F.col("n")
    fitted = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance")).first()
    mean, variance = fitted["mean"] or 0.0, fitted["variance"] or 0.0
    weight = max(mean * (1 - mean) / variance - 1, 1.0) if variance else 1000.0  # of the prior, in documents
    bad_hosts = hosts.filter((F.col("bad") + mean * weight) / (F.col("n") + weight) > host_limit).select(F.col("host").alias("bad_host"), F.lit(True).alias("host_failed"))
    return (
        figures.join(bad_hosts, F.col("host").eqNullSafe(F.col("bad_host")), "left")
        .withColumn("host_failed", F.coalesce("host_failed", F.lit(False)))
        .withColumn("kept", ~F.col("base_failed") & ~(F.col("host_failed") & F.col("faulty")))
        .drop("bad_host")
    )


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule figures and verdicts of all documents, with ``source`` as the host."""
    judged = judge_documents(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failed")

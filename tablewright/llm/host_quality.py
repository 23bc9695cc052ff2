"""Quality rules per document, and a verdict on each host from how often its documents fail them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import ASCII_SPACE, WORD
from tablewright.sinks.files import materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A host is refused when, after shrinking, more than this share of its documents fails.
MAX_HOST_FAILURES = 0.5

# Every run of three words, as a hash.
_RUNS = """
CASE WHEN size(_words) < 3 THEN cast(array() AS array<bigint>) ELSE
  transform(sequence(0, size(_words) - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])) END
"""
# Where any run repeats: runs with their position, equal ones side by side.
_SORTED_RUNS = """
CASE WHEN size(array_distinct(_runs)) = size(_runs) THEN cast(array() AS array<struct<h: bigint, i: int>>) ELSE
  sort_array(transform(_runs, (h, i) -> struct(h AS h, i AS i))) END
"""
_REPEATED_RUNS = """
sort_array(transform(
  filter(_sorted, (run, k) ->
    coalesce(get(_sorted, k - 1).h = run.h, false) OR coalesce(get(_sorted, k + 1).h = run.h, false)),
  run -> run.i))
"""
# Each repeated run adds the words that the one before it doesn't cover.
_COVERED_WORDS = """
aggregate(_repeated, struct(0 AS words, -3 AS last),
  (sum, i) -> struct(sum.words + least(3, i - sum.last) AS words, i AS last), sum -> sum.words)
"""


def text_facts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add to each row what the rules look at (all bigint, 0 for a NULL text).

    ``n_words`` and ``word_chars`` count words and their characters, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line, ``n_repeat_words`` words
    inside any run of three words that the text holds at least twice.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    symbols = F.length(body) - F.length(F.translate(body, SYMBOLS, ""))
    return (
        docs.withColumn("_words", F.regexp_extract_all(body, F.lit(WORD), F.lit(0)))
        .withColumn("_lines", F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)))
        .withColumn("_runs", F.expr(_RUNS))
        .withColumn("_sorted", F.expr(_SORTED_RUNS))
        .withColumn("_repeated", F.expr(_REPEATED_RUNS))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.translate(body, ASCII_SPACE, "")).cast("long"),
                "n_symbols": symbols.cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.expr(_COVERED_WORDS).cast("long"),
            }
        )
        .drop("_words", "_lines", "_runs", "_sorted", "_repeated")
    )


def host_likeness(hosts: float, documents: float, squares: float, failures: float, failure_squares: float) -> float:
    """How alike the documents of one host are in whether they fail: 0 if only chance tells hosts apart, below 1.

    This is the correlation within hosts, from the spread of their failure rates.  Of the documents per host,
    ``documents`` and ``squares`` are the sums of n and n * n; of failures, ``failure_squares`` sums f * f / n.
    A beta prior counts as much as 1 / likeness - 1 documents.
    """
    rate = failures / max(documents, 1.0)
    by_chance = hosts - 1
    possible = documents - squares / max(documents, 1.0) - by_chance
    if not 0 < rate < 1 or possible <= 0:
        return 0.0
    spread = (failure_squares - documents * rate * rate) / (rate * (1 - rate))
    return min(max((spread - by_chance) / possible, 0.0), 0.99)


def judge_hosts(facts: DataFrame, host: str) -> DataFrame:
    """(host, documents, failures, failure_rate, host_refused) from rows of (host, base_failed).

    Rates are shrunk towards the rate of all hosts by a beta prior.  How strong it is depends on how much more
    the hosts differ than chance alone makes hosts of their sizes differ.  If they don't, all are judged by the
    overall rate; so a small host isn't refused for a few documents.
    """
    hosts = facts.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures")
    )
    n, failed = F.col("documents").cast("double"), F.col("failures").cast("double")
    sums = hosts.agg(F.count("*"), F.sum(n), F.sum(n * n), F.sum(failed), F.sum(failed * failed / n)).first()
    alike = host_likeness(*(x or 0.0 for x in sums))
    mean = (sums[3] or 0.0) / (sums[1] or 1.0)
    shrunk = (failed * alike + mean * (1 - alike)) / (n * alike + 1 - alike)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_refused", shrunk > MAX_HOST_FAILURES)


def apply_rules(spark: SparkSession, docs: DataFrame, host: str = "source", key: str = "doc_id") -> DataFrame:
    """(key, host, the counts of :func:`text_facts`, base_failed, failure_rate, kept) for every row.

    A document fails the base rules with fewer than 50 words, or when more than half its words lie in
    repeated runs.  It is kept if it passes and its host isn't refused.  Rows with a NULL host form one
    host.  Repeated rows are judged row by row; an empty table gives no rows.
    """
    slim = docs.select(F.col(key).alias("key"), F.col(host).alias("origin"), F.col("text").alias("text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    facts = materialize(spark, text_facts(slim).drop("text").withColumn("base_failed", failed), "quality-facts")
    hosts = judge_hosts(facts, "origin").select("host", "failure_rate", "host_refused")
    judged = facts.join(hosts, F.col("origin").eqNullSafe(F.col("host"))).drop("host")
    judged = judged.withColumn("kept", ~F.col("base_failed") & ~F.col("host_refused")).drop("host_refused")
    return judged.withColumnsRenamed({"key": key, "origin": host})

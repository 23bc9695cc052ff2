"""Verdicts on web addresses: listed rules first, and a classifier of the words in an address for the rest.

Host names run words together ("freecasinogames").  The likeliest split, by how often the pages' own text uses
each word, gives the words back.  A naive Bayes classifier learns from the addresses that the rules decide, and
judges the others by their words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import text_key
from tablewright.operators.joins import join_by_common_keys
from tablewright.shipping import ship_by_value
from tablewright.sinks.files import materialize

ship_by_value(__name__)

# Words of advertising, tracking, gambling and adult sites.  Together they weigh like SUSPECT_SHARE of all words
# in blocked addresses, so that such sites are known before any rule names one.
SUSPECT_WORDS = (
    "ad ads adserver advert adverts affiliate banner banners bet betting bingo casino clickbait clicks jackpot "
    "poker popunder popup porn sex slots spam track tracker trackers tracking viagra xxx"
).split()
SUSPECT_SHARE = 0.2
# Longer stretches of letters are never one word.
LONGEST_WORD = 24
LETTERS = r"\p{L}+"

# Every stretch of up to LONGEST_WORD letters of a name, once.
_STRETCHES = f"""
array_distinct(flatten(transform(sequence(1, length(name)), i ->
  transform(sequence(1, least({LONGEST_WORD}, length(name) - i + 1)), n -> substring(name, i, n)))))
"""


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty for NULL or an address without ``://``."""
    host, path = (F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", k) for k in (1, 2))
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, capitals, small), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """Text and verdict of the longest of ``rules`` (verdict, "host/path") that fits; NULL if none does.

    A rule fits its host and all subdomains, for paths that start with its own.
    """
    text = verdict = F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        text, verdict = F.when(fits, F.lit(rule)).otherwise(text), F.when(fits, F.lit(decision)).otherwise(verdict)
    return text, verdict


def word_counts(texts: DataFrame, text: str) -> DataFrame:
    """(word, n): how often the texts use each word of up to LONGEST_WORD letters, in lower case, outside tags."""
    plain = F.regexp_replace(text, r"<[^>]*>", " ")
    words = texts.select(F.explode(F.regexp_extract_all(F.lower(plain), F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") <= LONGEST_WORD).groupBy("word").agg(F.count("*").alias("n"))


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words that make up ``name``, each as likely as its share of all ``total`` words.

    A stretch that isn't a known word is ten times less likely with every letter.
    """
    cost, begin = [0.0], [0]
    for end in range(1, len(name) + 1):
        best = (math.inf, 0)
        for start in range(max(0, end - LONGEST_WORD), end):
            n = counts.get(name[start:end])
            word = math.log(total / n) if n else math.log(total + 1) + (end - start - 1) * math.log(10)
            best = min(best, (cost[start] + word, start))
        cost.append(best[0])
        begin.append(best[1])
    words, end = [], len(name)
    while end:
        words.append(name[begin[end] : end])
        end = begin[end]
    return words[::-1]


def split_names(spark: SparkSession, names: DataFrame, counts: DataFrame) -> DataFrame:
    """``names`` (name, ...) with the ``words`` of each name.

    The counts of a name's own stretches come by a join, so no task needs the whole vocabulary.
    """
    counts = materialize(spark, counts, "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 1
    stretches = names.select("name", F.explode(F.expr(_STRETCHES)).alias("word"))
    known = stretches.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known"))

    def split(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            words = []
            for name, found in zip(*(batch.column(batch.schema.get_field_index(c)) for c in ("name", "known")), strict=True):
                known_words = {w["word"]: w["n"] for w in found.as_py() or ()}
                words.append(split_name(name.as_py(), known_words, total))
            kept = [c for c in batch.schema.names if c != "known"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(words, pa.list_(pa.string()))], [*kept, "words"])

    kinds = ", ".join(f"{c} {kind}" for c, kind in names.dtypes)
    return names.join(known, "name", "left").mapInArrow(split, f"{kinds}, words array<string>")


def judge_urls(
    spark: SparkSession, pages: DataFrame, rules: Sequence[tuple[str, str]], key: str = "page_id", url: str = "url", text: str = "html"
) -> DataFrame:
    """(key, host, path, rule, verdict, score) for every row of ``pages``.

    ``rules`` are pairs like ("block", "example.org/es/"); the longest one that fits decides, and ``rule`` is its
    text.  Otherwise ``rule`` is NULL and the words of host and path decide: ``score`` is the log-odds of "block"
    against "allow", learned from all addresses that a rule decides, and "block" needs more than 0.

    A NULL address, or one without ``://``, has an empty host and path and the verdict that most decided
    addresses have.  Repeated rows teach, and are judged, row by row.  An empty table gives no rows.  NULL texts
    add no words.  Other columns are not read.
    """
    host, path = split_url(F.col(url))
    parsed = pages.select(F.col(key).alias("key"), text_key(F.col(url)).alias("mark"), host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(rules, F.col("host"), F.col("path"))
    parsed = parsed.withColumns({"rule": rule, "ruled": verdict})
    names = F.regexp_extract_all(F.lower(F.concat_ws("/", "host", "path")), F.lit(LETTERS), F.lit(0))
    blocked, allowed = (F.count_if(F.coalesce(F.col("ruled") == v, F.lit(False))) for v in ("block", "allow"))

    seen = parsed.select("ruled", F.explode(names).alias("name")).groupBy("name").agg(
        F.count("*").alias("n"), blocked.alias("blocked"), allowed.alias("allowed")
    )
    seen = materialize(spark, split_names(spark, materialize(spark, seen, "url-names"), word_counts(pages, text)), "url-words")
    scores, prior = _learn(seen, parsed.agg(blocked, allowed).first())

    open_ = parsed.where("ruled IS NULL").groupBy("key", "mark").agg(F.first(names).alias("names"))
    places = open_.select("key", "mark", F.explode("names").alias("name"))
    # A name like "www" stands in most addresses.
    n_places = seen.agg(F.sum("n")).first()[0] or 0
    scored = join_by_common_keys(places, scores, "name", "n", n_places)
    sums = scored.groupBy("key", "mark").agg(F.sum("score").alias("sum"))
    sums = sums.withColumnsRenamed({"key": "_key", "mark": "_mark"})

    judged = parsed.join(sums, F.col("key").eqNullSafe(F.col("_key")) & (F.col("mark") == F.col("_mark")), "left")
    score = F.when(F.col("ruled").isNull(), F.coalesce("sum", F.lit(0.0)) + prior)
    learned = F.when(score > 0, "block").otherwise("allow")
    return judged.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), score.alias("score"))


def _learn(names: DataFrame, urls: tuple[int, int]) -> tuple[DataFrame, float]:
    """(name, n, score) with the summed log-odds of each name's words, and the log-odds before any word.

    ``names`` are (name, n, blocked, allowed, words), ``urls`` the numbers of blocked and allowed addresses.
    """
    words = names.select("name", "n", "blocked", "allowed", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))
    n_words, blocked, allowed = (x or 0 for x in counts.agg(F.count("*"), F.sum("blocked"), F.sum("allowed")).first())
    suspect = F.when(F.col("word").isin(SUSPECT_WORDS), SUSPECT_SHARE / len(SUSPECT_WORDS)).otherwise(0.0)
    in_blocked = (F.col("blocked") + 1) / (blocked + n_words + 1) * (1 - SUSPECT_SHARE) + suspect
    in_allowed = (F.col("allowed") + 1) / (allowed + n_words + 1)
    odds = counts.select("word", F.log(in_blocked / in_allowed).alias("odds"))
    scores = words.join(odds, "word").groupBy("name").agg(F.first("n").alias("n"), F.sum("odds").alias("score"))
    return scores, math.log((urls[0] + 1) / (urls[1] + 1))

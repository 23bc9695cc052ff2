"""Main text of web pages: the maximum-scoring run of words and tags.

A page is read as words and tags in order.  Words score by what they stand in and tags always score below
zero, with weights learned from pages that mark their article themselves.  One linear scan finds the run
with the best sum, and its blocks are the text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import bounded_sample
from tablewright.shipping import ship_by_value

ship_by_value(__name__)

# Weights are learned from about so many pages at most, picked by a hash of their address.
MAX_TRAINING_PAGES = 2_000
MOST = 3.0
# For what no labelled page shows.
UNKNOWN_WORD = 1.0
UNKNOWN_TAG = -0.3
# A tag costs at least this much.
LEAST_TAG_COST = 0.1

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|template)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)>"""
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = {f"h{level}": level for level in range(1, 7)}
# An opening tag ends an open element of these kinds first.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
_NEVER_TEXT = frozenset("head nav footer aside button select dialog menu svg canvas object audio video map".split())
# "has-sidebar" or "no-sidebar" name what an element has, not what it is.
_SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe"
    r"|sidebar|side|widget|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|copyright|comments?|replies"
    r"|respond|disqus|related|recommended|share|sharing|social|pagination|pager|login|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Within the article, these also name its own parts ("entry-header", "side-effects"); what stands there decides.
_OFTEN_ITS_OWN = re.compile(
    r"(?:^|[\s_-])(?:banner|side|nav|navbar|navigation|menu|header|masthead|footer|share|sharing|social|login|search)(?=$|[\s_-])",
    re.IGNORECASE,
)
# What readers write can be longer than the article.
_READERS_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|replies|respond|disqus)(?:$|[\s_-])", re.IGNORECASE)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass(slots=True)
class Token:
    """A tag, or the words between two tags.  ``block`` numbers the block of text that words belong to."""

    kind: str
    text: str | None
    block: int
    side: bool  # in a menu, footer, advert or the like
    labelled: bool  # in what the page marks as its article


@dataclass(slots=True)
class Mark:
    """An element that looks like a menu, advert or the like; the first one stands for the whole page."""

    outer: int  # the mark around it
    firm: bool = False  # whatever it holds
    readers: bool = False  # named like readers' comments
    in_article: bool = False
    doubtful: bool = False  # named like something at the side, but perhaps a part of the article
    # What stands in it, but in no mark inside it: level of the highest heading, words that are neither links nor headings.
    heading: int = 9
    text: int = 0
    # What stands anywhere in it: an article, the highest heading, words that aren't links, those of the article.
    article: bool = False
    highest: int = 9
    words: int = 0
    article_words: int = 0
    linked_words: int = 0


def _at_side(marks: list[Mark]) -> list[bool]:
    """Whether what stands in each mark is at the side.

    Forms and elements with telling names can also be wrapped around the article.  They are if they hold at
    least half of its words (of the page's, if it marks no article) and either the article's own element, or
    a higher heading than stands around them, or all text but headings.  A long notice holds none of these.

    Doubtful ones within the article are at the side if most of their words are links, as in a menu, or if they
    have no words.
    """
    for mark in reversed(marks[1:]):
        outer = marks[mark.outer]
        mark.highest = min(mark.highest, mark.heading)
        outer.highest = min(outer.highest, mark.highest)
        mark.firm |= mark.readers and mark.highest > 1
        if not mark.firm:
            outer.article |= mark.article
            outer.words += mark.words
            outer.article_words += mark.article_words
            outer.linked_words += mark.linked_words
    page = marks[0]
    no_headings = min(page.highest, page.heading) == 9
    side = [False]
    for mark in marks[1:]:
        outer = marks[mark.outer]
        if mark.doubtful:
            side.append(side[mark.outer] or mark.firm or mark.linked_words >= mark.words)
            continue
        n, total = (mark.article_words, page.article_words) if page.article_words else (mark.words, page.words)
        wrapped = mark.article or mark.highest < outer.heading or not outer.text or (no_headings and not mark.in_article)
        side.append(side[mark.outer] or mark.firm or not (n and 2 * n >= total and wrapped))
    return side


def read_page(page: str) -> list[Token]:
    """Tags and text of a page in order.  Comments, scripts and styles are left out."""
    found: list[Token] = []
    marks, marks_of = [Mark(0)], []  # the latter for each token
    # Open elements: name, innermost mark, whether they are in the article.
    stack: list[tuple[str, int, bool]] = [("", 0, False)]
    block, at = 0, 0

    def add(kind: str, text: str | None, mark: int) -> None:
        found.append(Token(kind, text, block, False, stack[-1][2]))
        marks_of.append(mark)

    def add_text(until: int) -> None:
        if until > at and (text := page[at:until]):
            name = next((n for n, _, _ in reversed(stack) if n not in _INLINE), "")
            _, mark, labelled = stack[-1]
            add(f"word in {name}", text, mark)
            n_words = len(text.split())
            if any(n == "a" for n, _, _ in stack):
                marks[mark].linked_words += n_words
            else:
                marks[mark].words += n_words
                marks[mark].article_words += n_words * labelled
                marks[mark].text += n_words * (name not in _HEADINGS)

    def close(names: set[str]) -> None:
        """End the innermost open element of these names with all in it, unless a table or list holds it."""
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in names:
                del stack[k:]
                return
            if stack[k][0] in ("ul", "ol", "dl", "table"):
                return

    for match in _MARKUP.finditer(page):
        add_text(match.start())
        at = match.end()
        name = (match["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            add("br", " ", stack[-1][1])
            continue
        if name not in _INLINE:
            block += 1
        if match["end"]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            mark = stack[depth or -1][1]
            if depth:
                del stack[depth:]
        else:
            if name in _ENDS:
                close(_ENDS[name])
            elif name not in _INLINE and name not in _VOID:
                close({"p"})
            _, mark, labelled = stack[-1]
            labelled = labelled or name in ("article", "main")
            marks[mark].article |= name in ("article", "main")
            marks[mark].heading = min(marks[mark].heading, _HEADINGS.get(name, 9))
            if name in _NEVER_TEXT or (name == "header" and not labelled):
                marks.append(Mark(mark, firm=True))
                mark = len(marks) - 1
            elif not marks[mark].firm and name not in ("html", "body", "article", "main"):
                names = [a or b or c for a, b, c in _NAMES.findall(match["attributes"])]
                if name == "form" or any(map(_SIDE_NAMES.search, names)):
                    readers = any(map(_READERS_NAMES.search, names))
                    sure = name == "form" or any(_SIDE_NAMES.search(_OFTEN_ITS_OWN.sub(" ", n)) for n in names)
                    marks.append(Mark(mark, readers=readers, in_article=labelled, doubtful=labelled and not sure))
                    mark = len(marks) - 1
            if name not in _VOID:
                stack.append((name, mark, labelled))
        if name not in _INLINE:
            add(f"<{name}>", None, mark)
    add_text(len(page))
    side = _at_side(marks)
    for token, mark in zip(found, marks_of, strict=True):
        token.side = side[mark]
    return found


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest positive sum; (0, 0) if there is none."""
    best, start, end, total, begin = 0.0, 0, 0, 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, begin = 0.0, i
        total += score
        if total > best:
            best, start, end = total, begin, i + 1
    return start, end


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the best run, a line for each block; empty for a page without any."""
    tokens = read_page(page or "")
    start, end = best_run(_scores(tokens, weights))
    blocks: dict[int, list[str]] = {}
    for token in tokens[start:end]:
        if token.text is not None and not token.side:
            blocks.setdefault(token.block, []).append(token.text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def _scores(tokens: list[Token], weights: dict[str, float]) -> list[float]:
    """A score for each token.

    What stands at the side isn't in the text anyway, so inside the article such a block costs no more than
    a tag, however long it is, and doesn't end the run.  If the page marks no article, that holds everywhere.
    """
    scores = [_score(t, weights) for t in tokens]
    marked = any(t.labelled for t in tokens)
    cost = 0.0
    for k, token in enumerate(tokens):
        if not token.side:
            cost = 0.0
        elif token.labelled or not marked:
            scores[k] = max(min(scores[k], 0.0), -LEAST_TAG_COST - cost)
            cost += scores[k]
    return scores


def _score(token: Token, weights: dict[str, float]) -> float:
    if token.text is None:
        return weights.get(token.kind, UNKNOWN_TAG)
    n_words = len(token.text.split())
    return n_words * (-MOST if token.side else weights.get(token.kind, UNKNOWN_WORD))


def learn_weights(pages: DataFrame, page: str = "html", key: str = "url") -> dict[str, float]:
    """Log-odds, for each kind of word and tag, of standing in the part that a page marks as its article.

    Pages without such a mark teach nothing; if no page has one, the defaults hold.
    """

    def count(batches: Iterator) -> Iterator:
        import pandas as pd

        for frame in batches:
            counts: Counter = Counter()
            for text in frame[page]:
                tokens = read_page(text)
                if any(t.labelled for t in tokens):
                    for t in tokens:
                        if not (t.side and t.text is not None):
                            counts[t.kind, t.labelled] += 1 if t.text is None else len(t.text.split())
            rows = [(kind, labelled, n) for (kind, labelled), n in counts.items()]
            yield pd.DataFrame(rows, columns=["kind", "labelled", "n"])

    sample = bounded_sample(pages.where(F.col(page).isNotNull()).select(page, key), key, MAX_TRAINING_PAGES)
    counts = sample.select(page).mapInPandas(count, "kind string, labelled boolean, n bigint").groupBy("kind")
    totals = counts.agg(
        F.sum(F.when(F.col("labelled"), F.col("n")).otherwise(0)).alias("inside"),
        F.sum(F.when(F.col("labelled"), 0).otherwise(F.col("n"))).alias("outside"),
    )
    weights = {}
    for kind, inside, outside in totals.collect():  # no more than the sample has
        odds = max(-MOST, min(MOST, math.log((inside + 1) / (outside + 1))))
        weights[kind] = min(odds, 0.0) - LEAST_TAG_COST if kind.startswith("<") else odds
    return weights


def extract_text(spark: SparkSession, pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    ``text`` is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments: one line for each block, character references decoded, white space single.  A page that is
    NULL, empty or has no text gives an empty text.  Repeated rows are read row by row; other columns are
    not read.  ``weights`` come from :func:`learn_weights`, over the same pages if not given.
    """
    known = learn_weights(pages) if weights is None else weights

    def extract(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            texts = pa.array([main_text(page.as_py(), known) for page in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")

"""Source mixing, quality rules, toxicity, page texts and archive audits on small made-up rows."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from tablewright.llm.archive_fixity import audit_replica
from tablewright.llm.host_quality import apply_rules, judge_hosts
from tablewright.llm.html_text import best_run, extract_text, main_text
from tablewright.llm.mixing import apportion, mix_sources, mixed_documents
from tablewright.llm.toxicity import DECLINE, score_documents, segments, train

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_apportion_gives_seats_to_the_highest_quotients(spark):
    rnd = random.Random(6)
    rows, want = [], {}
    for g in range(25):
        shares = {k: rnd.choice([0, 1, 7, 50, rnd.randint(1, 5000)]) for k in range(rnd.randint(1, 12))}
        shares[0] += 1
        seats, won = rnd.choice([0, 1, 5, 200]), Counter()
        for _ in range(seats):
            won[min(shares, key=lambda k: (-Fraction(shares[k], 2 * won[k] + 1), k))] += 1
        rows += [(g, k, float(s), seats) for k, s in shares.items()]
        want |= {(g, k): won[k] for k in shares}
    df = spark.createDataFrame(rows, "g int, k int, share double, seats bigint")
    assert {(r.g, r.k): r.quota for r in apportion(df, ["g"], "k", "share", "seats").collect()} == want


def test_mix_comes_near_its_targets(spark, docs, no_docs, rows):
    mix = mix_sources(spark, docs).collect()
    assert sorted((r.doc_id, r["size"]) for r in mix) == sorted((r[0], len(WORD.findall(r[1] or ""))) for r in rows)
    assert all(0 <= r.taken <= 2 * r["size"] for r in mix)
    by = defaultdict(list)
    for r in mix:
        by[r.source].append(r)
    for found in by.values():
        assert found[0].source_size == sum(r["size"] for r in found)
        assert abs(sum(r.taken for r in found) - found[0].target) <= 16
    assert abs(sum(f[0].target for f in by.values()) - 1.5 * sum(f[0].source_size for f in by.values())) < 1e-6
    assert sorted(map(str, mix)) == sorted(map(str, mix_sources(spark, docs.repartition(3)).collect()))
    mixed = mixed_documents(spark, docs)
    assert mixed.columns == docs.columns
    # Whole documents only, so a source is off by less than the one document that is taken in part.
    texts = {(r[0], r[2], r[1]) for r in rows}
    words = Counter()
    for r in mixed.collect():
        assert (r.doc_id, r.source, r.text) in texts
        words[r.source] += len(WORD.findall(r.text))
    for source, found in by.items():
        part = max((r["size"] for r in found if r["size"] and r.taken % r["size"]), default=0)
        assert abs(words[source] - sum(r.taken for r in found)) <= part
    assert mix_sources(spark, no_docs).count() == mixed_documents(spark, no_docs).count() == 0


def test_mix_takes_long_documents_whole(spark):
    sizes = {"a": 260_000, "b": 255_000, "c": 250_000}
    docs = spark.range(60).selectExpr("id AS doc_id", "element_at(array('a', 'b', 'c'), int(id % 3) + 1) AS source")
    size = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair))[F.col("source")]
    docs = docs.withColumn("text", F.repeat(F.lit("w "), size)).repartition(8)
    taken = mix_sources(spark, docs)
    assert taken.where("taken % size > 0").count() > 10
    mixed = mixed_documents(spark, docs).groupBy("source", F.length("text").alias("n")).count().collect()
    assert all(r.n == 2 * sizes[r.source] for r in mixed)
    targets = {r.source: r.target / r.source_size for r in taken.collect()}
    copies = {r.source: r["count"] / 20 for r in mixed}
    assert all(abs(copies[source] - target) < 0.25 for source, target in targets.items())
    # Repeated rows are rounded together, not each by the same draw.
    repeated = spark.range(300).selectExpr("1 AS doc_id", "element_at(array('a', 'b', 'c'), int(id % 3) + 1) AS source", "'some words' AS text")
    want = mix_sources(spark, repeated).agg(F.sum("taken") / 2).first()[0]
    assert abs(mixed_documents(spark, repeated).count() - want) <= 3


def test_quality_counts_equal_plain_python(spark, docs, no_docs, rows):
    def facts(text):
        words = WORD.findall(text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed

    got = apply_rules(spark, docs).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter((r.doc_id, *(r[n] for n in names)) for r in got) == Counter((r[0], *facts(r[1])) for r in rows)
    assert apply_rules(spark, no_docs).count() == 0


def test_host_of_failing_documents_is_refused(spark):
    good = " ".join(f"w{k}" for k in range(60))
    rows = [(k, good, "fine.example") for k in range(200)] + [(200 + k, "short" if k % 10 else good, None) for k in range(100)]
    rows += [(400, "short", "new.example"), (401, good, "new.example")]
    judged = apply_rules(spark, spark.createDataFrame(rows, "doc_id int, text string, site string"), host="site").collect()
    kept = Counter((r.site, r.kept) for r in judged if not r.base_failed)
    assert kept == {("fine.example", True): 200, (None, False): 10, ("new.example", True): 1}


def test_equal_small_hosts_are_not_refused_by_chance(spark):
    rnd = random.Random(12)
    rows = [(k, f"small{k // 3}", rnd.random() < 0.3) for k in range(6000)]
    rows += [(6000 + k, "bad", k % 10 > 0) for k in range(60)]
    facts = spark.createDataFrame(rows, "doc_id int, host string, base_failed boolean")
    alike = judge_hosts(facts.where("host != 'bad'"), "host")
    assert alike.where("host_refused").count() == 0 and alike.where("abs(failure_rate - 0.3) > 0.15").count() == 0
    assert [r.host for r in judge_hosts(facts, "host").where("host_refused").collect()] == ["bad"]
    assert judge_hosts(facts.limit(0), "host").count() == 0


def test_segments_are_the_maximal_ones():
    rnd = random.Random(7)
    for _ in range(300):
        scores = [rnd.choice([0, 0, 0, 1.0, 0.3, 2.0]) for _ in range(rnd.randint(0, 14))]
        found = segments([(k, s) for k, s in enumerate(scores) if s])

        def split(a, b):
            """The best segment of a stretch, then those left and right of it."""
            values = [s or -DECLINE for s in scores]
            options = [(sum(values[i : j + 1]), i - j, -i) for i in range(a, b) for j in range(i, b) if scores[i] and scores[j]]
            if not options:
                return []
            total, length, i = max((round(t, 9), n, i) for t, n, i in options)
            i, j = -i, -i - length
            return [*split(a, i), (i, j, total), *split(j + 1, b)]

        assert [(a, b, round(s, 9)) for a, b, s in found] == split(0, len(scores))


def test_toxic_words_and_their_forms_are_found(spark):
    rnd = random.Random(8)
    plain = ["".join(rnd.choices("aeioulmnrst", k=6)) for _ in range(4000)]

    def text(bad, n=80):  # made-up insults
        return " ".join([*rnd.sample(plain, n), *(["grobnak" + rnd.choice(["", "s", "ish", "ed"])] * bad)])

    rows = [(k, text(2 * (k % 5 == 0)), int(k % 5 == 0)) for k in range(400)]
    rows += [(1000, text(1) + " grobnakery", None), (1001, text(0, 2000), None), (1002, None, None), (1003, "", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = train(spark, df.drop("toxic"), df.select("doc_id", "toxic"))
    got = {r.doc_id: r for r in score_documents(df, model).collect()}
    assert all(got[k].predicted == toxic for k, _, toxic in rows if toxic is not None)
    assert [got[k].predicted for k in (1000, 1001, 1002, 1003)] == [1, 0, 0, 0]
    assert got[1000].passages[0].last_token == 81 and not got[1001].passages
    nothing = train(spark, df.drop("toxic"), df.select("doc_id", "toxic").limit(0))
    assert all(r.score < 0.01 for r in score_documents(df, nothing).collect())


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body>
<header class="top"><h2>Site name</h2></header><nav><ul><li><a href="/">Home page</a></ul></nav>
<div class='cookie-notice'>We use cookies on this site</div>
<article><header><h1>A &amp; B&nbsp;news</h1></header><!-- <p>not this</p> --><p>First <b>bold</b>er   text<br>goes on.
<p>Second &#233; &lt;tag&gt; paragraph with some more words.<ul><li>One point<li>Another point</ul>
<aside>Read this too</aside><form><label>Your mail address please</label><input></form></article>
<section id="comments"><p>Great article, thanks a lot for all of it!</p></section><footer><p>Imprint and so on</p></footer>"""


def test_page_text_is_the_article(spark):
    want = "A & B news\nFirst bolder text goes on.\nSecond é <tag> paragraph with some more words.\nOne point\nAnother point"
    assert main_text(PAGE, {}) == want
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<nav>only a menu</nav>"), (5, "x", "just text <")]
    pages = spark.createDataFrame([(*r, "n") for r in rows], "page_id bigint, url string, html string, text string")
    assert sorted((r.page_id, r.text) for r in extract_text(spark, pages).collect()) == [
        (1, want), (1, want), (2, ""), (3, ""), (4, ""), (5, "just text <")
    ]
    assert extract_text(spark, pages.limit(0)).count() == 0


def test_wrapped_page_keeps_its_article():
    want = main_text(PAGE, {})
    for opening in ("form id='page'", "div class='site no-sidebar'", 'div class="has-sidebar"', "div class='share page'"):
        wrapped = PAGE.replace("<body>", f"<body><{opening}>") + f"</{opening.split()[0]}></body></html>"
        assert main_text(wrapped, {}) == want
        # Without the article's own mark, the header with the headline is taken for the site's.
        assert main_text(wrapped.replace("article>", "div>"), {}) == want.split("\n", 1)[1]


def test_long_notice_inside_the_article_does_not_end_it():
    aside = "<aside><p>" + "Please read this notice as well. " * 20 + "</p></aside>"
    advert = "<div class='advert'>" + "Buy one of these now. " * 30 + "</div>"
    for name in ("article", "div"):
        page = f"<body><{name}><h1>A short headline</h1>{aside}<p>The text is here.</p>{advert}<p>It ends here.</p></{name}></body>"
        assert main_text(page, {}) == "A short headline\nThe text is here.\nIt ends here."


def test_parts_of_the_article_with_telling_names_stay():
    advert = "<div class='ad'>Buy one now.</div><div class='notice'>Please read our terms.</div>"
    menu = "<div class='share'><a href='x'>Tell a friend</a> now</div>"
    headline, text = "<h1>A headline</h1>", "<p>The text is here, with some words.</p>"
    for page in (
        f"<header class='entry-header'>{headline}</header>{text}",
        f"<div class='article-header'>{headline}</div>{text}",
        f"<div class='banner'>{headline}</div>{text}",
        f"<h1 class='share-title'>A headline</h1>{text}",
        f"{headline}<section id='side-effects'>{text}</section>",
        f"{headline}<div class='search'>{text}</div>",
    ):
        for around in ("{}", "<form>{}</form>", "<div class='has-sidebar'>{}</div>"):
            body = around.format(f"<article>{advert}{page}{menu}{advert}</article>")
            assert main_text(f"<body>{body}</body>", {}) == "A headline\nThe text is here, with some words.", body


def test_best_run_has_the_highest_sum_of_all():
    rnd = random.Random(10)
    for _ in range(400):
        scores = [rnd.choice([-2, -1, -0.5, 0, 1, 2.5]) for _ in range(rnd.randint(0, 12))]
        sums = [sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1)]
        start, end = best_run(scores)
        assert sum(scores[start:end]) == max([0, *sums]) and (end > start) == (max([0, *sums]) > 0)


def test_audit_finds_exactly_the_damage(spark):
    rows = [(f"a{k % 7}" if k % 11 else None, k * 300_000, b"record %d" % k) for k in range(400)]
    records = spark.createDataFrame([(*r, 1) for r in rows], "archive string, offset bigint, record binary, hash int")
    # Made-up damage: one record changed, one lost, one added.
    changed, lost = rows[17], rows[33]
    replica = [(a, o, b"broken" if (a, o, r) == changed else r) for a, o, r in rows if (a, o, r) != lost]
    replica = spark.createDataFrame([*replica, ("new", 5, None)], "archive string, offset bigint, record binary")
    found = {(r.archive, r.offset): r.state for r in audit_replica(spark, records, replica).collect()}
    assert found == {changed[:2]: "changed", lost[:2]: "missing", ("new", 5): "extra"}
    assert audit_replica(spark, records, records.orderBy(F.rand(1))).count() == 0
    assert audit_replica(spark, records.limit(0), replica.limit(0)).count() == 0


def test_labels_left_out_of_training_change_no_score(spark):
    rnd = random.Random(13)
    plain = ["".join(rnd.choices("aeioulmnrst", k=6)) for _ in range(2000)]
    rows = [(k, " ".join(rnd.sample(plain, 40) + ["grobnak"] * 2 * (k % 4 == 0)), "x", "x") for k in range(240)]  # a made-up insult
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string, forms string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(240)], "doc_id bigint, toxic int")
    turned = labels.withColumn("toxic", F.when(F.col("doc_id") % 3 == 1, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    found = []
    for known in (labels, turned):
        scored = score_documents(docs, train(spark, docs, known.where("doc_id % 3 != 1")))
        found.append({r.doc_id: (r.score, r.predicted) for r in scored.collect()})
    assert found[0] == found[1] and found[0][4][1] == 1 and found[0][1][1] == 0
    assert score_documents(docs.limit(0), train(spark, docs.limit(0), labels)).count() == 0

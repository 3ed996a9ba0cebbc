"""Quality rules, the classifier, benchmark leaks and page extraction."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, WORD, documents
from wagewise.llm import decontamination, html_extract, quality_classifier, quality_rules


def test_text_measures_match_a_count_by_hand(spark):
    rows = documents(6)
    texts = {r[0]: r[1] or "" for r in rows}
    for row in quality_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect():
        text = texts[row.doc_id]
        words, repeated = WORD.findall(text), set()
        windows = Counter(zip(words, words[1:], words[2:]))
        for i, window in enumerate(zip(words, words[1:], words[2:])):
            if windows[window] > 1:
                repeated |= {i, i + 1, i + 2}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_documents_made_of_common_lines_are_rejected(spark):
    def own(i: int) -> str:
        return " ".join(f"d{i}w{k}" for k in range(60))
    notice = " ".join(f"notice{k}" for k in range(70))
    rows = [(i, own(i) if i % 4 else f"{notice}\nd{i} short", "host") for i in range(200)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {i: i % 4 != 0 for i in range(200)}


def test_common_lines_equal_a_count_by_hand_at_every_host_size(spark):
    rnd = random.Random(9)

    def own(i: int) -> str:
        return " ".join(f"d{i}w{k}" for k in range(60))
    # Notices made up for the test: two stand in 21 texts of a host, the others in fewer.
    rows = []
    for host, size in (("small", 30), ("large", 900), (None, 25)):
        for i in range(size):
            notices = [" ".join(f"{host}{n}x{k}" for k in range(70)) for n in range(4) if i < 19 + n]
            rows.append((len(rows), "\n".join(rnd.sample([own(len(rows)), "", *notices], 2 + len(notices))), host, "clash"))
    rows += [(1000 + i, rows[5][1], "small", "clash") for i in range(50)] + [(2000, None, None, None), (2001, "", "small", None)]

    def key(line):
        return re.sub(r"\s", "", line).lower()
    holding = Counter((host, line) for host, text in {(r[2], r[1]) for r in rows} for line in {key(x) for x in (text or "").split("\n")} if line)
    found = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, words_ string")).collect()
    assert len(found) == len(rows) and "words_" in found[0]
    for row in found:
        left = [x for x in (row.text or "").split("\n") if holding[row.source, key(x)] <= 20]
        lost = len(key(row.text or "")) - len(key("".join(left)))
        assert row.kept_text == (None if row.text is None else "\n".join(left)) and row.lost_chars == lost
        assert row.kept == (not row.base_failed and 2 * lost <= row.word_chars)
    assert {row.kept for row in found if row.source == "large"} == {row.kept for row in found if row.source == "small"} == {True, False}
    assert quality_rules.judge_documents(spark.createDataFrame([], "text string, source string")).count() == 0


def test_held_out_labels_are_predicted(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents_, labels = (spark.read.parquet(f"{data}/{name}.parquet") for name in ("documents", "labels"))
    train = F.pmod(F.xxhash64("doc_id"), F.lit(3)) != 0
    model = quality_classifier.train(documents_.select("doc_id", "text"), labels.where(train))
    scored = documents_.withColumn("score", quality_classifier.score_column(model, F.col("text"))).join(labels.where(~train), "doc_id").collect()
    assert sum((r.score >= quality_classifier.KEEP_SCORE) == (r.quality == 1) for r in scored) >= 0.95 * len(scored)


def test_the_classifier_takes_odd_and_empty_tables(spark):
    rows = spark.createDataFrame(documents(), SCHEMA)
    model = quality_classifier.train(rows.limit(0), spark.createDataFrame([], "doc_id long, quality int"))
    assert all(0 <= r.s <= 1 for r in rows.select(quality_classifier.score_column(model, F.col("text")).alias("s")).collect())


def test_changed_benchmark_items_are_found_and_clean_documents_are_not(spark):
    rnd = random.Random(7)
    items = [(i, " ".join(f"i{i}q{rnd.randint(0, 30)}" if k % 2 else rnd.choice(["the", "of", "a"]) for k in range(rnd.randint(12, 50)))) for i in range(30)]
    items += [(98, None), (99, " .. ")]
    rows = []
    for i in range(300):
        words = items[i % 30][1].split()
        for _ in range(int(len(words) * 0.15)):
            words[rnd.randrange(len(words))] = f"other{i}"
        around = [rnd.choice(["the", "of", "a", f"f{rnd.randint(0, 500)}"]) for _ in range(100)]
        rows.append((i, " ".join(around[:50] + (words if i % 2 else []) + around[50:])))
    found = decontamination.find_leaks(spark.createDataFrame([*rows, (999, None)], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    planted = {(i, i % 30) for i in range(1, 300, 2)}
    assert pairs <= planted and len(pairs) >= 0.95 * len(planted)


def test_items_are_found_wherever_their_edits_are_bunched():
    rnd = random.Random(5)
    items = [[rnd.choice(["the", "of", "a", f"i{i}q{k}"]) for k in range(size)] for i, size in enumerate([15, 40, 63, 200, 300] * 8)]
    around, texts = [f"f{k}" for k in range(50)], []
    for i, item in enumerate(items):
        edits = len(item) // 5
        texts.append(" ".join(around + [item[edits:], item[:-edits], ["new"] * edits + item[edits:]][i % 3] + around))
    found = decontamination.ItemIndex(list(range(len(items))), [" ".join(item) for item in items]).leaks(pa.array(texts))
    assert [[leak["item_id"] for leak in leaks] for leaks in found] == [[i] for i in range(len(items))]
    for item, text in zip(items, items[1:]):
        assert decontamination.fewest_edits(item, text[:40]) == decontamination.fitting_edits(item, text[:40])[0]


# Made-up pages of two sites: one marks its articles, one has only repeated containers.
MARKED = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Menu</a></nav><div class="ad">Buy</div>
<article><header><h1>Title %d</h1></header><p>One &amp; <b>two</b>\n three<br>four<script>var a = "</p>";</script><aside>See also</aside><form>Send</form>
<div class="comments"><p>First!</p></div><p>End</article><footer>&copy; us"""
PLAIN = """<body><div class="top"><span>My site</span></div><div class="wrap"><div class="c1"><h1>Title {0}</h1>Body {0}</div></div><div class="base">All rights</div>"""


@pytest.mark.parametrize("page, text", [(MARKED.replace("%d", "{0}").replace("p{}", "p"), "Title {0}\nOne & two three four\nEnd"), (PLAIN, "Title {0}\nBody {0}")])
def test_main_text_without_the_template(spark, page, text):
    rows = [(i, f"https://site.example/{i}", page.replace("{0}", str(i))) for i in range(8)] + [(90, None, None), (91, "x", "")]
    found = {r.page_id: r.text for r in html_extract.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: text.replace("{0}", str(i)) for i in range(8)} | {90: "", 91: ""}


@pytest.mark.parametrize("wrapper", ['<div class="layout has-sidebar"><article>{}</article>', '<div class="site comments-open"><main>{}</main>'])
def test_names_around_the_article_do_not_hide_it(spark, wrapper):
    rows = [(i, f"https://site.example/{i}", f"<body><nav>Menu</nav>{wrapper.format(f'<p>Text {i}</p><div class=comments>First!</div>')}</div>") for i in range(3)]
    found = html_extract.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Text {i}" for i in range(3)}


def test_the_template_tells_the_article_from_teasers(spark):
    # Made-up pages: each ends with a teaser that is marked as an article too.
    page = """<body><nav>Menu</nav><div><article class="story"><h1>Title {0}</h1><p>All of the long story {0}</article></div>
        <section><article class="teaser">Next: {0}</article></section>"""
    other = '<body><article class="photo">Photo 9</article>'
    rows = [(i, f"https://site.example/{i}", page.format(i)) for i in range(8)] + [(9, "https://site.example/9", other)]
    found = html_extract.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i}\nAll of the long story {i}" for i in range(8)} | {9: "Photo 9"}

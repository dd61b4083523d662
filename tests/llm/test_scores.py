"""Quality counts, vector search, toxicity and page text against plain versions."""

import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pawstar.llm import html_text, quality, toxicity, vector_search


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"{draw.choice(['stone', 'garden', 'river', 'window'])}{draw.randrange(500)}" for _ in range(words))


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts(documents):
    for r in quality.measures(documents).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(r.text)


def test_good_documents_are_those_whose_verdict_is_true(documents):
    good = quality.good_documents(documents)
    assert good.columns == documents.columns
    assert good.count() == quality.measures(documents).select(quality.passes().alias("ok")).where("ok").count() > 0
    assert quality.good_documents(documents.limit(0)).count() == 0


def test_best_matches_equal_a_full_comparison(spark, monkeypatch):
    draw = np.random.default_rng(5)
    vectors = {i: draw.integers(-9, 9, 12).astype(float).tolist() for i in range(400)}
    vectors |= {400: None, 401: [1.0] * 5, 402: [2.0] * 5, 403: [float("nan")] * 12, 404: [None] * 12, 405: [], 406: vectors[3]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<double>").repartition(4)
    usable = {i: v for i, v in vectors.items() if v is not None and all(x is not None and x == x for x in v)}
    expected = {}
    for q in [i for i in usable if i % 3 == 0 or i > 399]:
        scores = [(-float(np.dot(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
        for rank, (score, i) in enumerate(sorted(scores)[:7], 1):
            expected[q, rank] = (i, -score)
    for block in (4096, 50):
        monkeypatch.setattr(vector_search, "QUERY_BLOCK", block)
        found = vector_search.best_matches(table, table.where("vec_id % 3 = 0 or vec_id > 399"), k=7)
        assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()} == expected
    assert vector_search.best_matches(table.limit(0), table, 3).count() == 0


def test_toxicity_learns_disguised_words(spark):
    # Made-up labelled texts; "zorgle" stands for an insult.
    clean = [prose(i, 60) + (" zorgland" if i < 2 else "") for i in range(40)]
    toxic = [prose(i, 60) + f" you {w}" for i, w in enumerate(["zorgle", "Zorgles", "zorgled"] * 12, 100)]
    sample = [(i, text, int(i >= 40)) for i, text in enumerate([*clean, *toxic, None])]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(sample, "doc_id long, text string, toxic int"))
    rows = [(1, "such a z0rgle you are"), (2, "zorgland gardens"), (3, None), (4, ""), (5, "what a zоrgle!"), (6, "quiet rivers")]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), lexicon)
    scores = {r.doc_id: r.toxicity for r in scored.collect()}
    assert min(scores[1], scores[5]) >= 0.7 > max(scores[i] for i in (2, 3, 4, 6))


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("plain &lt;b&gt;", "plain <b>"),
        ("<p>one<p>two", "one\n\ntwo"),
        ("a<br>b", "a\nb"),
        ("<ul><li>a<li>b <i>c</i></ul>", "- a\n- b c"),
        ("<ol start=9><li>a<li>b<ul><li>c</ul></ol>", "9. a\n10. b\n\n    - c"),
        ("<table><tr><td>a<td>1<tr><td>long<td>2</table>", "a     1\nlong  2"),
        ("x<script>var a='</p>'</script><style>p{}</style><div hidden>y</div><p style='display: none'>z</p>", "x"),
        ("<div>a</div></div><div>b", "a\nb"),
        ("<pre>a  b\n c</pre>", "a  b\n c"),
        ("1 < 2 <!-- x", "1 < 2"),
        ("<b>a</b> <i>b</i>c", "a bc"),
        ("<a title='5 > 3' rel=\"x\">a</a>", "a"),
        ("it's <i class=x\">a</i> \"b\"", "it's a \"b\""),
        ("a<!-->b<!--->c<!-- > -->d</ x>e", "abcde"),
        ("a<p title='never closed", "a"),
        ("<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> <svg><title>t</title><text>drawn</text></svg>", "x=2 drawn"),
        ("<title>t</title>in <select><option>a<option selected>b</select> and <select><optgroup><option>c<option>d</select>", "in b and c"),
        ("<select multiple><option>a<option>b</select>", "a\nb"),
        ("<details><summary>more</summary>x</details><details open><summary>less</summary>y</details>", "more\nless\ny"),
        ("<table><tr><td colspan=2>both sides<td>c<tr><td>a<td>b<td>c</table>", "both sides  c\na  b        c"),
        ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>long<td>d</table>", "a  b     c\n   long  d"),
        (f"<table><tr><td>{'w' * 500}<td>x<tr><td>a<td>b</table>", f"{'w' * 500}  x\na  b"),
    ],
)
def test_visible_text(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize("part", ["<a ", "<a title='x ", "< ", "<!-", "</", "<script>", "<p>x", "<b>x</b>", "<table><tr><td>x", "<td rowspan=9>x"])
def test_time_follows_the_length_of_broken_pages(part):
    def seconds(times):
        start = time.process_time()
        html_text.visible_text(part * times)
        return time.process_time() - start

    assert seconds(60_000) < 20 * max(seconds(15_000), 0.1)


def test_exceptions_cover_only_their_own_matches():
    lexicon = toxicity.Lexicon({" zorg": 2.0}, (" zorgland ", " old zorgle house "))
    found = toxicity.toxic_weight(toxicity.fold("zorgland zorgle, old zorgle house; zorgs " * 30_000), toxicity.matcher(lexicon))
    assert found == 2 * 2.0 * 30_000


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x" * 3000), (2, None, None), (2, None, None)], "page_id long, url string, html string")
    found = html_text.extract_text(pages)
    assert found.columns == ["page_id", "url", "text"]
    assert found.where(F.col("text").isNull()).count() == 0 and found.count() == 3

"""Quality scores, url verdicts and main text. All rows are made up for the tests."""

import numpy as np
import pytest

from shelfplan.llm import extract, quality, urls

DOCS = "doc_id long, text string, score string"


def good(n):
    return " ".join(f"word{(n * 7 + i * i) % 97} and then" for i in range(20 + n % 5)) + "."


def junk(n):
    return "BUY!! " * (20 + n % 9) + f"$$$ | {n} |"


def test_quality_learns_and_scores_odd_texts(spark):
    rows = [(i, junk(i) if i % 3 == 0 else good(i), "x") for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, "x"), (901, "", None), (902, "a " * 200_000, "x"), (None, "b", "x")], DOCS)
    marks = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(200)] + [(5, 1), (7, None), (999, 0)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.learn_quality(docs, marks)).collect()}
    assert len(scores) == 304 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 3 != 0) for i in range(200, 300))
    kept = {r.doc_id for r in quality.keep_good(docs, marks, 0.3).collect()}
    assert {i for i in range(300) if i % 3} <= kept and not any(i % 3 == 0 for i in kept if i and i < 300)


def test_quality_filter_judges_rows_not_ids(spark):
    rows = [(i // 2 if i < 100 else None, good(i) if i % 2 else junk(i), "x") for i in range(200)]
    learnt = [(1000 + i, junk(i) if i % 2 else good(i), "x") for i in range(200)]
    marks = spark.createDataFrame([(1000 + i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    kept = quality.keep_good(spark.createDataFrame(rows + learnt, DOCS), marks, 0.3).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([r for i, r in enumerate(rows) if i % 2] + learnt[::2], key=str)


def test_quality_without_marks_or_documents(spark):
    none = spark.createDataFrame([], DOCS)
    marks = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.learn_quality(none, marks)
    assert quality.score_quality(none, model).count() == 0
    assert model.score(np.zeros((2, len(quality.STATISTICS)))).tolist() == [0.5, 0.5]


def test_flat_trees_reach_the_leaf_of_each_row():
    x = np.random.default_rng(1).normal(size=(500, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x, y, trees=40, depth=3)
    assert ((model.score(x) > 0.5) == y).mean() > 0.97
    for row in x[:20]:
        total = model.base
        for feature, cut, value in zip(model.feature, model.cut, model.value):
            node = 0
            while node < 7:
                node = 2 * node + 1 + int(row[feature[node]] > cut[node])
            total += value[node - 7]
        assert np.isclose(model.score(row[None])[0], 1 / (1 + np.exp(-total)))


@pytest.mark.parametrize("inside", ["x" * 1_000_000, 'a="b>c" ' * 100_000, "a='>' " * 100_000, '"' + "y" * 1_000_000 + '"', "' " * 99_999])
def test_links_after_very_long_tags_are_found(spark, inside):
    html = f'<link {inside}> <p> <link rel="canonical" title="a > b" href="http://bad.org/en/7">'
    pages = spark.createDataFrame([(1, "http://free.org/1", html), (2, "http://free.org/2", None)], "page_id int, url string, html string")
    verdicts = {r.page_id: r.verdict for r in urls.judge_urls(pages, urls.page_links(pages), RULES).collect()}
    assert verdicts == {1: "block", 2: "allow"}


RULES = [("com", "/", "allow"), ("bad.org", "/en/", "block"), ("www.bad.org", "/en/", "allow"), ("net", "/x/", "block")]


def test_url_rules_and_aliases(spark):
    pages = spark.createDataFrame([
        (1, "http://A.Bad.org/en/1?q", None), (2, "https://www.bad.org/en/1", None), (3, "http://bad.org", None), (4, None, None),
        (5, "no address", "<p>"), (6, "http://notbad.org/en/", '<LINK href="http://bad.org/en/7" rel=canonical>'),
        (7, "https://alias.org/1#top", """<meta http-equiv="refresh" content="0; URL='http://notbad.org/en/'">"""),
        (8, "http://ok.com/1", '<link rel="canonical" href="http://bad.org/en/7">'), (9, "http://free.org/2", '<link rel="canonical" href="/3">'),
        (9, "http://free.org/2", '<link rel="canonical" href="/3">'), (10, "http://free.org/3", "<link rel=stylesheet href=http://bad.org/en/7>"),
    ], "page_id int, url string, html string")
    found = urls.judge_urls(pages.withColumn("rule", pages.html), urls.page_links(pages), RULES).collect()
    assert len(found) == 11
    by = {r.page_id: (r.host, r.path, r.rule, r.verdict, r.reason) for r in found}
    assert by == {
        1: ("a.bad.org", "/en/1", "bad.org/en/", "block", "rule"), 2: ("www.bad.org", "/en/1", "www.bad.org/en/", "allow", "rule"),
        3: ("bad.org", "", None, "allow", "default"), 4: ("", "", None, "allow", "default"), 5: ("", "", None, "allow", "default"),
        6: ("notbad.org", "/en/", None, "block", "alias"), 7: ("alias.org", "/1", None, "block", "alias"),
        8: ("ok.com", "/1", "com/", "allow", "rule"), 9: ("free.org", "/2", None, "allow", "default"),
        10: ("free.org", "/3", None, "allow", "default"),
    }
    assert urls.judge_urls(pages.limit(0), urls.page_links(pages.limit(0)), RULES).count() == 0


def test_main_text_of_a_marked_article():
    page = """<html><head><title>T</title><script>if (a < b) "<p>no</p>"</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><header>Site</header><article><h1>Tea &amp;
    cake</h1><p>Short.<p>One&nbsp;<b>bold</b> word<br>more</p><div class=ad>Buy</div><p>&lt;End&gt;</p>
    <section id="comments"><p>First!</p></section></article><aside>More</aside><footer>&copy; me</footer>"""
    assert extract.main_text(page) == "Tea & cake\n\nShort.\n\nOne bold word more\n\n<End>"


def test_main_text_keeps_links_within_the_article():
    long = "plain sentence " * 10
    page = f"""<div class="page with-sidebar"><div class="entry-header"><h1><a href=/p>Tea</a></h1></div><p>{long}</p>
    <h2><a href=#a>Cups</a></h2><p>{long}</p><p style="display: none">unseen</p><div class="sidebar"><p>{long}</p></div></div>"""
    assert extract.main_text(page) == "\n\n".join(["Tea", long.strip(), "Cups", long.strip()])
    page = f"<article><p>{long}</p><p><a href=x>The source</a></p></article><div class=comments><p>{long}</p></div>"
    assert extract.main_text(page) == f"{long.strip()}\n\nThe source"


def test_main_text_by_surge_and_dive_where_nothing_is_marked():
    long = "plain sentence " * 10
    page = "<div>Menu</div><div></div><hr>" + "<div><a href=x>a link somewhere</a></div>" * 5 + f"<div>{long}</div><div>Short.</div><div>{long}</div>"
    page += "<div><a href=x>another link</a></div>" * 5 + "<div>Imprint</div>"
    assert extract.main_text(page) == "\n\n".join([long.strip(), "Short.", long.strip()])
    assert extract.main_text("<p>tiny") == "tiny"
    assert extract.main_text(None) == extract.main_text("") == extract.main_text("<!-- open") == ""


def test_main_text_within_a_form_around_the_page():
    long = "plain sentence " * 10
    search = f"<form><label>Find</label><p>{long}</p><input name=q><button>Go</button></form>"
    body = f"<nav><a href=/>Home</a></nav><h1>Tea</h1><p>{long}</p><label>Your name</label><select><option>One</select>"
    assert extract.main_text(f"{search}<form id=all>{body}</form>") == f"Tea\n\n{long.strip()}"
    assert extract.main_text(f"<form><article><p>{long}</p></article></form>{search}") == long.strip()


def test_main_text_keeps_lists_of_links_within_the_article():
    long = "plain sentence " * 10
    sources = "".join(f"<li><a href=/{i}>Source {i}</a></li>" for i in range(6))
    page = f"<ul>{sources}</ul><article><p>{long}</p><ul>{sources}</ul><p>The end</p></article><ul>{sources}</ul>"
    assert extract.main_text(page) == "\n\n".join([long.strip(), *(f"Source {i}" for i in range(6)), "The end"])


def test_main_text_of_an_article_shorter_than_the_adverts():
    advert = "<div class=ad>" + "buy this " * 30 + "</div>" + "<div><a href=x>a link somewhere</a></div>" * 5
    assert extract.main_text(f"{advert}<article><p>Tiny.</p></article>{advert}") == "Tiny."
    assert extract.main_text(f"<head><title>T</title><body><embed src=x>{advert}<p>Tiny.</p>") == "Tiny."


def test_spans_begin_at_a_surge_and_end_at_a_dive():
    assert extract.text_spans([0, 5, 0, 0, 0, 90, 0, 10, 0, 0, 0, 7], 80) == [(5, 8)]
    assert extract.text_spans([0, 5, 0, 0, 0, 3], 80) == [(1, 2)]
    rng = np.random.default_rng(3)
    for _ in range(200):
        lengths = (rng.integers(0, 60, 30) * (rng.random(30) < 0.4)).tolist()
        sums = [sum(lengths[i:i + extract.WINDOW]) for i in range(30)]
        surge, inside, chosen = min(80, max(sums)), False, set()
        for i in range(30):
            inside = sums[i] > 0 if inside else lengths[i] > 0 and sums[i] >= surge
            chosen |= {i} if inside else set()
        assert chosen == {i for start, end in extract.text_spans(lengths, 80) for i in range(start, end)}


def test_extract_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, None, None), (1, None, None), (2, "u", "<p>" + "x " * 300_000)], "page_id int, url string, html string")
    found = sorted((r.page_id, len(r.text)) for r in extract.extract_text(pages.withColumn("text", pages.url)).collect())
    assert found == [(1, 0), (1, 0), (2, 599_999)]
    assert extract.extract_text(pages.limit(0)).count() == 0

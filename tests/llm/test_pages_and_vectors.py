"""Page and vector operators on small made-up rows."""

from __future__ import annotations

import numpy as np

from carelake.llm import host_trust, nn_descent, site_style

PAGES = "page_id long, url string, html string, host int, text int"


def _page(article: str, extra: str = "") -> str:
    return (
        f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><ul><li><a href='/x'>Menu</a></li></ul></nav><script>var a='</p>';</script>"
        f"<div class='ad'>Buy</div><div class=\"box\">Always the same line</div>{extra}{article}<form>Search</form><footer>&copy; me</footer>"
    )


def test_main_text_keeps_the_article_only(spark):
    rows = [(i, f"http://a.example/{i}", _page(f"<div><h1>T{i}</h1><p>One&nbsp;&amp;\n two <b>{i}<br>x<p>Last</div><div id='comments'>Me too</div>"), 1, 1) for i in range(30)]
    rows += [
        (100, "http://b.example/", _page("<article><h1>Head</h1><p>Body</article>", "<p>Teaser</p>"), 1, 1),
        (101, None, None, 1, 1), (102, "no host", "", 1, 1), (103, "http://c.example", "plain < text <p", 1, 1), (104, "x://", "<!-- open", 1, 1),
    ]
    texts = {r.page_id: r.text for r in site_style.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    # The repeated box is dropped as an unimportant branch of its site.
    assert texts[3] == "T3\n\nOne & two 3 x\n\nLast"
    assert texts[100] == "Head\n\nBody"
    assert (texts[101], texts[102], texts[104]) == ("", "", "")
    assert texts[103].startswith("plain < text")
    assert site_style.extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_url_rules_and_host_trust(spark):
    link = "<a href='http://bad.com/de/'>x</a><a HREF=//good.org/>y</a>"
    rows = [
        (1, "http://WWW.Good.org/a?b", "<a href='http://friend.net/1'>x</a>", 1, 1), (2, "http://x.example.org/es/1", "", 1, 1), (3, "http://example.org/en/19", None, 1, 1),
        (4, "http://bad.com/de/2#x", "", 1, 1), (5, "http://bad.com/en/", "", 1, 1), (6, "http://spam.net/", link.split("<a HREF")[0], 1, 1),
        (7, "http://friend.net", "", 1, 1), (8, None, link, 1, 1), (9, "no scheme", link, 1, 1), (10, "http://good.org", "", 1, 1), (11, "http://notexample.org/es/", "", 1, 1),
    ]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_trust.url_verdicts(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {
        1: ("www.good.org", "/a", "org/", "allow"), 2: ("x.example.org", "/es/1", "example.org/es/", "block"), 3: ("example.org", "/en/19", "example.org/en/1", "block"),
        4: ("bad.com", "/de/2", "com/de/", "block"), 5: ("bad.com", "/en/", None, "block"), 6: ("spam.net", "/", None, "block"),
        7: ("friend.net", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("good.org", "", None, "allow"), 11: ("notexample.org", "/es/", "org/", "allow"),
    }
    assert host_trust.url_verdicts(spark.createDataFrame([], PAGES)).count() == 0


def test_vector_links_match_full_comparison(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((300, 16))
    near = base[0] + 0.05 * rng.standard_normal((40, 16))
    vectors = np.concatenate([base, near, base[5:6], base[5:6], 2 * base[5:6]]).astype(np.float32)
    rows = [(i, v.tolist(), int(i % 7 == 6), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 0, "x"), (901, [0.0] * 16, 0, "x"), (902, [None] + [1.0] * 15, 0, "x"), (903, [float("nan")] * 16, 0, "x"), (904, rows[0][1], None, "x")]
    schema = "vec_id long, embedding array<float>, label int, node string"
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in nn_descent.vector_groups(spark.createDataFrame(rows + odd, schema)).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    root = np.arange(len(rows))
    for _ in range(10):
        root = np.array([root[x].min() for x in linked])
    for i in range(len(rows)):
        assert got[i] == (linked[i].sum() - 1, root[i], root[i] == i)
    assert all(got[i] == (0, i, True) for i in range(900, 905))
    assert nn_descent.vector_groups(spark.createDataFrame([], schema)).count() == 0

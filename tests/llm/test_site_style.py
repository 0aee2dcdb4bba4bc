"""What a site repeats inside its articles is content."""

from __future__ import annotations

from carelake.llm.site_style import extract_main_text, main_text, parse_page


def test_repeated_headings_and_copied_pages_stay(spark):
    article = "<body><article><h2>Summary</h2><p>About {0}</p><h2>Details</h2><p>More on {0}</p></article>"
    rows = [(i, f"http://a.example/{i}", article.format(i)) for i in range(40)]
    rows += [(100 + i, f"http://b.example/?from={i}", "<body><div><h1>One page</h1><p>Many addresses</div>") for i in range(40)]
    texts = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(texts[i] == f"Summary\n\nAbout {i}\n\nDetails\n\nMore on {i}" for i in range(40))
    assert all(texts[100 + i] == "One page\n\nMany addresses" for i in range(40))


def test_names_of_page_furniture_spare_the_article():
    article = "<article class='post comments-open'><h1>Head</h1><p>Body</p></article>"
    comments = "<ol class='comment-list'><li><article class='comment'><p>Me too</p></article></li></ol>"
    for before, after in (
        ("<body class='home has-sidebar'>", ""), ("<body><div class='layout sidebar-right'>", "</div>"), ("<body id=widget><div class='no-comments'>", "</div>"),
        ("<body><div class='site-footer'>Links</div>", f"<div id='comments'>{comments}</div>"), ("<body>", comments),
    ):
        assert main_text(before + article + after) == "Head\n\nBody"
    assert main_text("<body class='has-sidebar'><div class='main-sidebar'>Links</div><div><p>Text</p></div>") == "Text"


def test_deep_nesting_keeps_paths_short():
    _, branches = parse_page("<div class='a'>" * 3000 + "deep")
    assert len(branches) == 3000 and len({b.path for b in branches}) == 3000
    assert max(len(b.path) for b in branches) == 16

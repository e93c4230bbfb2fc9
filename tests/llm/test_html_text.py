import html
import re

import pytest

from remitlake.llm import html_text

STORY = ("The ferry left the harbour before dawn, carrying mail, timber and two quiet passengers. By noon the wind had turned; "
         "nobody on deck spoke of it, though everyone watched the sails.")

# Made-up pages: markup, and the article expected from it.
PAGES = [
    (f"<html><head><title>T</title><style>p{{}}</style></head><body><header>Site name</header><nav><ul><li><a>Home</a></ul></nav>"
     f"<article><h1>Ferry &amp; mail</h1><p>{STORY}<p>{STORY} <b>Bold</b><br>line</article><aside>More</aside><footer>&copy; me</footer>",
     ["Ferry & mail", STORY, f"{STORY} Bold line"]),
    (f"<body><div class='cookie-notice'>We use cookies, as everyone does. Accept them, please.</div><div id=main-menu>Home About</div>"
     f"<div class=post><h2>Dawn</h2><p>{STORY}</p><ul><li>{STORY}</li></ul><div class='comments'><p>{STORY}</p></div></div>"
     f"<form><p>{STORY}</p></form><div class='ad'>{STORY}</div><div>Short tail</div></body>", ["Dawn", STORY, STORY]),
    (f"<main><p>{STORY}<!-- <p>hidden</p> --><script>var x = '<p>no</p>';</script></p><p>a&nbsp;b \n c &lt;d&gt;", [STORY, "a b c <d>"]),
    # Short parts of an article: table cells, and sections with names of their own.
    (f"<body><article><h1>Mail</h1><p>{STORY * 3}</p><table><tr><th>Share</th><td>42.5 %</td></tr></table><section class=note><p>Short.</p></section>"
     f"<div class=related><p>{STORY}</p></div></article><div>Tail</div>", ["Mail", STORY * 3, "Share", "42.5 %", "Short."]),
    (f"<body><div>Top</div><div class=post><p>{STORY * 3}</p><table><tr><td>7</td></tr></table><div id=end><p>Fin</p></div></div><div>Tail</div>",
     [STORY * 3, "7", "Fin"]),
    # Names that mark an element around the article, or a header within it.
    (f"<div class=content-sidebar-wrap><main><header class=entry-header><h1>Dawn</h1></header><p>{STORY}</p><div class=comments><article>{STORY}</article>"
     f"</div></main><div class=sidebar>{STORY}</div></div>", ["Dawn", STORY]),
    (f"<div class='layout with-sidebar'><article><div class=post-header>Noon</div><p>{STORY}</p></article></div>", ["Noon", STORY]),
    (f"<div class=search-page><article><p>{STORY}</p></article></div><nav><article>{STORY}</article></nav>", [STORY]),
    (f"<div class='layout has-sidebar'><div class=post>{STORY}</div></div><div class=comments><article class=comment>{STORY}</article></div>", [STORY]),
    (f"<article><p>{STORY}<p>Left <b class=ad>open<p>{STORY}</article>", [STORY, "Left", STORY]),
    # Names that only begin like those of something else, comments under other names, and titles in headers.
    (f"<article><p>{STORY}</p><p class=share-price>7.10</p><div class='search-term x'>ferry</div><div class=share-buttons>Share it</div></article>",
     [STORY, "7.10", "ferry"]),
    (f"<body><header>Site</header><div class=post><header><h1>Dusk</h1></header><p>{STORY * 2}</p><div class=commentlist><p>{STORY}</p></div>"
     f"<div class=reader-responses><p>{STORY}</p></div></div>", ["Dusk", STORY * 2]),
    (f"<body><div class=post-header>Dusk</div><div class=site-header>Site</div><div class=b><p>{STORY * 3}</p></div><div class=c><p>Short end.</p></div>",
     [STORY * 3, "Short end."]),
    (f"<div class=post><div class=post-header><h1>Dusk</h1></div><p>{STORY}</p></div>", ["Dusk", STORY]),
    ("", []), (None, []), ("<nav>Home</nav>", []), ("<p", []), (STORY, [STORY]), ("<div>" * 3000 + STORY, [STORY]),
]


@pytest.mark.parametrize("page,blocks", PAGES)
def test_made_up_pages(page, blocks):
    assert html_text.main_text(page) == "\n\n".join(blocks)


def test_articles_of_real_pages(spark, sf01, data_root):
    for folder in (sf01, f"{data_root}/odd"):
        pages = spark.read.parquet(f"{folder}/pages.parquet")
        texts = sorted(map(str, html_text.extract_text(pages).collect()))
        assert len(texts) == pages.count()
        for page in pages.collect():
            inside = re.search("<article>(.*?)</article>", page["html"] or "", re.S)
            blocks = re.split("</?(?:p|h1)>", inside[1]) if inside else []
            want = [" ".join(html.unescape(re.sub("</?b>", "", b.replace("<br>", " "))).split()) for b in blocks]
            assert html_text.main_text(page["html"]) == "\n\n".join(b for b in want if b)


def test_time_grows_with_the_page():
    from time import process_time
    start = process_time()
    assert html_text.main_text("<article>" + "<div>x" * 2000).count("x") == 2000
    assert process_time() - start < 5


def test_empty_repeated_and_long_pages(spark):
    rows = [(1, "u", "<p>" + "word, " * 200_000, 5), (1, "u", f"<p>{STORY}", 5), (1, "u", f"<p>{STORY}", 5), (None, None, None, 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted((len(r.text), r.page_id) for r in html_text.extract_text(pages).collect())
    assert got == [(0, None), (len(STORY), 1), (len(STORY), 1), (1_199_999, 1)]
    assert html_text.extract_text(pages.where("false")).count() == 0

"""Main text of pages: by hand, and the minimum cut against all labellings."""

import itertools
import random
import time

from tunestar.llm.mainpage import extract_main_text, main_text, minimum_cut

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head>
<body><header><h1>Site</h1><a href=x>Home</a></header><div class="cookie-notice">We use cookies.</div>
<div id="wrap"><div class="sidebar"><p>Popular posts that everyone should read today, they say.</p></div>
<div class="post-content"><h2>Title  here</h2><!-- <p>not this</p> --><p>A <b>first</b> paragraph with <a href=y>a link</a>
inside&nbsp;it, long enough.<p>Short.<ul><li>One item<li>Two item</ul><aside>Advert</aside><p>Last &lt;b&gt; &amp; done.</p></div>
<section id="comments"><h3>Comments</h3><p>I think this is a great article, thank you for writing it.</p></section>
<form><label>Email</label><input><button>Send</button></form></div><footer>&copy; 2020"""


def test_page():
    assert main_text(PAGE) == ("Title here A first paragraph with a link inside it, long enough. Short. "
                               "One item Two item Last <b> & done.")


def test_layout_words_around_the_content():
    text = "<p>This is a paragraph of the article that is long enough to read.</p>" * 3
    want = " ".join(["This is a paragraph of the article that is long enough to read."] * 3)
    side = '<div class="sidebar"><p>Popular posts that everyone should read today, they say.</p></div>'
    comments = '<div id="comments">' + "<p>I think this is a great article, thank you for writing it.</p>" * 9 + "</div>"
    for page in (f'<body class="has-sidebar">{text}{side}</body>',
                 f'<div class="content with-sidebar">{text}</div>{side}',
                 f'{side}<div class="page has-sidebar"><div class="with-menu">{text}</div></div>',
                 f'<div class="content with-sidebar"><article>{text}</article>{side}</div>{comments}',
                 f'<div class="page has-sidebar"><div class="post">{text}</div>{comments}</div>',
                 f'<div>{text}</div><div class="sidebar"><article><p>Another story that you should read.</p></article></div>',
                 f'<form id="page"><main>{text}</main>{side}</form>'):
        assert main_text(page) == want, page


def test_heading_stays_with_its_paragraph():
    page = ("<nav>Home</nav><div><h2>Background</h2>"
            "<p>This is a paragraph that is long enough to be read as the text of the page.</p></div>")
    assert main_text(page).startswith("Background This is")


def test_text_of_other_shapes_stays():
    # Made-up pages: text without spaces, a poem, links and longer names inside an article.
    side = '<nav><a href=x>Home</a></nav><div class="share-buttons"><a href=y>Share</a></div>'
    chinese = "这是一个没有空格的段落，它足够长，可以作为页面的正文。" * 3
    poem = [f"a short line {w}" for w in "of the old song that nobody knows by heart any more".split()]
    names = "<h2 class='related-work'>Related work</h2><section class='post-sharing-economy'><p>People share their cars and their homes.</p></section>"
    links = "<ul>" + "".join(f"<li><a href={i}>Source number {i}</a>" for i in range(4)) + "</ul>"
    for page, want in ((f"<div><p>{chinese}</p></div>", chinese), ("<div>" + "".join(f"<p>{x}</p>" for x in poem) + "</div>", " ".join(poem)),
                       (f"<article><p>This is the text.</p>{links}{names}</article>",
                        "This is the text. " + " ".join(f"Source number {i}" for i in range(4)) +
                        " Related work People share their cars and their homes.")):
        assert main_text(f"<body>{side}{page}<footer>Imprint</footer></body>") == want


def test_many_short_paragraphs_take_seconds():
    start = time.monotonic()
    page = "<body>" + "".join(f"<div><p>{'word ' * (i % 7)}</p><a href=x>{i}</a></div>" for i in range(40_000)) + "</body>"
    main_text(page)
    assert time.monotonic() - start < 30


def test_odd_pages(spark):
    long = "<article>" + "<p>word word.</p>" * 5000 + "</article>"
    rows = [(1, "u", None), (2, None, ""), (None, "u", "<nav>x</nav>"), (3, "u", "<article>1 < 2</article>"),
            (3, "u", "<article>1 < 2</article>"), (4, "u", long), (5, "u", "<"), (6, "u", "</p></div><script>")]
    pages = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string")
    got = sorted((r.page_id or 0, r.text) for r in extract_main_text(pages).collect())
    assert got[:5] == [(0, ""), (1, ""), (2, ""), (3, "1 < 2"), (3, "1 < 2")]
    assert got[5][1] == " ".join(["word word."] * 5000)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_minimum_cut_costs_least():
    rnd = random.Random(7)
    for _ in range(200):
        n = rnd.randint(1, 8)
        gain = [rnd.uniform(-3, 3) for _ in range(n)]
        ties = [(a, b, rnd.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if rnd.random() < 0.5]

        def cost(label):
            return (sum(abs(g) for g, x in zip(gain, label) if (g > 0) != x)
                    + sum(w for a, b, w in ties if label[a] != label[b]))
        best = min(cost(x) for x in itertools.product([False, True], repeat=n))
        assert abs(cost(minimum_cut(gain, ties)) - best) < 1e-6

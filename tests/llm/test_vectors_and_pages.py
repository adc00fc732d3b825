"""Nearest vectors against brute force, and page texts."""

import time

import numpy as np
from pyspark.sql import functions as F

from tillstream.llm import html_text, near_neighbours

# A made-up page with what surrounds an article.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body>
<header><a href=/>Home</a> Site name</header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
<div class="cookie-notice">We use cookies, and this long notice says so in many words that look like text.</div>
<article><h1>A title</h1><p>Fish &amp; chips,&nbsp;they said,
   are <b>good</b> for<br>lunch.</p><script>var x = "</p><p>no";</script><p>Yes.<p>See <a href=/c>the list</a> of places.
<section class="comments"><article><p>First! I read all of this and liked it very much indeed.</p></article></section>
<form><label>Name</label><button>Send</button></form></article>
<aside>Related: more fish</aside><footer>&copy; 2026</footer>"""


def test_article_text_without_what_surrounds_it(spark):
    rows = [(1, PAGE, "old"), (2, None, "old"), (3, "", "old"), (4, "just a line of text on a page without any tag at all", None), (1, PAGE, "old")]
    found = html_text.extract(spark.createDataFrame(rows, "rest int, html string, text string")).orderBy("rest")
    article = "A title Fish & chips, they said, are good for lunch. Yes. See the list of places."
    assert [tuple(r) for r in found.collect()] == [(1, article), (1, article), (2, ""), (3, ""), (4, rows[3][1])]


def test_articles_in_layout_wrappers_and_after_an_open_head():
    # Made-up pages.
    tree, text = html_text.block_tree(), "The harbour was quiet when the first boats came back with their fish, and nobody spoke for a while."
    story, teaser = f"<article><p>{text}</p></article>", "<article><p>Ten more stories about boats and the people who sail them</p></article>"
    side = f'<div class="sidebar">{teaser}</div>'
    for page in (
        f'<body><div class="layout has-sidebar">{story}{side}</div>',
        f'<body><main><div class="layout has-sidebar">{story}{side}</div></main>',
        f'<body><div id="page" class="menu-open">{story}{side}</div>',
        f'<body><div class="content-sidebar-wrap"><main><p>{text}</p></main>{side}</div>',
        f"<body><div><p>{text}</p></div>{side}",
        f'<body><div><p>{text}</p></div><div class="comments">{teaser * 5}</div>',
        f"<html><head><title>No</title><meta charset=utf-8><body>{story}",
        f"<html><head><title>No</title><style>p{{}}</style>{story}",
        f"<html><head><title>No</title><script>var x</script>{text}",
    ):
        assert html_text.main_text(page, tree) == text, page


def test_words_and_links_decide_inside_the_page():
    # Made-up pages.
    tree, text = html_text.block_tree(), "The harbour was quiet when the first boats came back with their fish, and nobody spoke for a while."
    links = "<ul><li><a href=/a>Home</a><li><a href=/b>News</a><li><a href=/c>Sport</a></ul>"
    for page, want in {
        "<body><h1>Big news</h1><p>It rained.</p>": "Big news It rained.",
        f"<body>{links}<h1>Big news</h1><p>{text}</p><p>More soon.</p>": f"Big news {text} More soon.",
        f"<body><h2>Fish</h2><p>{text}</p>{links}": f"Fish {text}",
        f"<article><h1>Fish</h1><p>{text}</p>{links}<p>{text}</p></article>": f"Fish {text} {text}",
        f"<article>{links}<h1>Fish</h1><p>{text}</p></article>": f"Fish {text}",
        f"<article><p>{text}</p><p>See</p><p><a href=/r>the full report</a></p><p>{text}</p></article>": f"{text} See the full report {text}",
    }.items():
        assert html_text.main_text(page, tree) == want, page


def test_broken_markup_takes_time_in_proportion():
    tree, n = html_text.block_tree(), 30_000
    for page in ("<div>" * n + "</p>" * n, "<a " * n, "<!-- " * n, "<i><p>" + "<b>" * n + "</i>" * n, '<a href="' * n + ">", "<b>" * n + "</i>" * n, "<" * n):
        start = time.perf_counter()
        html_text.main_text(page, tree)
        assert time.perf_counter() - start < 10, page[:10]


def test_no_nearest_vector_is_missed_where_one_is_much_longer():
    # With 15 components the projections stretch what all these vectors have in common.
    rng = np.random.default_rng(0)
    uneven, small = rng.standard_normal((2000, 15)), rng.integers(-1, 2, (2000, 15)).astype(float)
    uneven[0] *= 50
    for vectors in (uneven, small):  # small whole numbers give many equal products
        queries, longest = vectors[20::20], np.sqrt((vectors**2).sum(1).max())
        products = queries @ vectors.T
        nearest = np.lexsort((np.broadcast_to(np.arange(2000), products.shape), -products), axis=1)[:, :21]
        rows, best = near_neighbours.search_block(queries, vectors, 21, longest, 0.97)
        assert np.array_equal(np.sort(rows), np.sort(nearest))
        assert np.allclose(best, np.take_along_axis(products, nearest, 1))


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_neighbours, "BLOCK_ROWS", 700)
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 12)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[200:600] = vectors[200]  # many copies, whose ids decide
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5020, [0.0] * 12, "x"), (5040, [float("nan")] * 12, "x"), (5060, [1.0], "x"), (5080, [None] * 12, "x"), (None, [9.0] * 12, "x"), rows[40]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, block string")
    found = near_neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for query in range(0, 1500, 20):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(1500), -np.round(scores, 9))).tolist() if i != query][:10]
        mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in mine] == list(range(1, 11)) and np.allclose([r[2] for r in mine], scores[[r[1] for r in mine]])
        hits += len({r[1] for r in mine} & set(order))
    assert len(found) == 750 and hits / 750 >= 0.9
    assert near_neighbours.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert near_neighbours.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2

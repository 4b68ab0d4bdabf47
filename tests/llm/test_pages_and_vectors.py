"""Main text of small hand-made pages, and exact search against brute force."""

from __future__ import annotations

import time

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.html_text import extract_text, read_page
from starloom.llm.topk import build_tree, search_tree

# Invented pages for these tests.
PAGES = {
    None: "",
    "": "",
    "<nav>Menu</nav><header>Site</header><article><header><h1>Top &amp; more</h1></header><p>One<br>two <b>th</b>ree"
    "<script>var t='</p>'</script><aside>See also</aside><p>Four</article><footer>End</footer>": "Top & more One two three Four",
    "<body class='has-sidebar'><div class='cookie-notice'>OK?</div><div>Plain   text</div><div id=comments>Hi</div>": "Plain text",
    "<article><p>Cut off in the mid": "Cut off in the mid",
}


def test_furniture_goes_and_text_stays(spark):
    pages = spark.createDataFrame([("http://a.example/1", h) for h in PAGES], "url string, html string")
    assert {r["html"]: r["text"] for r in extract_text(pages).collect()} == PAGES


# Invented pages whose content lies in elements that look like furniture, or next to some.
FRAMED = {
    "<div class='no-sidebar'><article>Story</article></div>": "Story",
    "<div class='no-sidebar'><div>Story</div></div>": "Story",
    "<div id='sidebar-left'><div class='widget'>Ad</div><article>Story</article><article>More</article></div>": "Story More",
    "<main><div class='menu-open'><article>Story</article></div></main>": "Story",
    "<body><form><div class='menu'>Menu</div><main>Story</main></form></body>": "Story",
    "<body><form><label>Find</label><input><div>Story</div></form></body>": "Story",
    "<article>A long story</article><ol class='comments'><li><article>Me too</article></ol>": "A long story",
    "<div class='menu-open'><article>One</article></div><div class='menu-open'><article>Three</article></div>": "One Three",
    "<div>Story</div><form>Your name</form>": "Story",
    "<nav>Menu</nav><div class='cookie-notice'>OK?</div>": "",
    "<article><section id='related-work'>Earlier</section><div class='share-price'>Up</div></article>": "Earlier Up",
    "<article>Story<section id='related-posts'>More</section><div class='share'>Tell</div></article>": "Story",
}


def test_content_stays_whatever_is_around_it():
    assert {h: " ".join("".join(read_page(h)[0]).split()) for h in FRAMED} == FRAMED


# Invented pages with missing end tags, closed drawings and furniture in paragraphs.
LOOSE = {
    "<article><ul><li class='promo'>Ad<li>Real content</ul></article>": "Real content",
    "<article><table><tr><td class='promo'>Ad<td>Real<tr><td>content</table></article>": "Real content",
    "<article><ul><li class='promo'>Ad<ul><li>More ad</ul>Ad<li>Real</ul></article>": "Real",
    "<article>Before <svg/>after</article>": "Before after",
    "<article><p class='advert'>Buy <b>now</b><p>Real<p class='cookie-notice'>OK?</p> content</article>": "Real content",
    "<article><p class='advert'>Buy<div>Real</div></article>": "Real",
    "<article>a<div> </div>b<b>c</b></article>": "a bc",
}


def test_missing_end_tags_lose_no_content():
    assert {h: " ".join(" ".join(read_page(h)[0]).split()) for h in LOOSE} == LOOSE


def test_deep_nesting_is_read_in_proportion_to_its_length():
    started = time.process_time()
    texts, around, _ = read_page("<div>" * 20_000 + "Deep<p>down</p>" + "</div>" * 20_000)
    assert "".join(texts).split() == ["Deep", "down"] and len(around[0]) == 20_000
    assert time.process_time() - started < 10


def test_repeated_containers_go_but_copied_articles_stay(spark):
    box = "<div>Brought to you by <i>us</i></div>"
    rows = [(f"http://a.example/{k}", f"{box}<div>Story {k}</div>") for k in range(5)]
    rows += [("http://b.example/x", f"{box}<div>Copied story</div>")] * 5
    pages = spark.createDataFrame(rows, "url string, html string")
    found = {r["url"]: r["text"] for r in extract_text(pages, least_pages=5).collect()}
    assert found["http://a.example/3"] == "Story 3"
    assert found["http://b.example/x"] == "Brought to you by us Copied story"


def test_repeated_containers_inside_marked_content_go(spark):
    box = "<div>Written by <section>the desk</section></div>"
    rows = [(f"http://a.example/{k}", f"<main><article><div>Story {k}</div>{box}</article></main>") for k in range(20)]
    found = extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r["text"] for r in found} == {f"Story {k}" for k in range(20)}


def test_templates_of_small_hosts_go_and_stories_copied_with_a_new_date_stay(spark):
    box = "<div>Brought to you by us</div>"
    story = "<div>It rained all week. <section>Then the river rose over the old bridge and the lower town.</section></div>"
    rows = [(f"http://small.example/{k}", f"{box}<div>Story {k}</div>") for k in range(2)]
    rows += [(f"http://copies.example/{k}", f"{box}{story}<p>{k} May</p>") for k in range(20)]
    rows += [(f"http://copies.example/other/{k}", f"{box}<div>Story {k}</div>") for k in range(20)]
    found = {r["url"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert found["http://small.example/1"] == "Story 1"
    assert found["http://copies.example/other/3"] == "Story 3"
    copied = "It rained all week. Then the river rose over the old bridge and the lower town."
    assert found["http://copies.example/7"] == f"{copied} 7 May"


def test_copies_of_the_query_take_no_places():
    ids, points = np.array([1, 1, 1, 1, 2, 3]), np.array([[9.0], [9.0], [9.0], [9.0], [5.0], [4.0]])
    assert search_tree(*build_tree(points, ids), np.array([1.0]), 2, skip=1) == [(5, 2), (4, 3)]


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_nearest_match_brute_force(spark, data_root, name):
    rows = spark.read.parquet(f"{data_root}/{name}/embeddings.parquet").collect()
    whole = [
        (r["vec_id"], np.floor(1024 * np.array(r["embedding"], dtype=float)).astype(int))
        for r in rows
        if r["vec_id"] is not None and r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])
    ]
    ids, points = np.array([i for i, _ in whole]), np.stack([v for _, v in whole])
    expected = set()
    for key, point in whole:
        if key % 100 == 0:
            scores = points @ point
            best = [k for k in np.lexsort((ids, -scores)) if ids[k] != key][:10]
            expected |= {(key, rank, int(ids[k]), int(scores[k])) for rank, k in enumerate(best, 1)}
    assert {tuple(r) for r in queries.nearest_embeddings(spark, f"{data_root}/{name}").collect()} == expected

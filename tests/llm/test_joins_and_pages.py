"""Near duplicates, page text, URL rules and the pipeline against brute force and expected rows.

All texts and addresses are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import near_duplicates, page_text, url_filter


def groups(texts):
    """Smallest index reachable by links, by comparing all pairs."""
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    least = list(range(len(texts)))
    changed = True
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return [len(s) for s in sets], least


@pytest.mark.parametrize("block", [512, 6])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    """A small block makes groups large enough for the second round of comparisons."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(block)
    say = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    shared = say(60)
    texts = [None, "", "  ", "one two", "One TWO", "one"]
    for _ in range(12):
        base = say(rng.randrange(30, 160)) + shared * rng.randrange(2)
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9999)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, size int").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    sizes, least = groups(texts)
    assert got == {i: (sizes[i], least[i]) for i in range(len(texts))}
    kept = sorted(r.doc_id for r in near_duplicates.keep_one_of_each(docs).collect())
    assert kept == sorted(set(least))


PAGE = (
    '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a>Home</a></nav><div class="cookie-notice">OK?</div>'
    "<article><h1>A &amp; B</h1><p>One  <b>two</b><br>three<p>Four</article><footer>end</footer>"
)


def test_page_text(spark):
    plain = lambda own: f"<body><div>Top menu line</div><div>{own}</div><div>Site info</div></body>"
    rows = [(1, "http://a.example/x/1", PAGE), (2, "http://b.example/p/1", plain("first story")), (3, "http://b.example/p/2", plain("second story")), (4, None, None), (5, "no address", "")]
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {1: "A & B\nOne two three\nFour", 2: "first story", 3: "second story", 4: "", 5: ""}
    assert got == {k: (t, len(t)) for k, t in want.items()}


def test_text_beside_an_article_is_kept(spark):
    """Copies, too, lose the menu but not their headline."""
    page = lambda n: f"<body><div>Top menu line</div><div>Headline {n}</div><article><p>Story {n}</p><p>Same closing words</p></article><div>Site info</div></body>"
    rows = [(k, f"http://a.example/p/{k}", page(n)) for k, n in enumerate([1, 1, 2, 2, 2, 3])]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == {k: f"Headline {n}\nStory {n}\nSame closing words" for k, n in enumerate([1, 1, 2, 2, 2, 3])}


@pytest.mark.parametrize(
    "body, want",
    [
        ('<main class="content has-sidebar"><article><p>Story</p></article><aside>Ad</aside></main>', ["Story"]),
        ('<article class="post category-social"><p>Story</p></article>', ["Story"]),
        ('<main><h1>Title</h1><div class="with-sidebar"><p>Links</p><article><p>Story</p></article></div></main>', ["Title", "Story"]),
        ('<form><div id="page-nav-left"><main>Story</main></div></form>', ["Story"]),
        ('<div class="has-sidebar"><article>Story</article><div id="comments"><article>Reply</article></div></div>', ["Story"]),
        ('<article>Story<div class="related"><article>Teaser</article></div></article><nav><article>Menu</article></nav>', ["Story"]),
    ],
)
def test_articles_in_elements_named_like_furniture(body, want):
    lines, sure = page_text.page_lines(f"<body>{body}</body>")
    assert lines == want and all(sure)


def test_url_rules(spark):
    """A query of the session was observed before, which must not keep the model from the tasks."""
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    urls = [
        ("HTTPS://News.Example.NET/en/1?x=/fr/", "news.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://shop.net/", "shop.net", "/", "net/", "block"),
        ("http://a.example.com/de/2#t", "a.example.com", "/de/2", "example.com/de/", "block"),
        ("http://x.org/fr/a", "x.org", "/fr/a", "org/fr/", "allow"),
        ("http://casino-bonus.example/free-bets", "casino-bonus.example", "/free-bets", None, "block"),
        (None, "", "", None, "allow"),
        ("nothing", "", "", None, "allow"),
    ]
    df = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id long, url string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(df).orderBy("page_id").collect()]
    assert got == [u[1:] for u in urls]


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(4)
    say = lambda n: " ".join(f"word{rng.randrange(5000)}" for _ in range(n))
    clean, item = [say(80) for _ in range(6)], say(20) + ". " + say(8) + "."
    texts = clean + [clean[0], "again and again " * 60, say(60) + " " + item, None]
    texts[1] += " write to me@mail.example"
    docs = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [0, 1, 2, 3, 4, 5]

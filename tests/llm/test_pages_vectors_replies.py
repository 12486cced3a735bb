"""Operators on pages, urls, vectors and messages. All inputs are made up for
the tests."""

import numpy as np

from thorax.llm import replies, url_rules, vectors, web_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>Fish &amp; chips</h1></header><p>The fish is in   the <b>sea</b> and it is a joy.</p>
<div class="ad">Buy now</div><p>Short.</p><form>Name</form><section id="comments"><p>First!</p></section></article>
<aside>More</aside><footer>&copy; us</footer></body></html>"""
PLAIN = ("<body><div><a href=x>Home</a> <a href=y>News</a></div><p>It was the best of times and it was the worst of times, "
         "and we had all of it in the city by the sea.</p><p>Yes.</p></body>")


def test_main_text(spark):
    assert web_text.main_text(PAGE) == "Fish & chips The fish is in the sea and it is a joy. Short."
    assert web_text.main_text(PLAIN).endswith("by the sea. Yes.") and "Home" not in web_text.main_text(PLAIN)
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, "old"), (2, "", None), (3, "<p", "x")],
                                  "page_id int, html string, text string")
    rows = web_text.extract_text(pages).collect()
    assert [r.page_id for r in rows] == [1, 2, 2, 3] and rows[1].text == rows[2].text == ""
    assert web_text.extract_text(pages.limit(0)).count() == 0


def test_sections_named_after_headings_stay():
    page = ("<article><section id='search-algorithms'><h2 id='related-work'>Related work</h2><p>We search the tree.</p>"
            "</section><div class='share'>Share</div></article>")
    assert web_text.main_text(page) == "Related work We search the tree."


def test_pages_in_other_languages_keep_their_text():
    russian = "Вчера вечером жители города собрались на площади, чтобы обсудить строительство нового моста через реку."
    polish = "Wczoraj wieczorem mieszkańcy miasta zebrali się na rynku, aby omówić budowę nowego mostu przez rzekę."
    for text in (russian, polish):
        page = f"<body><div><a href=x>{text}</a></div><p>{text}</p><p>{text}</p></body>"
        assert web_text.main_text(page) == f"{text} {text}"


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("a.example.net/en/x", "block"),
                                   (None, "block")], "rule string, verdict string")
    urls = ["http://Example.NET/en/1?q", "https://b.a.example.net/en/x/y", "http://notexample.net/en/", "http://net/",
            "http://a.org/en/", "example.net/en/", None, "http://example.net#x", "http://example-b.net/z"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)] + [(0, urls[0], "r")],
                                  "page_id bigint, url string, rule string").repartition(5)
    rows = url_rules.judge_urls(pages, rules).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == len(urls) + 1
    assert got[0] == ("example.net", "/en/1", "example.net/en/", "allow")
    assert [got[i][2] for i in range(1, 9)] == ["a.example.net/en/x", "net/", "net/", None, None, None, None, "net/"]
    assert got[6] == ("", "", None, "allow")


def test_vectors_agree_with_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 32))
    x = np.concatenate([centres + s * rng.standard_normal((60, 32)) for s in (0, 0, 0.1, 0.3, 0.35)]).astype(np.float32)
    x[60] = x[0]
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(df).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    assert got[60].component_id == 0 and not got[60].kept
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))
    assert vectors.near_duplicate_vectors(df.limit(0)).count() == 0


def test_crowded_buckets_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 16)
    x = np.random.default_rng(2).standard_normal(16) + 0.01 * np.random.default_rng(3).standard_normal((100, 16))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    rows = vectors.near_duplicate_vectors(df).collect()
    assert {(r.n_links, r.component_id) for r in rows} == {(99, 0)}


def test_replies_become_conversations(spark):
    mail = [(1, "Hello all.\nWho is in?"), (2, "I am.\n\nOn Monday Ann wrote:\n> Hello  all.\n> Who is in?"),
            (3, "Me too.\n> I am.\n>\n>> Hello all.\n> > Who is in?"), (4, "Not me.\n> hello all. who is in?"),
            (5, "New topic"), (6, "> text that nobody wrote\nWhat?"), (7, None), (8, "")]
    rows = {r.message_id: r for r in replies.link_replies(
        spark.createDataFrame(mail, "message_id bigint, text string")).collect()}
    assert {i: (r.thread_id, r.parent_id, r.depth, r.position) for i, r in rows.items()} == {
        1: (1, None, 0, 0), 2: (1, 1, 1, 1), 4: (1, 1, 1, 2), 3: (1, 2, 2, 3), 5: (5, None, 0, 0),
        6: (6, None, 0, 0), 7: (7, None, 0, 0), 8: (8, None, 0, 0)}
    assert rows[2].text.strip() == "I am." and rows[6].text == "What?"


def test_partial_quotations_find_their_message(spark):
    mail = [(1, "Hi all,\n\nthe boat leaves at nine.\n\nBring a coat.\nAnd a hat."), (2, "Hi all,\n\nwho has the keys?"),
            (3, "Fine.\n> The boat leaves at nine."), (4, "Which one?\n> And a hat."),
            (5, "Me.\n\nAnn wrote:\n> Hi all,\n>\n> who has the keys?\nBob wrote:\n> Bring a coat."),
            (6, "Both.\nAnn wrote:\n> Fine.\nBob wrote:\n> Which one?"), (7, "No.\n> Bring a coat.\n> And a scarf.")]
    rows = replies.link_replies(spark.createDataFrame(mail, "message_id bigint, text string")).collect()
    assert {r.message_id: r.parent_id for r in rows} == {1: None, 2: None, 3: 1, 4: 1, 5: 2, 6: 4, 7: None}


def test_long_thread_keeps_its_order(spark):
    mail = [(i, f"turn {i}" + (f"\n> turn {i - 1}" if i % 300 else "")) for i in range(3000)]
    rows = replies.link_replies(spark.createDataFrame(mail, "message_id bigint, text string").repartition(7)).collect()
    assert len(rows) == 3000
    assert all(r.position == r.depth == r.message_id % 300 and r.thread_id == r.message_id - r.depth for r in rows)

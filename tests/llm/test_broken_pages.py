"""Page layouts and broken markup. All pages are made up for the tests."""

import time

import pytest

from thorax.llm.web_text import main_text

TEXT = "The river rose in the night and the people of the town went up to the old church on the hill with all that they had."


@pytest.mark.parametrize("page, want", [
    (f'<body class="has-sidebar"><div class="no-sidebar"><p>{TEXT}</p></div></body>', TEXT),
    (f'<p class="ad">Buy now<div>{TEXT}</div>', TEXT),
    (f'<ul><li class="share">Share this<li>{TEXT}</ul>', TEXT),
    (f"<div title=Bob's><p>{TEXT}</p></div><p title='x'>{TEXT}</p>", f"{TEXT} {TEXT}"),
    ("<html><body><p>Hello world.</p></body></html>", "Hello world."),
    ("<body><p>今天天气很好，我们去公园散步，看到了许多漂亮的花，还有很多可爱的小鸟在唱歌。</p></body>",
     "今天天气很好，我们去公园散步，看到了许多漂亮的花，还有很多可爱的小鸟在唱歌。"),
    (f"<main><header><h1>The flood</h1></header><p>{TEXT}</p><figure><img src=a><figcaption>The church</figcaption></figure></main>",
     f"The flood {TEXT} The church"),
    (f"<div class='sidebar'><p>{TEXT}</p></div><p>{TEXT} 1 < 2 &amp; 3 > 2</p>", f"{TEXT} 1 < 2 & 3 > 2"),
    (f"<table><tr><td class=menu>Home<td>{TEXT}</table>", TEXT),
    ("", ""), (None, ""), ("<", "<"), ("<p", "<p"), ("<!-- open", "<!-- open"),
])
def test_text_of_a_page(page, want):
    assert main_text(page) == want


@pytest.mark.parametrize("piece", ["<a b=\"", "<a ", "<", "<div>", "<li class=x", "<p>word ", "</p", "<!--", "<x y='>", "&amp"])
def test_broken_pages_take_linear_time(piece):
    started = time.process_time()
    main_text(piece * (1_000_000 // len(piece)) + ">")
    assert time.process_time() - started < 5

"""Main text of web pages by two passes over their blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from thorax.session import ship_package

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this
to was we were which will with you
als am auch auf aus bei das dem den der des die durch ein eine einem einen einer er es für hat ich im in ist mit nach
nicht noch sich sie sind so um und von war wie wird zu zum zur über
au aux avec ce ces dans de des du elle en est et il ils la le les leur mais ne nous on ou par pas plus pour qu que qui
sa se ses son sur un une vous à
al como con de del el ella en es esta este la las lo los más no o para pero por que se sin son su sus un una y
""".split())

# Elements whose whole content is never part of an article.
SKIPPED = frozenset("""script style noscript template head nav header footer aside form button select textarea iframe
svg canvas object video audio dialog menu figure""".split())
# Elements that do not interrupt a block of text; every other tag ends one.
INLINE = frozenset("""a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong
sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in the class, id or role of an element that mark it as page furniture.
FURNITURE_WORDS = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|gdpr|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|"
    r"search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)")
FURNITURE = re.compile(rf"(?:^|[\s_-]){FURNITURE_WORDS}(?:$|[\s_-])", re.I)
# Classes that say what a page has or lacks do not mark the element as that thing.
LAYOUT = re.compile(r"(?<!\S)(?:has|no|with|without|hide|show)[_-]\S+", re.I)
# Inside an article a class or role has to be such a word as a whole. Ids there are
# mostly made from headings, so that only those of readers' comments count.
ARTICLE_FURNITURE = re.compile(rf"(?:^|\s){FURNITURE_WORDS}(?:$|\s)", re.I)
COMMENTS = re.compile(r"\s*(?:comments?|disqus|replies)\s*", re.I)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Start tags that end an open element of the second kind, up to one of the third.
IMPLIED_ENDS = {name: (ended, within) for names, ended, within in (
    ("li", "li", "ul ol menu"), ("dt dd", "dt dd", "dl"), ("option", "option", "select"),
    ("td th", "td th", "tr table"), ("tr", "tr td th", "table"), ("thead tbody tfoot", "thead tbody tfoot tr td th", "table"),
) for name in names.split()}
# A quotation mark opens a value only behind an equals sign.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title")}

SHORT, LONG = 70, 200
FEW_STOPS, MANY_STOPS = 0.10, 0.25
MANY_LINKS = 0.4


class Block(NamedTuple):
    """Text between two block-level tags; ``linked`` counts its characters in
    links, ``article`` says whether it lies in an article or main element."""

    text: str
    linked: int
    article: bool
    heading: bool


def is_furniture(name: str, attributes: str, article: bool) -> bool:
    """Whether the class, id or role of an element marks it as page furniture."""
    for kind, *values in NAMED.findall(attributes):
        value = next(filter(None, values), "")
        if kind.lower() == "id" and (article or name in HEADINGS):
            found = name not in HEADINGS and COMMENTS.fullmatch(value)
        else:
            found = (ARTICLE_FURNITURE if article else FURNITURE).search(LAYOUT.sub("", value))
        if found:
            return True
    return False


def tags_of(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """The text before each tag, with whether it is an end tag, its name and its
    attributes; at the end the rest of the text. Comments count as tags without a
    name, and the content of scripts and the like is left out."""
    at, start, last = 0, page.find("<"), page.rfind(">")
    while 0 <= start < last:
        tag = TAG.match(page, start)
        if tag:
            end, name = tag.end(), tag[2].lower()
            yield page[at:start], bool(tag[1]), name, tag[3]
            if name in RAW and not tag[1]:
                closing = RAW[name].search(page, end)
                end = closing.end() if closing else len(page)
        elif page.startswith("<!--", start):
            end = page.find("-->", start)
            end = end + 3 if end > 0 else len(page)
            yield page[at:start], False, "", ""
        elif page[start + 1] in "!?/" or page[start + 1].isascii() and page[start + 1].isalpha():
            end = page.find(">", start) + 1
            yield page[at:start], False, "", ""
        else:
            start = page.find("<", start + 1)
            continue
        at, start = end, page.find("<", end)
    yield page[at:], False, "", ""


def blocks_of(page: str) -> list[Block]:
    """Blocks of a page in order, without skipped elements and page furniture."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked, links, hidden = 0, 0, None
    opened: list[str] = []
    count: Counter[str] = Counter()

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, linked, in_article(), any(t in HEADINGS for t in opened[-2:])))
        parts.clear()
        linked = 0

    def in_article() -> bool:
        return count["article"] + count["main"] > 0

    def end(names: str, within: str = "") -> None:
        """End the innermost of some elements, and what is open in it, unless one of
        the elements ``within`` lies between."""
        nonlocal hidden
        names, within = names.split(), within.split()
        if not any(count[n] for n in names):
            return
        place = next(i for i in range(len(opened) - 1, -1, -1) if opened[i] in names or opened[i] in within)
        if opened[place] in names:
            count.subtract(opened[place:])
            del opened[place:]
            if hidden is not None and len(opened) <= hidden:
                hidden = None

    for text, ends, name, attributes in tags_of(page):
        if text and hidden is None:
            parts.append(text)
            linked += len(text) if links else 0
        if not name:
            continue
        if name not in INLINE and hidden is None:
            close()
        if ends:
            if name == "a":
                links = 0
            end(name)
            continue
        if name in RAW:
            continue
        if name not in INLINE and name not in VOID:
            end("p", "button object table td th caption")
        if name in IMPLIED_ENDS:
            end(*IMPLIED_ENDS[name])
        if name == "a":
            links = 1
        if name in VOID or attributes.endswith("/"):
            continue
        if hidden is None and (name in SKIPPED and not (name in ("header", "figure") and in_article())
                               or name not in ("html", "body", "article", "main")
                               and is_furniture(name, attributes, in_article())):
            hidden = len(opened)
        opened.append(name)
        count[name] += 1
    if hidden is None:
        close()
    return blocks


def stop_words(block: Block) -> tuple[int, int]:
    """Number of stop words and of all words of a block."""
    words = block.text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words), len(words)


def in_known_language(blocks: list[Block]) -> bool:
    """Whether the stop words tell text from other blocks on this page: one block
    is full of them, or they are frequent in its longer blocks together."""
    counts = [stop_words(b) for b in blocks if len(b.text) >= SHORT and b.linked <= MANY_LINKS * len(b.text)]
    return (any(stops >= MANY_STOPS * words for stops, words in counts)
            or sum(stops for stops, _ in counts) >= FEW_STOPS * sum(words for _, words in counts))


def first_label(block: Block, known: bool = True) -> bool | None:
    """Whether a block is content by its own statistics; None if undecided. Stop
    words only count in a ``known`` language."""
    if block.linked > MANY_LINKS * len(block.text):
        return None if block.article else False
    if len(block.text) < SHORT:
        return None
    if not known:
        return True
    stops, words = stop_words(block)
    stops /= words
    if stops >= MANY_STOPS or len(block.text) > LONG and stops >= FEW_STOPS:
        return True
    return None if stops >= FEW_STOPS or block.article else False


def main_text(page: str | None) -> str:
    """Article text of a page, its blocks joined by one space."""
    blocks = blocks_of(page or "")
    if any(b.article for b in blocks):
        blocks = [b for b in blocks if b.article]
    known = in_known_language(blocks)
    labels = [first_label(b, known) for b in blocks]
    before, after = nearest_label(labels), nearest_label(labels[::-1])[::-1]
    kept = []
    for block, label, *near in zip(blocks, labels, before, after):
        if label is None:
            # Where no block of the page can be judged, all of them are its text.
            label = True in near or near == [None, None]
        if label:
            kept.append(block.text)
    return " ".join(kept)


def nearest_label(labels: list[bool | None]) -> list[bool | None]:
    """For each block, the last decided label up to it."""
    return list(accumulate(labels, lambda last, label: last if label is None else label))


def extract_text(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``, the main text of the page in ``html_col``, to every row.

    First, each block of text is judged by its stop-word density, its length and
    the share of its text inside links; on pages in a language without known stop
    words, by the last two alone. Blocks too short to tell then take the
    label of their nearest decided neighbours. Elements that are never content
    (navigation, forms, scripts, adverts, comments and the like) are left out
    before, and character references are decoded. Null and empty pages, and
    pages without content, give an empty text. All other columns and repeated
    rows are kept; an existing column named ``out`` is replaced.
    """
    ship_package(pages.sparkSession)
    others = [c for c in pages.columns if c.lower() not in (html_col.lower(), out.lower())]
    schema = pages.select(*others).schema.add(out, "string")
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(0)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], names)

    return pages.select(html_col, *others).mapInArrow(run, schema)

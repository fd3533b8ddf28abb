"""Main text of web pages by the distribution of text over lines.

Markup is stripped to lines, one for each block.  Lines in menus, forms, adverts and the like weigh nothing.
The sum of text over a sliding window of lines surges where the article begins and dives where it ends; the
text between is kept.  An article around the peak that holds most of the text moves both points to its edges, so
that short first and last paragraphs stay.  Without one, the element that holds nearly all text is kept, with the
lines around it that belong to the text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WINDOW = 3
DENSE = 0.25
"""Outside the main element, lines belong to the text while their window holds this share of the peak."""
LONG = 120
"""Longer lines count as so many characters there, or else one long paragraph would part the others from the text."""
NEARLY_ALL = 0.9
HOLDERS = set("main article section div td".split())
BLOCKS = HOLDERS | set("""html body address aside blockquote button center dd details dialog dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr iframe label legend li menu nav ol option p pre select summary table tbody textarea tfoot
    th thead title tr ul""".split())
ASIDE_TAGS = set("head nav footer aside form button select textarea menu dialog iframe".split())
ASIDE_NAMES = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice
    popup promo promotion related reply replies share sharing sidebar social sponsor sponsored subscribe""".split())
ABOUT_PLACE = set("""area bar block bottom box column container content global group inner item items left link links list main
    outer page panel post posts primary right row secondary section site stories top widget widgets wrap wrapper""".split())
"""Words that names of asides have beside those above; any other word, as in article-header, says what else it is."""
TITLES = set("h1 h2 h3 h4 h5 h6 html body main".split())
ENDED = {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
"""Elements that a new one of a kind ends, since their own end may be left out."""
VOID = set("br hr img input meta link area base col embed source track wbr".split())

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|\Z)
    |<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^<>"']|"[^"]*"|'[^']*')*)/?>|<[!?][^>]*>""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _is_aside(tag: str, attributes: str, open_tags: list[str]) -> bool:
    if tag in ASIDE_TAGS or tag == "header" and "article" not in open_tags:
        return True
    if tag in TITLES or tag == "article" and "article" not in open_tags or not attributes:
        return False
    names = " ".join("".join(found) for found in NAMES.findall(attributes)).lower().split()
    words = [{word for word in re.split(r"[^a-z]+", name) if word} for name in names]
    return any(said & ASIDE_NAMES and said <= ASIDE_NAMES | ABOUT_PLACE for said in words)


def page_lines(page: str) -> Iterator[tuple[str, tuple[tuple[str, int], ...]]]:
    """Text of each block outside menus and the like, and the elements that hold it, outermost first."""
    stack: list[tuple[str, bool, int]] = []
    text: list[str] = []
    aside, at, number = 0, 0, 0

    def line() -> Iterator[tuple[str, tuple[tuple[str, int], ...]]]:
        said = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if said:
            yield said, tuple((tag, n) for tag, _, n in stack if tag in HOLDERS)

    for found in TOKEN.finditer(page):
        if not aside:
            text.append(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if tag in BLOCKS:
            yield from line()
            if stack and stack[-1][0] == "p":  # a new block ends an open paragraph
                aside -= stack.pop()[1]
            while not found[2] and stack and stack[-1][0] in ENDED.get(tag, ()):
                aside -= stack.pop()[1]
        if not tag or tag in VOID:
            continue
        if found[2]:
            names = [name for name, _, _ in stack]
            if tag in names:
                while stack:
                    name, hidden, _ = stack.pop()
                    aside -= hidden
                    if name == tag:
                        break
        elif tag in BLOCKS and tag != "p" or found[4]:
            number += 1
            hidden = _is_aside(tag, found[4], [name for name, _, _ in stack])
            stack.append((tag, hidden, number))
            aside += hidden
    if not aside:
        text.append(page[at:])
    yield from line()


def main_text(page: str | None) -> str:
    """Blocks of the article, joined by newlines; empty if the page has no text."""
    lines = list(page_lines(page or ""))
    if not lines:
        return ""
    lengths = np.array([len(said) for said, _ in lines])
    peak = int(_window_sums(lengths).argmax())
    held = {}
    for length, (_, holders) in zip(lengths, lines):
        for holder in holders:
            held[holder] = held.get(holder, 0) + length
    around = lines[peak][1]
    article = next((h for h in around if h[0] in ("article", "main") and held[h] * 2 >= lengths.sum()), None)
    if article is not None:
        return "\n".join(said for said, holders in lines if article in holders)
    start, stop = peak, min(peak + WINDOW, len(lines))
    main = next((h for h in reversed(around) if held[h] >= NEARLY_ALL * lengths.sum()), None)
    if main is not None:
        inside = [i for i, (_, holders) in enumerate(lines) if main in holders]
        start, stop = inside[0], inside[-1] + 1
    sums = _window_sums(np.minimum(lengths, LONG))
    while start and sums[start - 1] >= DENSE * sums.max():
        start -= 1
    while stop < len(lines) and sums[max(stop + 1 - WINDOW, 0)] >= DENSE * sums.max():
        stop += 1
    return "\n".join(said for said, _ in lines[start:stop])


def _window_sums(lengths: np.ndarray) -> np.ndarray:
    """Sum of the window that begins at each line."""
    return np.convolve(lengths, np.ones(WINDOW, int))[WINDOW - 1:]


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, main text and its length in code points for every row of ``pages``.

    Null and empty pages have an empty text.  Repeated rows stay repeated; other columns are not read.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page of the crawl."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"))

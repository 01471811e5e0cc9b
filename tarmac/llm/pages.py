"""Main text of web pages by text-to-tag ratios.

A page is read as a stream of parser events. Elements that never hold the
article (menus, controls, scripts, ...) are left out. The rest becomes lines, one
per block element, each with its characters per tag. Smoothed over neighbouring
lines with a Gaussian, these ratios fall into two clusters; regions of the page
that reach the upper one are content and stay whole, short lines included.

Names and classes of elements are hints only. Forms and what is named like an
advert or a sidebar are left out unless most of the upper cluster's text is in them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without article text.
LEFT_OUT = frozenset("script style noscript template head title nav footer aside button select textarea iframe "
                     "object svg canvas menu dialog".split())
#: Words in a class, id or role that mark an element as something else than the article.
OTHER = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent "
                  "copyright disqus footer menu modal nav navbar navigation newsletter notice pagination popup promo "
                  "related share sharing sidebar social sponsored subscribe widget".split())
#: Those of readers' comments, which can be longer than the article.
COMMENTS = frozenset("comment comments disqus".split())
#: Elements within a line; all others end it.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements of an article's own text, whatever their class says.
QUOTES = frozenset("blockquote figcaption pre".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset(("article", "main"))
#: Text in an article element counts so many times when parts of a page are weighed.
ARTICLE_WEIGHT = 4
#: Elements that make a region of a page without an article element.
CONTAINERS = frozenset("body div section td".split())
_CUT_TAG = re.compile(r"<[A-Za-z/!?][^<>]*$")


class _Lines(HTMLParser):
    """Collects [region, text parts, number of tags, doubtful elements around it, whether a heading] per line."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[list] = [[0, [], 1, (), False]]
        self.left_out, self.depth = "", 0
        self.regions, self.region, self.articles = [(0, "", False)], 0, set()
        # Open doubtful elements as [tag, open elements of that tag, number, regions open before it].
        self.doubtful: list[list] = []
        self.comments: list[bool] = []

    def _new_line(self, tag: str = "") -> None:
        if self.lines[-1][1]:
            self.lines.append([self.regions[-1][0], [], 0, (), False])
        self.lines[-1][0] = self.regions[-1][0]
        self.lines[-1][2] += 1
        self.lines[-1][3] = tuple(x[2] for x in self.doubtful)
        self.lines[-1][4] = tag in HEADINGS

    def handle_starttag(self, tag: str, attrs: list) -> None:
        within = self.regions[-1][2]
        if self.left_out:
            # An article ends a menu or page head that was never closed.
            if tag in ARTICLE and self.left_out in ("nav", "header", "head", "title"):
                self.left_out, self.depth = "", 0
            else:
                self.depth += tag == self.left_out
                return
        if tag in INLINE:
            self.lines[-1][2] += 1
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        named = OTHER & set(re.split(r"[^a-z]+", marks)) if marks and tag not in ("html", "body") else frozenset()
        if within and (tag in INLINE or tag in QUOTES):
            named = frozenset()
        hidden = any(k == "hidden" for k, _ in attrs)
        for x in self.doubtful:
            x[1] += tag == x[0]
        if tag not in VOID and tag not in ("html", "body") and (
                tag in LEFT_OUT or tag == "header" and not within or hidden or named and tag in INLINE):
            self.left_out, self.depth = tag, 1
        elif tag not in VOID and (named or tag == "form"):
            self.doubtful.append([tag, 1, len(self.comments), len(self.regions)])
            self.comments.append(bool(named & COMMENTS))
        if self.left_out or tag not in INLINE:
            if tag in ARTICLE or tag in CONTAINERS and not self.left_out:
                # Whatever is nested in an article belongs to it.
                self.region += 1
                self.regions.append((self.regions[-1][0] if within else self.region, tag, within or tag in ARTICLE))
                if tag in ARTICLE:
                    self.articles.add(self.regions[-1][0])
            if tag not in INLINE:
                self._new_line(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.left_out:
            self.depth -= tag == self.left_out
            if self.depth <= 0:
                self.left_out = ""
            return
        if tag in INLINE:
            return
        for x in self.doubtful:
            x[1] -= tag == x[0]
        ended = next((i for i, x in enumerate(self.doubtful) if not x[1]), None)
        if ended is not None:
            del self.regions[self.doubtful[ended][3]:], self.doubtful[ended:]
            self._new_line()
            return
        open_at = next((i for i in range(len(self.regions) - 1, 0, -1) if self.regions[i][1] == tag), 0)
        if open_at:
            del self.regions[open_at:]
        self._new_line()

    def handle_data(self, data: str) -> None:
        if not self.left_out:
            self.lines[-1][1].append(data)


def _smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    near = np.convolve(ratios, kernel)[reach: reach + len(ratios)]
    return near / np.convolve(np.ones(len(ratios)), kernel)[reach: reach + len(ratios)]


def _threshold(values: np.ndarray) -> float:
    """The middle between two clusters of the values."""
    low, high = values.min(), values.max()
    for _ in range(20):
        middle = (low + high) / 2
        if not (values < middle).any():
            return middle
        new = values[values < middle].mean(), values[values >= middle].mean()
        if new == (low, high):
            break
        low, high = new
    return (low + high) / 2


def _reaching(lines: list[tuple], sigma: float) -> np.ndarray:
    """Which lines are in the upper cluster of ratios, smoothed or their own: a lone paragraph has short neighbours."""
    ratios = np.array([len(text) / max(tags, 1) for _, text, tags, *_ in lines])
    near = _smoothed(ratios, sigma)
    return (near >= _threshold(near)) | (ratios >= _threshold(ratios))


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The article of a page: its blocks in page order, each with single spaces, joined by one space."""
    parser = _Lines()
    parser.feed(_CUT_TAG.sub("", html or ""))
    parser.close()
    lines = [(region, " ".join("".join(parts).split()), *more) for region, parts, *more in parser.lines]
    lines = [x for x in lines if x[1]]
    if not lines:
        return ""

    def weights() -> list[int]:
        # A short article may have as many tags as a menu; it counts all the same unless it is in a doubtful element.
        return [len(x[1]) * (ARTICLE_WEIGHT if x[0] in parser.articles else 1) * int(reaches or x[0] in parser.articles and not x[3])
                for x, reaches in zip(lines, _reaching(lines, sigma), strict=True)]

    if parser.comments:
        held, weight = [0] * len(parser.comments), weights()
        for (_, _, _, around, _), w in zip(lines, weight, strict=True):
            for x in around:
                held[x] += w
        # Comments are the article only where there is nothing else.
        left_out = {x for x, w in enumerate(held) if (w < sum(weight) if parser.comments[x] else 2 * w <= sum(weight))}
        lines = [x for x in lines if left_out.isdisjoint(x[3])]
        if not lines:
            return ""
    weight = weights()
    in_article = [x[0] in parser.articles for x in lines]
    if 2 * sum(w for w, inside in zip(weight, in_article, strict=True) if inside) > sum(weight):
        lines = [x for x, inside in zip(lines, in_article, strict=True) if inside]
    content = {x[0] for x, reaches in zip(lines, _reaching(lines, sigma), strict=True) if reaches}
    chosen = [i for i, x in enumerate(lines) if x[0] in content]
    # Short sections between content belong to it, and so do the headings right above.
    first, last = chosen[0], chosen[-1]
    while first and lines[first - 1][4]:
        first -= 1
    return " ".join(x[1] for x in lines[first: last + 1])


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages``.

    Null or empty html and pages without text give an empty text; repeated rows
    are all returned.
    """
    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(text=[main_text(html) for html in frame["html"]])[["page_id", "url", "text"]]

    found = pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))

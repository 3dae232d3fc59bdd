"""The main text of web pages, found with a wrapper for each site.

Pages of one host come from few templates. A wrapper is the template as a regular
expression without alternatives: some pages of the host are aligned, token by token, and
each mismatch becomes an optional group, a repeated group or a text slot. The wrapper tells
which fields of the site hold the article. Every page is then read field by field.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.frames import shuffles_freed
from salesmart.llm.url_filter import url_host
from salesmart.sources.storage import new_job_dir

# Pages of a host that its wrapper is inferred from, about. Templates vary little; what
# these do not show is judged by the elements around it.
PAGES_PER_WRAPPER = 20
MAX_REPEATED_TOKENS = 12  # of a repeated group

ARTICLE = {"article", "main"}
# Elements whose text is not part of an article, and words that say so in a class, id or
# role of any element, alone or beside words that only say what it looks like: the label
# ``cookie-banner`` does, ``social-policy`` does not.
OTHER_ELEMENTS = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
OTHER_WORDS = {
    "ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "nav", "navbar", "navigation", "menu",
    "breadcrumb", "breadcrumbs", "sidebar", "footer", "cookie", "cookies", "consent", "notice", "newsletter",
    "popup", "modal", "comment", "comments", "share", "social", "related",
}
LAYOUT_WORDS = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "container", "fixed", "group", "inner", "item",
    "items", "left", "link", "links", "list", "main", "outer", "page", "panel", "posts", "primary", "right",
    "secondary", "section", "site", "slot", "top", "widget", "wrap", "wrapper",
}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)""", re.DOTALL | re.IGNORECASE)
_LABEL = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


@dataclass(frozen=True)
class Token:
    """A tag, or a piece of text with the elements that it stands in."""

    symbol: str  # "p", "/p", or "#" for text
    path: str = ""
    text: str = ""


def _labels(attributes: str) -> tuple[bool, bool]:
    """Whether the labels of an element say that it is no article, and that it is one."""
    other = article = False
    for kind, value in _LABEL.findall(attributes):
        for label in value.strip("\"'").lower().split():
            words = set(re.findall("[a-z]+", label))
            other = other or bool(words & OTHER_WORDS) and words <= OTHER_WORDS | LAYOUT_WORDS
            article = article or kind.lower() == "role" and label in ARTICLE
    return other, article


def tokens(page: str) -> Iterator[Token]:
    """The tags and texts of a page in order, without comments, scripts and styles. An
    element in a path is marked ``!`` if its name or labels say that it is no article."""
    open_elements: list[tuple[str, str]] = []
    path = ""
    for _, closing, name, attributes, text in _TOKEN.findall(page):
        if text:
            yield Token("#", path, html.unescape(text))
            continue
        if not name:
            continue
        name = name.lower()
        yield Token(("/" if closing else "") + name)
        if closing:
            ends = name
        elif name not in INLINE | VOID and any(e == "p" for e, _ in open_elements):
            ends = "p"  # a paragraph ends where the next block begins
        else:
            ends = None
        if ends and any(e == ends for e, _ in open_elements):
            while open_elements.pop()[0] != ends:
                pass
        if not closing and name not in VOID:
            other, article = _labels(attributes)
            inside = any(label in ARTICLE for _, label in open_elements)
            other = other or name in OTHER_ELEMENTS or (name == "header" and not inside)
            open_elements.append((name, ("main" if article else name) + "!" * other))
        path = "/".join(label for _, label in open_elements)


@dataclass(frozen=True)
class Part:
    """A piece of a wrapper: tokens that may be optional or repeated. ``text`` is what a
    single text token always says; None if it is a slot."""

    symbols: tuple[str, ...]
    paths: tuple[str, ...]
    text: str | None = None
    optional: bool = False
    repeated: bool = False

    def __str__(self) -> str:
        tags = " ".join(self.symbols)
        return f"({tags}){'*' if self.optional else '+'}" if self.repeated else f"({tags})?" if self.optional else tags


def fold(page: list[Token]) -> list[Part]:
    """A page as a wrapper of its own: tokens that follow themselves become a group."""
    symbols, parts, i = [t.symbol for t in page], [], 0
    while i < len(page):
        for size in range(1, MAX_REPEATED_TOKENS + 1):
            group, end = symbols[i:i + size], i + size
            while symbols[end:end + size] == group:
                end += size
            if end > i + size:
                break
        else:
            size, end = 1, i + 1
        paths = tuple(dict.fromkeys(t.path for t in page[i:end] if t.symbol == "#"))
        repeated = end > i + size
        text = page[i].text if symbols[i] == "#" and not repeated else None
        parts.append(Part(tuple(symbols[i:i + size]), paths, text, repeated=repeated))
        i = end
    return parts


def align(wrapper: list[Part], page: list[Part]) -> list[Part]:
    """The wrapper widened to fit the page too."""
    aligned: list[Part] = []
    matcher = SequenceMatcher(None, [p.symbols for p in wrapper], [p.symbols for p in page], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind != "equal":
            aligned += [replace(p, optional=True) for p in wrapper[a:b] + page[c:d]]
            continue
        for one, other in zip(wrapper[a:b], page[c:d]):
            aligned.append(replace(
                one, paths=tuple(dict.fromkeys(one.paths + other.paths)), repeated=one.repeated or other.repeated,
                text=one.text if one.text == other.text else None))
    return aligned


def _in_article(path: str) -> bool:
    return "!" not in path and not ARTICLE.isdisjoint(path.split("/"))


def article_fields(wrapper: list[Part]) -> dict[str, bool]:
    """For the path of every field, whether it belongs to the article. On a site that marks
    its articles these fields lie inside the marked elements; elsewhere they are the slots,
    as text that all pages share is not any page's own."""
    paths = {path for part in wrapper for path in part.paths}
    if any(map(_in_article, paths)):
        return {path: _in_article(path) for path in paths}
    slots = {path for part in wrapper if part.text is None for path in part.paths}
    return {path: "!" not in path and path in slots for path in paths}


def infer_wrappers(pages: DataFrame, folder: str) -> DataFrame:
    """``host``, its ``wrapper`` as an expression, and ``fields``, from about 20 pages of
    each host, evenly chosen by a hash.

    Which pages those are is found without their html. What is known of each host is stored
    in ``folder``, so Spark knows its size and leaves the pages where they are if it is small.
    """
    spark, parts = pages.sparkSession, 1_000_000
    hosts = pages.select(url_host(F.col("url")).alias("host"), "html", F.xxhash64("url", "page_id").alias("pick"))
    with shuffles_freed(spark):
        hosts.groupBy("host").agg(F.count("*").alias("n")).write.parquet(f"{folder}/hosts")
    sizes = spark.read.schema("host string, n long").parquet(f"{folder}/hosts")
    chosen = hosts.dropna().join(sizes, "host").where(
        F.pmod("pick", F.lit(parts)) * F.col("n") < parts * PAGES_PER_WRAPPER)

    def infer(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
        wrapper = None
        for page in sample.sort_values("pick")["html"].drop_duplicates():
            folded = fold(list(tokens(page)))
            wrapper = align(wrapper, folded) if wrapper else folded
        fields = article_fields(wrapper)
        if sample["html"].nunique() == 1:  # nothing to compare: only the elements tell
            fields = {path: kept for path, kept in fields.items() if kept or "!" in path}
        return pd.DataFrame({"host": [key[0]], "wrapper": [" ".join(map(str, wrapper))], "fields": [fields]})

    schema = "host string, wrapper string, fields map<string,boolean>"
    with shuffles_freed(spark):
        (chosen.select("host", "html", "pick").groupBy("host").applyInPandas(infer, schema)
         .write.parquet(f"{folder}/wrappers"))
    return spark.read.schema(schema).parquet(f"{folder}/wrappers")


def read_article(page: str | None, fields: dict[str, bool]) -> str:
    """The text of the page's article fields: character references decoded, white space
    made one space, blocks joined by one space. Fields that the wrapper lacks count if
    their elements say that they are an article, or at least nothing else where the wrapper
    knows no marked article."""
    marked = any(kept and _in_article(path) for path, kept in fields.items())
    stream = list(tokens(page or ""))
    marked = marked or any(_in_article(t.path) for t in stream if t.symbol == "#")
    text = []
    for token in stream:
        if token.symbol != "#":
            if token.symbol.removeprefix("/") not in INLINE:
                text.append(" ")
        elif _in_article(token.path) if marked else fields.get(token.path, "!" not in token.path):
            text.append(token.text)
    return " ".join("".join(text).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, one row per page.

    A null or empty html has an empty text; pages without a host share one wrapper;
    repeated rows are read each; columns other than ``page_id``, ``url`` and ``html`` are
    ignored.
    """

    def read(htmls: pd.Series, fields: pd.Series) -> pd.Series:
        return pd.Series([read_article(h, dict(f or {})) for h, f in zip(htmls, fields)], dtype=object)

    wrappers = infer_wrappers(pages, new_job_dir(pages.sparkSession, "main_text")).select("host", "fields")
    known = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host")).join(wrappers, "host", "left")
    return known.select("page_id", "url", F.pandas_udf(read, "string")("html", "fields").alias("text"))

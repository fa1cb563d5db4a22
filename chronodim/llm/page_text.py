"""Main text of web pages by deducing the template that pages of one host share.

Every place in a page, the chain of elements down to it, is a token. Places that
occur equally often on each page of a host and lie in one another form an equivalence
class. The class of the page's root occurs once on every page and is the template's
frame; the classes of repeated or optional places nest in it. Text belongs to the
template where it says the same on every page, or is the same label each time beside
other places of its class that vary. All other places are slots, and a page's text is
taken from them. Elements and names that mark articles, menus or adverts then only
tell which slots are the story.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronodim.llm.rows import column, packed, unpacked

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements within a line of text; all others start and end a block.
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# What a template says of a place, as the first character before it.
_FILLED, _LINKS, _REPEATED = "=@*"
_PARTS_OF_HOST = 32
# An element closes an open one of its row when it starts.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_UNTOLD = frozenset("head button select".split())
_OUTSIDE = frozenset("nav header footer aside form menu dialog".split())
_ASIDE = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|menu|nav|navbar|navigation|"
    r"newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget"
)
# Words that leave the name of an aside one.
_ABOUT = frozenset(
    "area article articles bar block bottom box button buttons container entry form icons inner item items "
    "left link links list main page post posts primary right secondary section site slot top unit wrap wrapper".split()
)
_NAMELESS = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())


@lru_cache(maxsize=100_000)
def _place(above: str, tag: str, attributes: str) -> str:
    """The chain of elements down to a new one, with its classes, which have their digits taken out."""
    names = " ".join(" ".join("".join(found) for found in _NAMES.findall(attributes)).lower().split()).replace("/", "|")
    return f"{above}/{tag}" + (f" {re.sub(r'[0-9]+', '#', names)}" if names else "")


def _is_aside_name(name: str) -> bool:
    """Whether all of a class or id names an aside: "related-posts" does, "related-work" and "has-sidebar" do not."""
    words = [word for word in re.split(r"[-_#]+", name) if word and word not in _ABOUT]
    return bool(words) and all(_ASIDE.fullmatch(word) for word in words)


@lru_cache(maxsize=100_000)
def _asides(place: str) -> tuple[str, ...] | None:
    """The elements of the chain that seem to hold menus, notices, adverts, comments or the like.

    None if one of them never holds a story.
    """
    elements = place.split("/")
    tags = [e.split(" ")[0] for e in elements]
    last = max((n for n, tag in enumerate(tags) if tag in ("article", "main")), default=-1)
    first = next((n for n, tag in enumerate(tags) if tag in ("article", "main")), len(tags))
    found = []
    for n, (tag, element) in enumerate(zip(tags, elements)):
        outside = tag in _OUTSIDE and not (tag == "header" and n > first)
        if tag in _UNTOLD or (outside and tag != "form" and n > last):
            return None
        named = tag not in _NAMELESS and any(map(_is_aside_name, element.split(" ")[1:]))
        if outside or named:
            found.append("/".join(elements[: n + 1]))
    return tuple(found)


@lru_cache(maxsize=100_000)
def _within(place: str, tag: str) -> str:
    """The innermost place of the chain that is a ``tag`` element, or nothing."""
    elements = place.split("/")
    while elements and elements[-1].split(" ")[0] != tag:
        elements.pop()
    return "/".join(elements)


def _is_article(place: str) -> bool:
    return bool(_within(place, "article") or _within(place, "main"))


def blocks(html: str, elements: Counter[str] | None = None) -> Iterator[tuple[str, str, int]]:
    """The page's blocks of text in order as (place, text, characters in links).

    ``elements`` counts how often each place occurs, with or without text.
    """
    open_elements: list[tuple[str, str]] = []
    words: list[str] = []
    linked = links = at = 0

    def block() -> Iterator[tuple[str, str, int]]:
        nonlocal linked
        text = " ".join("".join(words).split())
        place = next((p for tag, p in reversed(open_elements) if tag not in _INLINE), "")
        words.clear()
        if text:
            yield place, text, min(linked, len(text))
        linked = 0

    def say(piece: str) -> None:
        nonlocal linked
        words.append(unescape(piece))
        linked += len(words[-1]) if links else 0

    for found in _MARKUP.finditer(html):
        if found.start() > at:
            say(html[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            yield from block()
        elif tag == "br":
            words.append(" ")
        if found[2]:
            depth = next((n for n in range(len(open_elements) - 1, -1, -1) if open_elements[n][0] == tag), None)
            if depth is not None:
                del open_elements[depth:]
        elif tag not in _VOID:
            _close_before(open_elements, tag)
            above = open_elements[-1][1] if open_elements else ""
            open_elements.append((tag, above if tag in _INLINE else _place(above, tag, found[4])))
            if elements is not None and tag not in _INLINE:
                elements[open_elements[-1][1]] += 1
        links = any(t == "a" for t, _ in open_elements)
    if at < len(html):
        say(html[at:])
    yield from block()


def _close_before(open_elements: list[tuple[str, str]], tag: str) -> None:
    """Close what the start of ``tag`` ends: an open paragraph, or its own row."""
    if tag in _INLINE:
        return
    ended = _CLOSES.get(tag, frozenset()) | {"p"}
    for n in range(len(open_elements) - 1, -1, -1):
        if open_elements[n][0] in ended:
            del open_elements[n:]
            return
        if open_elements[n][0] not in _INLINE:
            return


def _told(html: str) -> list[tuple[str, str]]:
    """The page's blocks (place, text) without asides.

    What seems to be an aside holds the story after all if no article is left without
    it. A form does so if most of the text stands in it, as some sites wrap whole pages.
    """
    found = [(place, text, asides) for place, text, _ in blocks(html) if (asides := _asides(place)) is not None]
    story = [b for b in found if _is_article(b[0])]
    if not story and not re.search(r"<(?:article|main)\b", html, re.IGNORECASE):
        story = found
    held: dict[str, int] = {}
    for _, text, asides in story:
        for element in asides:
            held[element] = held.get(element, 0) + len(text)
    half = sum(len(text) for _, text, _ in story) / 2
    nothing_left = all(asides for _, _, asides in story)
    around = {
        e for e, size in held.items()
        if size > half and (nothing_left or e.rpartition("/")[2].split(" ")[0] == "form")
    }
    return [(place, text) for place, text, asides in found if around.issuperset(asides)]


def main_text(html: str, template: frozenset[str]) -> str:
    """The text of the story's slots, parted by blank lines.

    An article element is the story if it holds at least half of the text in slots, and then
    it is kept whole: a subheading that all recipes of a site share is part of each.
    Otherwise repeated articles are teasers beside it.
    """
    slots = [
        (place, text) for place, text in _told(html)
        if _is_article(place) or not template.intersection((_FILLED + place, _LINKS + place))
    ]
    for tag in ("main", "article"):
        inside = [slot for slot in slots if _within(slot[0], tag)]
        if inside and 2 * sum(len(text) for _, text in inside) >= sum(len(text) for _, text in slots):
            slots = inside
        elif tag == "article":
            slots = [slot for slot in slots if _REPEATED + _within(slot[0], tag) not in template]
    return "\n\n".join(text for _, text in slots)


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[^/?#]*//)?([^/?#]*)", 1))


def deduce_template(places: pd.DataFrame, min_pages: int) -> list[str]:
    """What the template of one host says of its places, from their occurrences.

    Places that too few pages have are slots, and so are all places of pages that are
    all alike, as they tell nothing about what their template is.
    """
    rows = {row.place: row for row in places.itertuples()}
    root = rows.get("")
    if root is None or root.pages < min_pages or root.low == root.high:
        return []
    classes: dict[tuple, list] = {}
    for place, row in rows.items():
        top = "" if row.vector == root.vector else place
        while top and (above := rows.get(top.rpartition("/")[0])) and above.vector == row.vector:
            top = above.place
        if row.size:
            classes.setdefault((row.vector, top), []).append(row)
    said = [
        _REPEATED + place for place, row in rows.items()
        if row.times > row.seen and place and _within(place, "article") == place
    ]
    for members in classes.values():
        varies = any(row.first != row.last for row in members)
        for row in members:
            everywhere = row.seen == root.seen and row.low == row.high
            label = varies and row.first == row.last and row.pages >= min_pages
            if everywhere or label:
                said.append(_FILLED + row.place)
            elif row.linked >= 0.9 * row.size:
                said.append(_LINKS + row.place)
    return sorted(said)


def template_places(df: DataFrame, url: str, html: str, min_pages: int = 4) -> DataFrame:
    """(host, template): what a host's template says of its places, a line each.

    The occurrence vector of a place over a host's pages is a sum of hashes of the
    page and the count, so that it is put together from parts in any order. Copies of
    a page add to it without cancelling out, and only different pages count towards
    ``min_pages``.
    """
    sums = ["vector", "seen", "times", "size", "linked"]
    hashes = ["low", "high", "first", "last"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, body in zip(batch["host"], batch["html"]):
                page = xxhash.xxh64_intdigest(body)
                elements: Counter[str] = Counter()
                told: dict[str, list] = {"": [0, 0, page, page, page]}
                for place, text, linked in blocks(body, elements):
                    if not place:
                        continue
                    words = xxhash.xxh64_intdigest(text)
                    own = told.setdefault(place, [0, 0, 0, words, words])
                    own[0] += len(text)
                    own[1] += linked
                    own[2] = xxhash.xxh64_intdigest(text, own[2])
                    own[3] = min(own[3], words)
                    own[4] = max(own[4], words)
                elements[""] = 1
                for place, times in elements.items():
                    size, linked, words, first, last = told.get(place, (0, 0, 0, 0, 0))
                    vector = xxhash.xxh64_intdigest(f"{page} {times}")
                    rows.append((host, place, page, vector, 1, times, size, linked, words, words, first, last))
            found = pd.DataFrame(rows, columns=["host", "place", "pages", *sums, *hashes])
            for name in ("pages", "vector", *hashes):
                # Half of the range keeps the order of unsigned numbers.
                found[name] = (found[name].to_numpy(np.uint64) >> np.uint64(1)).view(np.int64)
            yield found.groupby(["host", "place"], as_index=False).agg(
                {"pages": lambda seen: seen.unique()[:min_pages].tolist()} | dict.fromkeys(sums, "sum")
                | {"low": "min", "high": "max", "first": "min", "last": "max"}
            )

    def deduce(key: tuple, places: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [key[0]], "template": ["\n".join(deduce_template(places, min_pages))]})

    pages = df.select(_host(column(url)).alias("host"), F.coalesce(column(html), F.lit("")).alias("html"))
    longs = ", ".join(f"{name} long" for name in sums + hashes)
    tokens = (
        pages.mapInPandas(count, f"host string, place string, pages array<long>, {longs}")
        .groupBy("host", "place")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("pages")))).alias("pages"),
            F.sum(F.col("vector").cast("decimal(20,0)")).cast("string").alias("vector"),
            *(F.sum(name).alias(name) for name in sums[1:]),
            *(F.min(name).alias(name) for name in ("low", "first")),
            *(F.max(name).alias(name) for name in ("high", "last")),
        )
        .where(f"pages >= {min_pages} OR (size > 0 AND linked >= 0.9 * size)")
    )
    return tokens.groupBy("host").applyInPandas(deduce, "host string, template string")


def extract_main_text(df: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Each row with ``text``: the page's article without what surrounds it.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    readers' comments are left out. Character references are decoded, white space
    within a block becomes one space, and blocks are joined by a blank line.

    What an article element says stays whole. On pages without one the text comes from
    the slots that the template of the page's host leaves, so labels and notes that repeat
    on its pages are left out too. A host with fewer than four different pages has no
    template: its pages give all that is not marked as an aside.
    Null or empty pages have an empty text; a null address is a host of its own. Repeated
    pages are each extracted. An empty table stays empty. An input column called
    ``text`` is replaced.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(p or "", _places(t or "")) for p, t in zip(pages, templates)], dtype=object)

    # A host may hold much of the table: its pages are dealt out, and each part gets the template.
    part = F.pmod(F.xxhash64(column(html)), F.lit(_PARTS_OF_HOST))
    hosted = packed(df, html=column(html), host=_host(column(url)), part=part)
    templates = template_places(df, url, html).where("template != ''").select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_PARTS_OF_HOST - 1).cast("long"))).alias("part")
    )
    read = hosted.join(templates, ["host", "part"], "left").withColumn("text", extract("html", "template"))
    return unpacked(read, df.columns, "text")


@lru_cache(maxsize=10_000)
def _places(template: str) -> frozenset[str]:
    return frozenset(template.split("\n")) if template else frozenset()

"""Main text of web pages by template deduction.

Pages of one host are filled from the same template.  Every token of a page, a
tag at its place or a text run at its place, has a vector: how often it
occurs on each page of the host.  Tokens with equal vectors form a class.  A
class is valid if it holds tags and stands on at least half of the host's pages,
so an error page or a second layout does not void it.

Text runs of valid classes are template text.  The classes nest as their tags do:
a part of the page that holds template text alone belongs to the template, while
one that also holds a page's own text is a slot and is taken whole.  So a heading
that every article has stays with its article.

Of the slots, those in menus, adverts, forms, comments and the like are left
out by the names that templates give to these parts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.text import free_name, map_text
from salesmart.llm.urls import url_host
from salesmart.session import bounded_broadcast, cut_lineage
from salesmart.sources.tables import read_table

MIN_PAGES = 5  # on fewer pages, what is common may be a shared article
SHARE = 0.5

TAG_NAME = re.compile(r"</?([A-Za-z][^\s/>]*)")
ATTRIBUTES = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>")
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# elements that hold text themselves; all others group them
TEXTUAL = INLINE | HEADINGS | {"p", "li", "dt", "dd", "td", "th", "tr", "tbody", "thead", "blockquote", "pre", "figcaption",
                               "caption", "summary", "address"}
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|newsletter|subscribe|popup|modal|"
    r"sidebar|menu|nav\w*|breadcrumbs?|footer|comments?|disqus|related|share|sharing|social|login|search)(?:$|[\s_-])", re.I)


class Element(NamedTuple):
    tag: str
    place: str
    aside: bool
    article: bool
    part: int  # number of the innermost grouping element
    heading: bool


class Run(NamedTuple):
    block: int
    inside: Element
    text: str

    @property
    def token(self) -> int:
        """The text at its place as a 64-bit hash."""
        return hashed(f"{self.inside.place}\n{self.text.strip()}")


def hashed(token: str) -> int:
    return int.from_bytes(blake2b(token.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def markup(html: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """``(start, end, tag, closes, attributes)`` of all markup, in time that grows with the text alone.

    Comments and declarations have an empty tag.  Scripts and the like are one piece up to their end tag.
    What is never closed by a ``>`` is text.
    """
    at, quotes, last = 0, True, html.rfind(">")
    while (start := html.find("<", at)) >= 0:
        after = html[start + 1:start + 2]
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(html)
            yield start, at, "", False, ""
            continue
        if start > last:
            # only a comment can still follow
            at = html.find("<!--", start)
            if at < 0:
                return
            continue
        if after in ("!", "?"):
            at = html.index(">", start) + 1
            yield start, at, "", False, ""
            continue
        name = TAG_NAME.match(html, start)
        if not name:
            at = start + 1
            continue
        found = ATTRIBUTES.match(html, name.end()) if quotes else None
        # after one quote that never ends, quotes are no longer trusted: each try would read all the rest
        quotes = found is not None
        at = found.end() if found else html.index(">", name.end()) + 1
        tag, attributes = name[1].lower(), html[name.end():at - 1]
        if tag in RAW and after != "/":
            closing = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = closing.end() if closing else len(html)
        yield start, at, tag, after == "/", attributes


def text_runs(html: str, places: Counter | None = None, parents: list[int] | None = None) -> Iterator[Run]:
    """Every text run in page order.

    Runs with the same block number stand in one block.  ``places`` collects
    how often each tag occurs at its place, ``parents`` the part around each
    part.  Unclosed and stray tags are taken as browsers do: an end tag closes
    all that was opened inside.
    """
    parents = [0] if parents is None else parents
    stack = [Element("", "", False, False, 0, False)]
    opened: Counter = Counter()
    block = at = 0
    for start, end, tag, closes, attributes in markup(html):
        if start > at:
            yield Run(block, stack[-1], html[at:start])
        at = end
        if not tag:
            continue
        if tag not in INLINE:
            block += 1
        if tag in RAW:
            continue
        if tag in VOID:
            if tag == "br":
                yield Run(block, stack[-1], " ")
            continue
        if closes:
            while opened[tag]:
                gone = stack.pop().tag
                opened[gone] -= 1
                if gone == tag:
                    break
            continue
        if tag in ("p", "li") and stack[-1].tag == tag:
            opened[stack.pop().tag] -= 1
        _, place, aside, article, part, heading = stack[-1]
        names = " ".join(next(filter(None, m.groups()), "") for m in NAMES.finditer(attributes))
        aside = aside or (tag in ASIDE and not (tag == "header" and article)) or bool(HIDDEN.search(attributes)) or (
            tag not in ("html", "body", "article", "main") and bool(ASIDE_NAMES.search(names)))
        aside = aside or (tag == "article" and "comment" in names.lower())
        place = f"{place}/{tag}.{names}" if len(stack) < 40 else place
        if places is not None:
            places[place] += 1
        if tag not in TEXTUAL:
            parents.append(part)
            part = len(parents) - 1
        opened[tag] += 1
        stack.append(Element(tag, place, aside, article or tag in ("article", "main"), part, heading or tag in HEADINGS))
    if at < len(html):
        yield Run(block, stack[-1], html[at:])


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """Text of the page's slots, one line per block; inside an article or main part if there is one.

    Template text stays if its own part of the page also holds text of the page,
    a heading also if a part inside its part does.  If the template would leave
    nothing, its text runs count as the page's own.
    """
    parents = [0]
    runs = [r for r in text_runs(html, parents=parents) if not r.inside.aside]
    inside = [r for r in runs if r.inside.article and r.text.strip()]
    runs = [r for r in runs if r.inside.article] if inside else runs
    if template:
        slots = {r.inside.part for r in runs if r.text.strip() and r.token not in template}
        around = set()
        for part in slots:
            while part not in around:
                around.add(part)
                part = parents[part]
        if slots:
            runs = [r for r in runs if r.inside.part in (around if r.inside.heading else slots)]
    blocks: dict[int, list[str]] = {}
    for run in runs:
        blocks.setdefault(run.block, []).append(run.text)
    lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, template)``: hashes of the text runs, with their places, that belong to the template of each host.

    ``pages`` has ``host``, ``url`` and ``html``.  Pages without any tag do not count.
    Hosts of under ``MIN_PAGES`` pages are left out.
    """

    def occurrences(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for host, page, html in zip(*(c.to_pylist() for c in part.columns)):
            tags: Counter = Counter()
            texts = Counter(r.token for r in text_runs(html or "", tags) if not r.inside.aside and r.text.strip())
            if tags:
                rows.append((host, page, 0, 1, None))
            rows += [(host, page, hashed(place), n, True) for place, n in tags.items()]
            rows += [(host, page, token, n, False) for token, n in texts.items()]
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_())
        return pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds)],
                               names=["host", "page", "token", "n", "tag"])

    numbered = pages.select("host", F.xxhash64("html", "url").alias("page"), "html")
    found = map_text(numbered, "html", occurrences, "host string, page bigint, token bigint, n bigint, tag boolean")
    # equal vectors have equal sums of hashes over their pages; the rows without a kind count the host's pages
    tokens = cut_lineage(found.groupBy("host", "tag", "token").agg(
        F.sum(F.xxhash64("page", "n").cast("decimal(20,0)")).alias("vector"), F.count("*").alias("pages"))
        .where(F.col("pages") >= MIN_PAGES * SHARE))
    sizes = tokens.where("tag is null").select("host", F.col("pages").alias("all")).where(F.col("all") >= MIN_PAGES)
    steady = tokens.join(sizes, "host").where(F.col("pages") >= F.col("all") * SHARE)
    valid = steady.where("tag").select("host", "vector").distinct()
    return (steady.where("not tag").join(valid, ["host", "vector"], "left_semi")
            .groupBy("host").agg(F.collect_set("token").alias("template")))


def extract_text(pages: DataFrame, into: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in column ``into`` (replaced if there is one).

    A null or empty page has an empty text.  Pages without a host share no
    template.  Every row stays, repeated ones too.  Very long and broken pages
    are read whole, in time that grows with their length.
    """
    pages = pages.drop(into)
    host, template = free_name(pages, "host"), free_name(pages, "template")
    hosted = pages.withColumn(host, url_host(F.col("url")))
    known = cut_lineage(host_templates(hosted.where(F.col(host) != "").select(F.col(host).alias("host"), "url", "html")))
    held = known.agg(F.coalesce(F.sum(F.size("template") + 1), F.lit(0))).first()[0]
    known = known.select(F.col("host").alias(host), F.col("template").alias(template))
    joined = hosted.join(bounded_broadcast(known, known_rows=held), host, "left").select(*pages.columns, template)
    at = pages.columns.index("html")

    def extract(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(html or "", frozenset(known or ()))
                 for html, known in zip(part.column(at).to_pylist(), part.column(len(part.columns) - 1).to_pylist())]
        return pa.record_batch([*part.columns[:-1], pa.array(texts, pa.string())], names=[*part.schema.names[:-1], into])

    return map_text(joined, "html", extract, T.StructType(pages.schema.fields + [T.StructField(into, T.StringType())]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))

"""Extract the main text of web pages by the paths that a host's pages agree on.

Every page scores its containers by the text of their own paragraphs.  Containers are
named by a generalised path of tags and classes, digits left out, and the pages of a
host vote on these paths with their scores.  The text is then taken from the host's
winning path, or from the page's own best container where the page lacks that path.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments are left out, by tag, role, class and id.  Null and empty pages give empty
text; pages without a host in their URL vote alone.  Broken markup is read as browsers
do: open paragraphs end at the next block, stray end tags are ignored, and so is a tag
that the page's end cuts off.  Elements can be nested to any depth.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwise.llm.common import stage

TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
NAMES = re.compile(r"""(?:^|[\s"'])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.IGNORECASE)
TAG_START = re.compile(r"</?[A-Za-z]")
DIGITS = re.compile(r"[0-9]+")

#: Paths of more characters are replaced by a digest, so that deep pages take linear time.
LONGEST_PATH = 2000

# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html",
    "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead",
    "tr", "ul",
}
CONTAINERS = {"article", "body", "center", "div", "main", "section", "td"}
# What an opening tag ends when it is still open, unless a container stands between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
LEFT_OUT_TAGS = {
    "aside", "button", "dialog", "footer", "form", "head", "header", "menu", "nav", "noscript", "object", "select", "svg",
    "template", "canvas", "audio", "video",
} | RAW
LEFT_OUT_ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "navigation", "search"}
# Words of class names and ids, split at anything but letters.
LEFT_OUT_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promoted", "related", "replies", "share",
    "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
LETTERS = re.compile(r"[a-z]+")


def _tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """``(kind, name or text, attributes)`` with kinds text, open and close."""
    at, size = 0, len(html)
    while at < size:
        start = html.find("<", at)
        if start < 0:
            yield "text", html[at:], ""
            return
        if start > at:
            yield "text", html[at:start], ""
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = size if end < 0 else end + 3
        elif html.startswith(("<!", "<?"), start):
            end = html.find(">", start)
            at = size if end < 0 else end + 1
        elif tag := TAG.match(html, start):
            name, at = tag[2].lower(), tag.end()
            yield ("close" if tag[1] else "open"), name, tag[3]
            if not tag[1] and name in RAW:
                end = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                at = end.start() if end else size
        elif TAG_START.match(html, start):  # with a quote that is never closed
            end = html.find(">", start)
            at = size if end < 0 else end + 1
        else:
            yield "text", "<", ""
            at = start + 1


def _left_out(name: str, names: dict[str, str], attributes: str) -> bool:
    if names.get("role") in LEFT_OUT_ROLES:
        return True
    if name in ("html", "body", "article", "main"):
        return False
    words = LETTERS.findall(names.get("class", "") + " " + names.get("id", ""))
    return not LEFT_OUT_WORDS.isdisjoint(words) or bool(HIDDEN.search(attributes))


def read_blocks(html: str) -> tuple[list[tuple[int, str]], list[tuple[int, str, int]]]:
    """The containers of a page and its text blocks, both in order.

    A container has the number of the one around it and its generalised path; number 0
    is the page itself.  A block has its container's number, text and characters in links.
    """
    containers = [(0, "")]
    blocks: list[tuple[int, str, int]] = []
    stack: list[tuple[str, int, bool]] = [("", 0, False)]  # name, container, left out
    places: dict[str, list[int]] = {}  # where on the stack the elements of a name are
    parts: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                blocks.append((stack[-1][1], text, linked))
            parts.clear()
        linked = 0

    def close(names: set[str], within: set[str]) -> None:
        last = max([places[n][-1] for n in names if places.get(n)], default=0)
        if last and (last == len(stack) - 1 or not any(places[n][-1] > last for n in within if places.get(n))):
            while len(stack) > last:
                places[stack.pop()[0]].pop()

    def push(name: str, container: int, out: bool) -> None:
        places.setdefault(name, []).append(len(stack))
        stack.append((name, container, out))

    for kind, name, attributes in _tokens(html):
        if kind == "text":
            if not stack[-1][2]:
                parts.append(name)
                if any(s[0] == "a" for s in stack[-4:]):
                    linked += len(name.strip())
            continue
        if name in BLOCKS or name == "br":
            if name == "br":
                if not stack[-1][2]:
                    parts.append(" ")
                continue
            flush()
        if kind == "close":
            close({name}, set() if name in BLOCKS else BLOCKS)
            continue
        if name in BLOCKS:
            close({"p"}, CONTAINERS | LEFT_OUT_TAGS)
            if name in ENDS:
                close(ENDS[name], CONTAINERS - {"td"} | {"ul", "ol", "table", "dl"})
        if name in VOID or attributes.endswith("/") and name not in BLOCKS:
            continue
        _, container, out = stack[-1]
        if out or name in LEFT_OUT_TAGS:
            push(name, container, True)
            continue
        names = {k.lower(): v.strip("\"'").lower() for k, v in NAMES.findall(attributes)} if attributes else {}
        out = _left_out(name, names, attributes) if attributes else False
        if name in CONTAINERS:
            label = ".".join([name, *sorted(set(DIGITS.sub("", names.get("class", "")).split()))])
            path = f"{containers[container][1]}>{label}"
            containers.append((container, path if len(path) <= LONGEST_PATH else xxhash.xxh3_128_hexdigest(path)))
            container = len(containers) - 1
        push(name, container, out)
    flush()
    return containers, blocks


def container_scores(html: str | None) -> list[tuple[str, float]]:
    """The share of each container in the page's score.

    A block counts for the container it stands in by its characters outside links,
    long blocks more than short ones, and half as much for the container around.
    """
    scores: dict[str, float] = {}
    containers, blocks = read_blocks(html or "")
    for container, text, linked in blocks:
        weight = max(len(text) - 2 * linked, 0) * (1.0 if len(text) >= 80 else 0.3)
        for part in (1.0, 0.5):
            if container:
                container, path = containers[container]
                scores[path] = scores.get(path, 0.0) + part * weight
    total = sum(scores.values())
    return [(path, score / total) for path, score in scores.items()] if total else []


def extract(html: str | None, winner: str | None) -> str:
    """The text of the containers with the path ``winner``, or else of the best one."""
    containers, blocks = read_blocks(html or "")

    def texts_in(wanted: str | None) -> list[str]:
        inside = [False]
        for around, path in containers[1:]:
            inside.append(inside[around] or path == wanted)
        return [text for container, text, _ in blocks if inside[container]]

    chosen = texts_in(winner)
    if not chosen:
        scores = container_scores(html)
        best = max(scores, key=lambda s: s[1])[0] if scores else None
        chosen = [text for _, text, _ in blocks] if best is None else texts_in(best)
    return " ".join(chosen)


def host_of(url: Column) -> Column:
    """The lower-case host of a URL; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with the column ``main_text`` (replaced if there is one)."""
    score = F.udf(container_scores, "array<struct<path:string,score:double>>", useArrow=True)
    votes = (pages.select(host_of(F.col(url)).alias("__host"), F.explode(score(html)).alias("vote"))
             .where(F.col("__host").isNotNull())
             .groupBy("__host", "vote.path").agg(F.sum("vote.score").alias("votes")))
    # Rounded, so that the order in which votes are added cannot decide a tie.
    rank = F.struct(F.round("votes", 6), F.length("path"), "path")
    winners = stage(votes.groupBy("__host").agg(F.max_by("path", rank).alias("__winner")), "host-paths")
    return (pages.withColumn("__host", host_of(F.col(url))).join(winners, "__host", "left")
            .withColumn("main_text", F.udf(extract, "string", useArrow=True)(html, "__winner"))
            .drop("__host", "__winner"))

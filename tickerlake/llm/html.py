"""Main text of web pages by site style trees.

The pages of a host are merged into one tree of elements. An element whose content is
much the same from page to page tells little: its importance is the entropy of its
contents over the host's pages, as a share of what it could be: pages that are copies of
one another have the same contents without being less important for it. What the element's
name suggests corrects it. Branches of low importance are taken out of every page, the rest is its
text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import written
from .urls import url_host

# Elements that hold no text of the page itself, by their meaning in HTML.
SILENT = frozenset("""script style noscript template svg math iframe object canvas audio video head title nav footer aside
    form button select textarea datalist menu dialog""".split())
RAW = frozenset(["script", "style", "title", "textarea", "noscript", "template", "iframe"])
BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1
    h2 h3 h4 h5 h6 header hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
CONTENT = frozenset(["article", "main"])
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
# Reader comments differ from page to page like an article does; only their name tells.
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|replies|reply|respond|disqus)(?:$|[\s_-])", re.IGNORECASE)
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|alerts?|popup|modal|overlay|"
    r"side-?bar|menu|nav\w*|breadcrumbs?|footer|header|masthead|related|recommend\w*|share|sharing|social|"
    r"subscribe|newsletter|login|signup|widget|pagination|pager|toolbar)(?:$|[\s_-])", re.IGNORECASE)
TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>|[!?/][^>]*>?|[a-zA-Z][^>]*(?:>|\Z))""",
                 re.DOTALL)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*))""")

# Classes of elements around an article, whatever else they are called.
AROUND = re.compile(r"(?:^|\s)(?:content|article|main|entry|story|post)(?:$|\s)", re.IGNORECASE)

# Varied contents make an element no more important than this if its name is one of page
# furniture, as adverts and notices vary too. Other names say NEUTRAL, for as much as
# UNNAMED_PAGES pages.
NAMED, UNNAMED_PAGES, NEUTRAL = 0.5, 20, 0.8
LEAST_IMPORTANCE = 0.6
LARGEST_BROADCAST = 100_000
# The branch that stands for whole pages.
PAGE = 0


def page_blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """The text blocks of a page in order, each with the elements around it.

    An element is its tag with its class and id, digits as 0. Character references
    are decoded and white space within a block is one space. Silent elements and
    reader comments are left out.
    """
    blocks: list[tuple[tuple[str, ...], str]] = []
    stack: list[tuple[str, str, bool]] = []
    parts: list[str] = []
    silent, at = 0, 0

    def close() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append((tuple(label for _, label, _ in stack), text))
            parts.clear()

    def leave(depth: int) -> None:
        nonlocal silent
        silent -= sum(hushed for *_, hushed in stack[depth:])
        del stack[depth:]

    while at < len(html):
        tag = TAG.search(html, at)
        if not silent:
            parts.append(html[at:tag.start() if tag else len(html)])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in BLOCKS and name not in SILENT:
            if name == "br" and not silent:
                parts.append(" ")
            continue
        if not silent:
            close()
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                leave(depth)
            continue
        ended = {"p"} | ENDS.get(name, set()) if name in BLOCKS else set()
        while stack and stack[-1][0] in ended:
            leave(len(stack) - 1)
        if name in EMPTY:
            continue
        if name in RAW:
            end = re.compile(f"</{name}", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
            continue
        given = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(tag[3])}
        known_as = f"{given.get('class', '')} {given.get('id', '')}".strip()
        hushed = (name in SILENT or given.get("role", "").lower() in ROLES or bool(COMMENTS.search(known_as))
                  or name == "header" and not any(tag in CONTENT for tag, *_ in stack))
        stack.append((name, name + re.sub(r"\d+", "0", f".{known_as}" if known_as else ""), hushed))
        silent += hushed
    close()
    return blocks


def branches(elements: tuple[str, ...]) -> list[str]:
    """The paths of a block's elements that a style tree judges: all but plain elements
    of an article or main element, which their author calls content, and the page."""
    found, content = [], False
    for i, element in enumerate(elements):
        content |= element.partition(".")[0] in CONTENT
        if element not in ("html", "body") and not (content and ("." not in element or element.partition(".")[0] in CONTENT)):
            found.append("/".join(elements[:i + 1]))
    return found


def _number(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def style_tree(pages: DataFrame) -> DataFrame:
    """(host, branch, importance) of each branch of each host's merged tree, from ``pages``
    (host, html). importance is 0 to 1, branch a hash of the path."""
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                seen[host, PAGE, False, _number(html)] += 1
                for elements, text in page_blocks(html):
                    content = None
                    for branch in branches(elements):
                        content = content or _number(text)
                        name = branch.rpartition("/")[2].partition(".")[2]
                        named = bool(FURNITURE.search(name)) and not AROUND.search(name)
                        seen[host, _number(branch), named, content] += 1
            keys = list(zip(*seen)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(k, t) for k, t in zip([*keys, list(seen.values())],
                                                [pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()])],
                ["host", "branch", "named", "content", "n"])

    counted = pages.mapInArrow(contents, "host string, branch long, named boolean, content long, n long") \
        .groupBy("host", "branch", "named", "content").agg(F.sum("n").alias("n"))
    merged = counted.groupBy("host", "branch", "named").agg(
        F.sum("n").alias("all"), F.sum(F.col("n") * F.log("n")).alias("repeated"))
    # Whole pages stand under a branch of their own. Their entropy lacks this much for copies.
    merged = merged.withColumn("copied", F.max(F.when(F.col("branch") == PAGE, F.col("repeated") / F.col("all"))).over(
        Window.partitionBy("host")))
    possible = F.log("all") - F.col("copied")
    entropy = F.when(possible > 1e-9, F.least(F.lit(1.0), (F.log("all") - F.col("repeated") / F.col("all")) / possible)).otherwise(1.0)
    known = F.col("all") * F.exp(-F.col("copied"))
    unnamed = (known * entropy + UNNAMED_PAGES * NEUTRAL) / (known + UNNAMED_PAGES)
    return merged.where(F.col("branch") != PAGE).select(
        "host", "branch", F.when(F.col("named"), NAMED * entropy).otherwise(unnamed).alias("importance"))


def main_text(pages: DataFrame, html: str = "html", url: str = "url", id_column: str = "page_id") -> DataFrame:
    """One row per page: its identifier, url, text and n_chars.

    text is the page's blocks in order, joined by blank lines, without the branches
    that its host's style tree finds unimportant. A null or empty page has an empty
    text. Pages without a host form one tree. Repeated rows are read each on its own;
    other columns are ignored.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url).alias("url"), url_host(url).alias("host"),
                        F.coalesce(F.col(html), F.lit("")).alias("html"))
    dull = written(style_tree(rows.select("host", "html")).where(F.col("importance") < LEAST_IMPORTANCE)
                   .groupBy("host").agg(F.collect_list("branch").alias("dull")))
    # Small lists go to the pages; large ones meet them in a shuffle.
    size = dull.agg(F.sum(F.size("dull") + 1)).first()[0] or 0
    judged = rows.join(F.broadcast(dull) if size <= LARGEST_BROADCAST else dull, "host", "left")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, dull in zip(batch.column("html").to_pylist(), batch.column("dull").to_pylist()):
                out = set(dull or [])
                texts.append("\n\n".join(text for elements, text in page_blocks(html)
                                         if not out or out.isdisjoint(map(_number, branches(elements)))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(np.fromiter(map(len, texts), np.int64, len(texts)))], ["id", "url", "text", "n_chars"])

    kind = rows.schema["id"].dataType.simpleString()
    return judged.select("id", "url", "html", "dull").mapInArrow(read, f"id {kind}, url string, text string, n_chars long") \
        .withColumnRenamed("id", id_column)

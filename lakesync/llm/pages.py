"""The main text of web pages, by deducing the template that pages of a host share."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never part of an article.
SKIPPED = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "noscript"}
#: Elements that are dropped with everything up to their end tag.
OPAQUE = "script|style|template|svg|textarea|iframe|title|object|noframes"
#: Words in class, id or role that mark menus, notices, adverts and reader comments.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|banner|promo|cookies?|consent|notice|popup|modal|sidebar|menu|"
    r"nav|navbar|navigation|breadcrumbs?|footer|header|masthead|comments?|replies|respond|disqus|share|sharing|social|"
    r"related|recommended|newsletter|subscribe|subscription|login|search|widget|toolbar|pagination|pager|complementary|"
    r"contentinfo|alert)(?:$|[\s_-])", re.I)
#: The whole names in class or role that mark adverts, share buttons and reader comments even within an article.
MARKS_WITHIN = re.compile(
    r"(?:^|\s)(?:(?:post|entry|article|page|inline|content|reader|user|social)[_-])?"
    r"(?:ads?|adverts?|advertisement|sponsored|comments?|replies|respond|disqus|share|sharing|social(?=[_-]))"
    r"(?:[_-](?:\d+|box|block|slot|unit|banner|container|wrapper|wrap|section|area|list|thread|form|bar|buttons?|links?|"
    r"icons?|tools))*(?:$|\s)", re.I)
CONTAINERS = SKIPPED | {"div", "section", "article", "main", "body", "html", "table", "ul", "ol", "dl", "figure"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption",
                       "blockquote", "pre", "address", "figcaption", "hr", "summary", "details", "fieldset"}
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({OPAQUE})\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>|[^<]+|<""",
    re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
PAGES_AT_ONCE = 256
LEAST_PAGES, LEAST_SHARE, LEAST_CLASS = 4, 0.5, 3
#: The share of common word pairs that makes near copies of two articles, and of two pages without one, which also
#: have the template in common.
COPY_ARTICLE, COPY_PAGE = 0.5, 0.8


class Block:
    """A run of text between two block tags: where it lies, its words, and whether its surroundings rule it out."""

    __slots__ = ("path", "words", "skipped", "article")

    def __init__(self, path: str, words: list[str], skipped: bool, article: bool):
        self.path, self.words, self.skipped, self.article = path, words, skipped, article


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order.  Inline markup and line breaks separate nothing or words, as in a browser."""
    blocks: list[Block] = []
    stack: list[tuple[str, bool, bool, bool]] = []  # element, skipped from here on, in the main part, in an article
    parts: list[str] = []

    def close() -> None:
        words = html.unescape("".join(parts)).split() if parts else []
        parts.clear()
        if words:
            _, skipped, article, _ = stack[-1] if stack else ("", False, False, False)
            blocks.append(Block("/".join(s[0] for s in stack), words, skipped, article))

    for match in TOKEN.finditer(page):
        if match.lastindex is None:
            text = match[0]
            if text[0] != "<" or text == "<":
                parts.append(text)
            continue
        if match[1]:
            continue
        ends, name, attributes = (match[2], match[3], match[4]) if match[3] else (match[5], match[6], match[7])
        name = name.lower()
        if name == "br":
            parts.append(" ")
        if name not in BLOCKS:
            continue
        close()
        if name not in CONTAINERS:
            continue
        if ends:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif not attributes.endswith("/"):
            _, skipped, main, article = stack[-1] if stack else ("", False, False, False)
            heads = name == "header" and main
            within = article or heads
            marked = name not in ("html", "body", "article", "main") and any(
                (MARKS_WITHIN if within else MARKS).search("".join(value))
                for kind, *value in ATTRIBUTE.findall(attributes) if not (within and kind.lower() == "id"))
            skipped = skipped or marked or (name in SKIPPED and not heads)
            stack.append((name, skipped, main or name in ("article", "main"), article or name == "article"))
    close()
    return blocks


def template_tokens(pages: list[list[Block]]) -> set[tuple[str, str]]:
    """The tokens (place and word) that the pages' common template prints.

    Tokens with the same number of occurrences on every page form a class.  A
    class is part of the template if it has several tokens, they occur on at
    least half of the pages, and they come in the same order wherever they do.
    Classes that occur several times a page are the nested, repeated parts.
    """
    counts = [Counter((b.path, w) for b in page for w in b.words) for page in pages]
    least = max(LEAST_PAGES, LEAST_SHARE * len(pages))
    common = {token for token, n in Counter(chain.from_iterable(counts)).items() if n >= least}
    classes = defaultdict(list)
    for token in common:
        classes[(token[0], *(c[token] for c in counts))].append(token)
    firsts = []
    for page in pages:
        first: dict[tuple[str, str], int] = {}
        for i, token in enumerate((b.path, w) for b in page for w in b.words):
            if token in common:
                first.setdefault(token, i)
        firsts.append(first)
    found = set()
    for tokens in classes.values():
        orders = {tuple(sorted(tokens, key=first.__getitem__)) for first in firsts if tokens[0] in first}
        if len(tokens) >= LEAST_CLASS and len(orders) == 1:
            found.update(tokens)
    return found


def without_near_copies(pages: list[list[Block]]) -> list[list[Block]]:
    """The first page of each group of near copies.  What revisions of one article share is not a template."""
    kept: list[list[Block]] = []
    sizes: list[int] = []
    holders: defaultdict[tuple, list[int]] = defaultdict(list)
    for page in pages:
        read = [b for b in page if not b.skipped]
        inside = [b for b in read if b.article]
        words = [w for b in inside or read for w in b.words]
        pairs = {(bool(inside), *pair) for pair in zip(words, words[1:] or [""])}
        shared = Counter(chain.from_iterable(holders[p] for p in pairs if p in holders))
        least = COPY_ARTICLE if inside else COPY_PAGE
        if any(n >= least * (len(pairs) + sizes[i] - n) for i, n in shared.items()):
            continue
        for pair in pairs:
            holders[pair].append(len(kept))
        kept.append(page)
        sizes.append(len(pairs))
    return kept


def main_texts(pages: list[str]) -> list[str]:
    """The article of each page of one host: the slots between template parts, without skipped elements."""
    parsed = [page_blocks(page) for page in pages]
    distinct = list({tuple(tuple(b.words) for b in page if not b.skipped): page for page in parsed if page}.values())
    distinct = without_near_copies(distinct)
    template = template_tokens(distinct) if len(distinct) >= LEAST_PAGES else set()
    texts = []
    for page in parsed:
        slots = [b for b in page if not b.skipped
                 and not (template and all((b.path, w) in template for w in b.words))]
        inside = [b for b in slots if b.article]
        texts.append("\n\n".join(" ".join(b.words) for b in inside or slots))
    return texts


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    A null or empty page gives an empty text.  Pages whose url is null or has
    no host are treated as one host.  Pages of a host are compared up to 512
    at a time, so a host with very many pages is worked on in parts by any
    number of tasks.  Copies and near copies of a page count once in the
    comparison, and a host with fewer than four different pages is judged by
    its elements alone.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.col("html").cast("string"), host.alias("host"))
    # Joining with the hosts lets Spark split the pages of a large host over several tasks.
    hosts = pages.groupBy(F.col("host").alias("of")).count().hint("merge")
    together = pages.join(hosts, F.col("host") == F.col("of")).select("page_id", "url", "html", "host") \
        .sortWithinPartitions("host")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def texts(n: int):
            rows = held[:n]
            del held[:n]
            found = main_texts([row[2] or "" for row in rows])
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string()),
                 pa.array(found, pa.string())], names=["page_id", "url", "text"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "host"))):
                if held and row[3] != held[0][3]:
                    yield texts(len(held))
                elif len(held) == 2 * PAGES_AT_ONCE:  # Its last pages are not compared alone.
                    yield texts(PAGES_AT_ONCE)
                held.append(row)
        if held:
            yield texts(len(held))

    return together.mapInArrow(extract, "page_id long, url string, text string")

"""Main text of web pages, by markup and by differencing each page with its nearest one.

A page is cut into lines, one for each block of text.  Menus, footers, adverts, forms and
the like are left out where the markup names them, and what stands in an ``article`` or
``main`` element is kept.  Names such as ``has-sidebar`` also mark wrappers of whole pages,
so articles inside named elements count again; where articles are nested in different
numbers of them, as comments and teasers are, those in the fewest are the text.

Lines that the markup leaves open are settled by differencing: within each host, pages are
sorted by URL path, each is aligned with its neighbour by the longest common subsequence
of lines, and open lines that both share are template text.
Copies of a page are all aligned with the nearest page that differs from them.  A page of
which nothing would be left stays whole.

Pages are sorted by range over hosts and paths, so a host with many pages spreads over
many tasks.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = set(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html li main menu nav ol p pre section table tbody tfoot thead tr ul".split()
)
#: Elements whose text never belongs to an article.
DROPPED = set("aside button dialog footer form head header iframe menu nav noscript object script select style svg template textarea title".split())
#: Elements whose open and close tags are followed to know where a line stands.
FOLLOWED = DROPPED | set("article body div main ol section span table ul".split())
#: Words in a class, id or role that mark furniture of the page.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|masthead|menu|modal|"
    r"nav\w*|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: HIDDEN elements have no article text at all, FURNISHING ones only in articles inside them.
ARTICLE, OPEN, FURNISHING, HIDDEN = 3, 2, 1, 0


class LineParser(HTMLParser):
    """Collects the lines of a page, and whether each is article text or still open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.sure: list[bool] = []
        self.depth: list[int] = []  # furnishing elements around each line
        self.least = 1 << 30  # fewest around a line of an article element
        self.text: list[str] = []
        self.stack: list[tuple[str, int, int]] = [("", OPEN, 0)]

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append(line)
            self.sure.append(self.stack[-1][1] == ARTICLE)
            self.depth.append(self.stack[-1][2])
            if any(tag == "article" for tag, _, _ in self.stack):
                self.least = min(self.least, self.depth[-1])
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in DROPPED:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag not in FOLLOWED:
            return
        _, role, depth = self.stack[-1]
        if tag == "body":
            role, depth = OPEN, 0
        elif tag in ("article", "main"):
            role = role and ARTICLE
        elif tag in DROPPED and tag != "form" and not (tag == "header" and role == ARTICLE):
            role = HIDDEN
        elif role and (tag == "form" or any(k in ("class", "id", "role") and v and FURNITURE.search(v) for k, v in attrs)):
            role, depth = FURNISHING, depth + 1
        self.stack.append((tag, role, depth))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in DROPPED:
            self.end_line()
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at][0] == tag:
                del self.stack[at:]
                break

    def handle_data(self, data: str) -> None:
        if self.stack[-1][1] > FURNISHING:
            self.text.append(data)


def page_lines(html: str | None) -> tuple[list[str], list[bool]]:
    """The lines of a page outside its furniture, and whether each surely is article text."""
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    kept = [i for i, d in enumerate(parser.depth) if d <= parser.least]
    return [parser.lines[i] for i in kept], [parser.sure[i] for i in kept]


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Indexes in ``a`` of a longest common subsequence of lines.

    Repeated lines are told apart by their count, the third only matching the third.
    """
    seen: Counter = Counter()
    at = {}
    for j, line in enumerate(b):
        at[line, seen[line]] = j
        seen[line] += 1
    seen.clear()
    ends: list[int] = []  # smallest last index in b of a common subsequence of each length
    last: list[int] = []
    before: dict[int, int] = {}
    for i, line in enumerate(a):
        j = at.get((line, seen[line]))
        seen[line] += 1
        if j is None:
            continue
        k = bisect_left(ends, j)
        ends[k : k + 1], last[k : k + 1] = [j], [i]
        before[i] = last[k - 1] if k else -1
    found, i = set(), last[-1] if last else -1
    while i >= 0:
        found.add(i)
        i = before[i]
    return found


def article_text(lines: list[str], sure: list[bool], neighbour: list[str]) -> str:
    """The lines to keep of a page, given those of its nearest page."""
    if all(sure):
        return "\n".join(lines)
    template = shared_lines(lines, neighbour)
    return "\n".join([line for i, line in enumerate(lines) if sure[i] or i not in template] or lines)


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per page: its ``key``, ``url``, ``text`` (lines joined by a line feed) and ``n_chars``.

    Null or empty html gives an empty text.  Null urls count as one host without a name.
    Repeated pages each keep their text.
    """
    kinds = dict(pages.dtypes)
    address = F.coalesce(F.col(url).cast("string"), F.lit(""))
    named = pages.select(
        F.col(key).alias("key"),
        F.col(url).alias("url"),
        F.regexp_extract(address, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1).alias("host"),
        F.regexp_extract(address, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2).alias("path"),
        F.col(html).cast("string").alias("html"),
    )

    def parse(batches):
        for b in batches:
            found = [page_lines(h) for h in b.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:4], pa.array([x for x, _ in found], pa.list_(pa.string())), pa.array([s for _, s in found], pa.list_(pa.bool_()))],
                ["key", "url", "host", "path", "lines", "sure"],
            )

    def difference(batches):
        """Pages come sorted; each is paired with the last one before it that differs, the first of a host with the next."""
        waiting: list[dict] = []  # copies at the start of a host, which share their lines
        host = latest = before = kind = None

        def out(rows):
            texts = [article_text(r["lines"], r["sure"], n) for r, n in rows]
            columns = [[r["key"] for r, _ in rows], [r["url"] for r, _ in rows], texts, [len(t) for t in texts]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kind)], ["key", "url", "text", "n_chars"])

        def settle(neighbour):
            for k in range(0, len(waiting), 1000):
                yield out([(row, neighbour) for row in waiting[k : k + 1000]])
            waiting.clear()

        for b in batches:
            kind = [b.schema.field("key").type, b.schema.field("url").type, pa.string(), pa.int64()]
            ready = []
            for row in b.to_pylist():
                if row["host"] != host:
                    yield from settle([])
                    host, latest, before = row["host"], row["lines"], None
                elif row["lines"] != latest:
                    yield from settle(row["lines"])
                    latest, before = row["lines"], latest
                if before is None:
                    waiting.append(row | {"lines": latest})
                else:
                    ready.append((row, before))
            if ready:
                yield out(ready)
        yield from settle([])

    lines = named.mapInArrow(parse, f"key {kinds[key]}, url {kinds[url]}, host string, path string, lines array<string>, sure array<boolean>")
    sorted_pages = lines.repartitionByRange("host", "path", "key").sortWithinPartitions("host", "path", "key")
    found = sorted_pages.mapInArrow(difference, f"key {kinds[key]}, url {kinds[url]}, text string, n_chars long")
    return found.select(F.col("key").alias(key), F.col("url").alias(url), "text", "n_chars")

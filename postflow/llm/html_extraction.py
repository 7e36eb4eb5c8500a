"""Main text of web pages, by markup and by comparison with the nearest page.

Markup settles most of a page: menus, footers, forms, adverts and the like go,
and what an article or main element holds stays. The lines that markup does not
settle are compared with the page of the same host whose URL path is nearest: lines
in the longest common subsequence of both pages are the site's template and go.

Pages of a host with the same lines are copies. They stand together in the order of
paths, are compared with the nearest page that differs, and so get the same text.
Pages are range-partitioned in that order, so a large host is spread over many
tasks; the pages that a range needs from its neighbours are sent to it as well. A
null page has an empty text, a null URL an empty host and path.
"""

from __future__ import annotations

import bisect
import html as entities
import os
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.storage import stored

#: Contents with copies under several paths whose first paths are sent to every executor.
BROADCAST_COPIES = 500_000

# A tag ends at the first ">" outside quoted values; what is never closed reaches to the page's end.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*(?:>|$).*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>=]|=\s*+(?:\"[^\"]*(?:\"|$)|'[^']*(?:'|$))?)*+)(?:>|$)"
    r"|<[!?][^>]*(?:>|$)",
    re.S | re.I,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SIDE_ELEMENTS = frozenset("nav footer aside form head menu dialog button select object canvas audio video".split())
_CONTENT_ELEMENTS = frozenset(("article", "main"))
_SIDE_NAMES = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal"
    r"|comments?|replies|disqus|sidebar|widget|related|recommended|menu|nav\w*|breadcrumbs?|share|sharing|social"
    r"|newsletter|subscribe|signup|login|footer|masthead|header|skip|hidden)(?:$|[_-])",
    re.I,
)
_HEADER_NAMES = re.compile(r"(?:^|[_-])(?:header|masthead)(?:$|[_-])", re.I)
#: Names that tell what else the page has, or lacks.
_ABOUT_LAYOUT = re.compile(r"(?:no|has|with|without)[_-]", re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_SPACE = re.compile(r"\s+")


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(text)}


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").lower().replace(" ", "")
    return "hidden" in attributes or "display:none" in style or attributes.get("aria-hidden", "").lower() == "true"


def _is_side(tag: str, attributes: dict[str, str], in_content: bool) -> bool:
    """Whether tag or names mark a side part; a header inside an article belongs to it."""
    if tag in _SIDE_ELEMENTS or (tag == "header" and not in_content):
        return True
    names = " ".join(attributes.get(x, "") for x in ("class", "id", "role")).split()
    if tag in ("html", "body"):
        return False
    return any(
        _SIDE_NAMES.search(name) and not _ABOUT_LAYOUT.match(name) and not (in_content and _HEADER_NAMES.search(name))
        for name in names
    )


class _Side:
    """An element marked as a side part, and whether it turned out to hold the page's content."""

    def __init__(self) -> None:
        self.is_content, self.length = False, 0


def page_lines(page: str) -> list[tuple[str, bool]]:
    """(line, is in a content element) for each block of text that markup does not rule out.

    A side part stays if it holds the article or main element, as a form around the whole
    page does, or, on a page without these, more than half of the text.
    """
    found: list[tuple[str, bool, tuple[_Side, ...]]] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool, bool]] = []  # tag, is hidden, is a side part, is content
    sides: list[_Side] = []
    hidden = content = 0
    any_content = False

    def flush() -> None:
        line = _SPACE.sub(" ", entities.unescape("".join(parts))).strip()
        parts.clear()
        if line:
            found.append((line, content > 0, tuple(sides)))

    at = 0
    for token in _TOKEN.finditer(page):
        if not hidden and token.start() > at:
            parts.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in _INLINE and not hidden:
            flush()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                if any(x[2] for x in stack[depth:]):
                    flush()
                for _, was_hidden, was_side, was_content in stack[depth:]:
                    hidden -= was_hidden
                    content -= was_content
                    if was_side:
                        sides.pop()
                del stack[depth:]
        elif tag not in _VOID and not token[4].endswith("/"):
            attributes = _attributes(token[4]) if token[4].strip() else {}
            is_hidden, is_side = _is_hidden(attributes), _is_side(tag, attributes, content > 0)
            if (is_hidden or is_side) and tag in _INLINE and not hidden:
                flush()
            is_content = tag in _CONTENT_ELEMENTS and not hidden and not is_hidden and not is_side
            if is_content and not content:
                any_content = True
                for side in sides:
                    side.is_content = True
            stack.append((tag, is_hidden, is_side, is_content))
            hidden += is_hidden
            content += is_content
            if is_side:
                sides.append(_Side())
    if not hidden:
        parts.append(page[at:])
    flush()
    if not any_content:
        for line, _, around in found:
            for side in around:
                side.length += len(line)
        half = sum(len(line) for line, _, _ in found) / 2
        for side in {side for _, _, around in found for side in around}:
            side.is_content = side.length > half
    return [(line, inside) for line, inside, around in found if all(side.is_content for side in around)]


def common_lines(one: list[str], other: list[str]) -> set[int]:
    """Places in ``one`` of the longest common subsequence with ``other`` in which the n-th
    occurrence of a line only matches the n-th.

    Pages of many equal lines are so as cheap as others. Where lines repeat, a longer
    subsequence may exist.
    """

    def numbered(lines: list[str]) -> list[tuple[str, int]]:
        seen: Counter[str] = Counter()
        out = []
        for line in lines:
            out.append((line, seen[line]))
            seen[line] += 1
        return out

    places = {key: i for i, key in enumerate(numbered(other))}
    tails: list[int] = []
    last: list[int] = []
    back: dict[int, int | None] = {}
    for i, key in enumerate(numbered(one)):
        if (place := places.get(key)) is None:
            continue
        k = bisect.bisect_left(tails, place)
        back[i] = last[k - 1] if k else None
        tails[k : k + 1], last[k : k + 1] = [place], [i]
    found, i = set(), last[-1] if last else None
    while i is not None:
        found.add(i)
        i = back[i]
    return found


def main_text(lines: list[tuple[str, bool]], neighbours: list[list[tuple[str, bool]]]) -> str:
    """The lines that are in a content element or not shared with the nearest neighbour.

    ``neighbours`` are the differing pages on both sides, nearest first. One that holds
    every line of a page without content elements may be a longer version of it, so
    the other one decides; where both do, the page has no text of its own.
    """
    loose = [i for i, (_, inside) in enumerate(lines) if not inside]
    gone = set(loose) if len(neighbours) > 1 else set()
    for neighbour in neighbours if loose else []:
        shared = common_lines([lines[i][0] for i in loose], [line for line, inside in neighbour if not inside])
        if len(shared) < len(lines):
            gone = {loose[i] for i in shared}
            break
    return "\n".join(line for i, (line, _) in enumerate(lines) if i not in gone)


def _packed(lines: list[tuple[str, bool]]) -> str:
    return "\n".join("+-"[not inside] + line for line, inside in lines)


def _unpacked(lines: str) -> list[tuple[str, bool]]:
    return [(line[1:], line[0] == "+") for line in lines.split("\n")] if lines else []


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = pa.array([_packed(page_lines(page.as_py() or "")) for page in batch["html"]], pa.string())
        yield batch.set_column(batch.schema.get_field_index("html"), "lines", lines)


#: Where a page stands: host, first path of its content, content, and what spreads its copies.
_PLACE = ["host", "path", "content", "copy"]


def _places(batch: pa.RecordBatch) -> list[tuple]:
    return list(zip(*(batch[x].to_pylist() for x in _PLACE), strict=True))


def _range_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One place each of the first two contents of a sorted range, then of the last two."""
    first: list[tuple] = []
    last: list[tuple] = []
    for batch in batches:
        for place in _places(batch):
            if not last or last[-1][:3] != place[:3]:
                first = [*first, place][:2]
                last = [*last, place][-2:]
    if first:
        columns = [pa.array(list(x)) for x in zip(*first, *last, strict=True)]
        at_end = pa.array([False] * len(first) + [True] * len(last))
        yield pa.RecordBatch.from_arrays([*columns, at_end], names=[*_PLACE, "at_end"])


def _ranges(places: DataFrame, n_parts: int) -> tuple[list[tuple], dict[tuple, list[int]]]:
    """(first place of each range; for some places, the other ranges that need the page there)."""
    ends = (
        places.repartitionByRange(n_parts, *_PLACE)
        .sortWithinPartitions(*_PLACE)
        .mapInArrow(_range_ends, "host string, path string, content bigint, copy bigint, at_end boolean")
        .withColumn("part", F.spark_partition_id())
    )
    found: dict[int, tuple[list, list]] = defaultdict(lambda: ([], []))
    for row in ends.collect():
        found[row["part"]][row["at_end"]].append(tuple(row[x] for x in _PLACE))
    ranges = sorted((sorted(first), sorted(last)) for first, last in found.values())
    return [first[0] for first, _ in ranges], _needed(ranges)


def _needed(ranges: list[tuple[list[tuple], list[tuple]]]) -> dict[tuple, list[int]]:
    """For each range, the nearest pages outside it that differ from its first and its last page."""
    needed: dict[tuple, list[int]] = defaultdict(list)
    near: list[tuple] = []
    for part, (first, last) in enumerate(ranges):
        for place in [x for x in near if x[:3] != first[0][:3]][-1:]:
            needed[place].append(part)
        near = [*(x for x in near if x[:3] != last[0][:3]), *last][-2:]
    near = []
    for part, (first, last) in reversed(list(enumerate(ranges))):
        for place in [x for x in near if x[:3] != last[-1][:3]][:1]:
            needed[place].append(part)
        near = [*first, *(x for x in near if x[:3] != first[-1][:3])][:2]
    return dict(needed)


def _deal(starts: list[tuple], needed: dict[tuple, list[int]]) -> Callable:
    """Send each page to its range, and to the ranges that need it for comparison only."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _places(batch)
            rows = [(i, max(bisect.bisect_right(starts, x) - 1, 0), True) for i, x in enumerate(places)]
            rows += [(i, part, False) for i, x in enumerate(places) for part in needed.get(x, ())]
            if rows:
                at, parts, own = zip(*rows, strict=True)
                sent = pa.Table.from_batches([batch]).take(pa.array(at)).append_column("part", pa.array(parts, pa.int32()))
                yield from sent.append_column("own", pa.array(own)).to_batches()

    return deal


def _nearness(one: tuple, other: tuple) -> int:
    """Characters that two paths of a host begin with in common."""
    return len(os.path.commonprefix([one[1], other[1]]))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the pages of a sorted range; ``before`` and ``current`` are (place, lines, copies)."""
    before = current = None

    def finish(following: tuple | None) -> Iterator[pa.RecordBatch]:
        place, lines, copies = current
        sides = [x for x in (before, following) if x and x[0][0] == place[0]]
        sides.sort(key=lambda x: -_nearness(x[0], place))
        text = main_text(lines, [x[1] for x in sides]) if copies else ""
        for start in range(0, len(copies), 1000):
            ids, urls = zip(*copies[start : start + 1000], strict=True)
            n = len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, kind), pa.array(urls, pa.string()), pa.array([text] * n), pa.array([len(text)] * n)],
                names=["page_id", "url", "text", "n_chars"],
            )

    for batch in batches:
        kind = batch["page_id"].type
        rows = zip(_places(batch), *(batch[x] for x in ("lines", "own", "page_id", "url")), strict=True)
        for (*place, _), lines, own, page_id, url in rows:
            if not current or current[0] != place:
                following = (place, _unpacked(lines.as_py()), [])
                if current:
                    yield from finish(following)
                before, current = current, following
            if own.as_py():
                current[2].append((page_id.as_py(), url.as_py()))
    if current:
        yield from finish(None)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""
    host = F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//[^/?#]*)?([^?#]*)", 1)
    empty = F.lit("")
    placed = pages.select(
        F.coalesce(host, empty).alias("host"), F.coalesce(path, empty).alias("path"),
        "page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"),
    )
    kind = pages.schema["page_id"].dataType.simpleString()
    parsed = placed.mapInArrow(_parse, f"host string, path string, page_id {kind}, url string, lines string")
    parsed = parsed.select("*", F.xxhash64("lines").alias("content"), F.xxhash64("page_id", "url").alias("copy"))
    # Only the places are stored: to parse the pages again costs less than to keep their lines on disk.
    places = stored(parsed.select(*_PLACE), "page-places")
    moved = places.groupBy("host", "content").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    moved = stored(moved.where("first < last").drop("last"), "page-copies")
    if moved.count() <= BROADCAST_COPIES:
        moved = F.broadcast(moved)

    def in_order(rows: DataFrame) -> DataFrame:
        return rows.join(moved, ["host", "content"], "left").withColumn("path", F.coalesce("first", "path"))

    n_parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts, needed = _ranges(in_order(places).select(*_PLACE), n_parts)
    names = [*_PLACE, "page_id", "url", "lines"]
    dealt = in_order(parsed).select(*names).mapInArrow(
        _deal(starts, needed),
        f"host string, path string, content bigint, copy bigint, page_id {kind}, url string, lines string,"
        " part int, own boolean",
    )
    return (
        dealt.repartitionById(n_parts, F.col("part"))
        .sortWithinPartitions(*_PLACE)
        .mapInArrow(_extract, f"page_id {kind}, url string, text string, n_chars bigint")
    )

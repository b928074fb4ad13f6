"""The main text of web pages, by comparing pages that lie close together.

Pages of one host share a frame: menus, footers, notices.  Sorted by host and
URL path, each page is aligned line by line with the nearest one that is no copy of
it, and the lines they share are deleted.  Markup decides what comparison cannot: elements
made for other things than the article go even where they differ from page to
page, and an article element keeps its lines even where another page quotes them.
"""

from __future__ import annotations

import html
import pickle
import re
import tempfile
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baitscan.llm.tables import in_small_batches, table, whole_text

# Elements whose content is no text of the page at all.  A head needs no end tag,
# and what may stand in it is hidden by itself.
HIDDEN = frozenset("title script style noscript template svg math iframe object canvas video audio textarea select".split())
# Elements that hold no part of an article.
FRAME = frozenset("nav header footer aside form button dialog menu".split())
FRAME_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
# Words in a class or id that mark such parts, if nothing but PLAIN_WORDS stands
# beside them: a cookie-notice is one, a notice-period is not.
FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "form header masthead menu modal nav navbar navigation newsletter notice notices overlay pager pagination popup promo recommended "
    "related replies reply share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
PLAIN_WORDS = frozenset(
    "a and area bar bars block bottom box btn button buttons clearfix col column container content cta fixed float global group holder icon icons id inline inner "
    "item items js left link links list lists main middle mobile module outer page panel post posts primary right row secondary section site slot small "
    "sticky tertiary text thread title top unit ui us wrap wrapper zone".split()
)
# These hold the article, whatever their class says of the page; only an article can be a comment.
WHOLE = frozenset("html body main article".split())
COMMENTS = frozenset("comment comments reply replies".split())
# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# These end where the next of their kind, or another block, starts.
UNCLOSED = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
UNQUOTED = re.compile(r"""[^<>"']*""")
# Quoted values of other attributes match as a whole, so that nothing is found inside them.
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?|"[^"]*"|'[^']*'""", re.I)

# Pages that share more than this part of the longer one's text are copies and show no frame.
COPY = 0.8


def marks_frame(value: str, words: frozenset[str] = FRAME_WORDS) -> bool:
    """Whether one of the names in a class or id says that an element is no part of the article."""
    for name in value.strip("\"'").split():
        parts = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()))
        if parts & words and parts <= words | PLAIN_WORDS:
            return True
    return False


def is_frame(name: str, attributes: str) -> bool:
    if name in FRAME:
        return True
    for key, value in ATTRIBUTE.findall(attributes) if attributes else ():
        key = key.lower()
        if key == "hidden" or key == "role" and not FRAME_ROLES.isdisjoint(re.findall("[a-z]+", value.lower())):
            return True
        if key in ("class", "id", "itemprop") and (name not in WHOLE and marks_frame(value) or name == "article" and marks_frame(value, COMMENTS)):
            return True
    return False


def is_main(name: str, attributes: str) -> bool:
    return name in ("article", "main") or "articlebody" in attributes.lower() or 'role="main"' in attributes.lower()


def tag_end(page: str, at: int, failed: set[int | str]) -> int:
    """The place of the ``>`` that ends the tag whose attributes start at ``at``, or -1.

    ``failed`` keeps, for one page, the places from which no end was found and the
    quotes that do not occur again, so that no part is searched over and over.
    """
    passed = []
    while at not in failed:
        passed.append(at)
        at = UNQUOTED.match(page, at).end()
        mark = page[at : at + 1]
        if mark == ">":
            return at
        if mark not in ('"', "'") or mark in failed:
            break
        at = page.find(mark, at + 1) + 1
        if not at:
            failed.add(mark)
            break
    failed.update(passed)
    return -1


def page_blocks(page: str) -> list[tuple[str, bool, bool]]:
    """The page's blocks of text, in order: text, whether it is frame, whether in an article.

    Character references are decoded and white space inside a block is one
    space.  Tags may be unclosed; the end of an element closes those inside it.
    """
    blocks: list[tuple[str, bool, bool]] = []
    text: list[str] = []
    # Open elements: name, whether frame, whether in an article, and for frame within a line the text before it.
    stack: list[tuple[str, bool, bool, list[str] | None]] = [("", False, False, None)]
    opened: Counter = Counter()
    failed: set[int | str] = set()
    at = 0

    def end_block() -> None:
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            if words:
                blocks.append((words, *stack[-1][1:3]))
            text.clear()

    def leave() -> str:
        name, _, _, before = stack[-1]
        if name in BLOCKS or before is not None:
            end_block()
        stack.pop()
        opened[name] -= 1
        text.extend(before or ())
        return name

    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            text.append(page[at:])
            break
        text.append(page[at:start])
        if page.startswith(("<!", "<?"), start):
            mark = "-->" if page.startswith("<!--", start) else ">"
            at = page.find(mark, start) + len(mark)
            if at < len(mark):
                break
            continue
        tag = TAG.match(page, start)
        end = tag_end(page, tag.end(), failed) if tag else -1
        if end < 0:
            text.append("<")
            at = start + 1
            continue
        at, closing, name, attributes = end + 1, tag[1], tag[2].lower(), page[tag.end() : end]
        if name in HIDDEN and not closing:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                if not end:
                    break
                at = end.end()
            continue
        frame = not closing and is_frame(name, attributes)
        if name == "br":
            text.append(" ")
        if name in BLOCKS:
            end_block()
        if closing:
            while opened[name] and leave() != name:
                pass
        elif name not in VOID and (name in BLOCKS or frame or opened[name]):
            while stack[-1][0] in UNCLOSED and name in UNCLOSED[stack[-1][0]]:
                leave()
            before = text.copy() if frame and name not in BLOCKS else None
            if before is not None:
                text.clear()
            stack.append((name, frame or stack[-1][1], stack[-1][2] or is_main(name, attributes), before))
            opened[name] += 1
    while len(stack) > 1:
        leave()
    end_block()
    return blocks


def shared_lines(lines: list[str], others: list[str]) -> set[int]:
    """The places in ``lines`` of a longest common subsequence with ``others``.

    A line's first occurrence pairs with the other page's first, its second with
    the second, and so on, which leaves a longest increasing subsequence to find.
    """
    def numbered(page: list[str]) -> Iterator[tuple[str, int]]:
        seen: Counter = Counter()
        for line in page:
            yield line, seen[line]
            seen[line] += 1

    place = {line: i for i, line in enumerate(numbered(others))}
    pairs = [(i, place[line]) for i, line in enumerate(numbered(lines)) if line in place]
    ends: list[int] = []  # the lowest end of an increasing run of each length
    last: list[int] = []  # which pair that is
    before: list[int] = []
    for n, (_, other) in enumerate(pairs):
        length = bisect_left(ends, other)
        before.append(last[length - 1] if length else -1)
        ends[length : length + 1] = [other]
        last[length : length + 1] = [n]
    found, n = set(), last[-1] if last else -1
    while n >= 0:
        found.add(pairs[n][0])
        n = before[n]
    return found


def are_copies(page: list[tuple[str, bool, bool]], other: list[tuple[str, bool, bool]]) -> bool:
    lines, others = ([text for text, _, _ in blocks] for blocks in (page, other))
    longer = max(sum(map(len, lines)), sum(map(len, others)))
    return sum(len(lines[i]) for i in shared_lines(lines, others)) > COPY * longer


def main_text(blocks: list[tuple[str, bool, bool]], neighbour: list[tuple[str, bool, bool]] | None) -> tuple[str, int]:
    """The page's main text, one block per line, and how many lines it shares with ``neighbour``."""
    lines = [text for text, _, _ in blocks]
    shared = shared_lines(lines, [text for text, _, _ in neighbour]) if neighbour else set()
    article = any(main and not frame for _, frame, main in blocks)
    keep = [text for i, (text, frame, main) in enumerate(blocks) if not frame and (main if article else i not in shared)]
    return "\n".join(keep), len(shared)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_shared of every row of ``pages``.

    Uses the columns page_id, url and html.  A null html is empty and gives an
    empty text.  The neighbour is the nearest page before or after in the order of
    host and path that is no copy, whichever has the longer path in common; a page
    without such a neighbour, or without URL, is judged by its markup only.  Large hosts spread over many
    tasks, in each of which the pages follow each other by URL.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for row in zip(*(batch.column(name).to_pylist() for name in ("page_id", "url", "host", "path", "html"))):
                    yield (*row[:4], page_blocks(row[4]))

        def close(page: tuple, other: tuple | None) -> int:
            same = other is not None and page[2] is not None and page[2] == other[2]
            return len(commonprefix([page[3], other[3]])) if same else -1

        def texts() -> Iterator[tuple]:
            # Copies at the start of a host wait on disk for the first page that differs.
            with tempfile.TemporaryFile() as waiting:

                def waited(other: tuple | None) -> Iterator[tuple]:
                    end = waiting.tell()
                    waiting.seek(0)
                    while waiting.tell() < end:
                        page = pickle.load(waiting)
                        yield (*page[:2], *main_text(page[4], other and other[4]))
                    waiting.seek(0)
                    waiting.truncate()

                before, page = None, None
                for after in chain(rows(), [None]):
                    if page:
                        follows = close(page, after) >= 0
                        differs = follows and not are_copies(page[4], after[4])
                        near = [other for other, usable in ((before, before and not are_copies(page[4], before[4])), (after, differs)) if usable]
                        if near or not follows:
                            other = max(near, key=lambda other: close(page, other), default=None)
                            yield (*page[:2], *main_text(page[4], other and other[4]))
                        else:
                            pickle.dump(page, waiting)
                        if waiting.tell() and (differs or not follows):
                            yield from waited(after if differs else None)
                        before = page if differs else before if follows else None
                    page = after

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), types)], ["page_id", "url", "text", "n_shared"])

        found, size = [], 0
        for row in texts():
            found.append(row)
            size += len(row[2])
            if size > 1 << 22 or len(found) >= 10_000:
                yield batch_of(found)
                found, size = [], 0
        if found:
            yield batch_of(found)

    id_type = pages.schema["page_id"].dataType
    types = [pa.int32() if id_type.simpleString() == "int" else pa.int64(), pa.string(), pa.string(), pa.int64()]
    address = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)"
    placed = in_small_batches(pages).select(
        "page_id",
        "url",
        F.lower(F.nullif(F.regexp_extract("url", address, 1), F.lit(""))).alias("host"),
        F.regexp_extract("url", address, 2).alias("path"),
        whole_text("html").alias("html"),
    )
    ordered = placed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return ordered.mapInArrow(extract, f"page_id {id_type.simpleString()}, url string, text string, n_shared long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_main_text(table(spark, data_dir, "pages", "page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_shared")

"""Main text of web pages, with the help of a style tree per site.

The pages of a host are merged into one tree: a branch is a path of elements with their classes.
A branch that shows the same on page after page (a notice, a sign-up box) is worth little; one that
differs from page to page carries content. This worth is the entropy of what the branch shows,
from 0 (always the same) to 1 (never twice the same). Each page then loses the branches of low
worth, and the elements that by HTML's own rules are not the article, such as ``nav``. Class names
are only a hint: a branch they mark as an advert or as comments goes too, unless it holds the article.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.llm.text_tables import saved

#: Elements without a closing tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements whose content is text without markup.
RAW = frozenset("script style textarea title noscript iframe noembed noframes xmp".split())

#: Elements that are not part of a page's text or of its article.
LEFT_OUT = frozenset("head nav footer aside button select option datalist dialog menu template svg math canvas object "
                     "audio video map".split()) | RAW

#: Elements that no hint can mark and that are no branches of their own.
WHOLE = frozenset("html body main article".split())

#: Elements that start and end a block of text.
BLOCK = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
                  "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section "
                  "summary table tbody td tfoot th thead tr ul".split())

#: Elements that hold the article where a page has them.
ARTICLE = frozenset(["article", "main"])

#: An element on the left ends an open one on the right, if no other element named in STOPS is between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}, "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"tbody", "tr", "td", "th"}}
STOPS = frozenset("article aside blockquote body div dl footer form header main nav ol section table ul".split())

#: Words in a class, id or role that hint at adverts; in an article only these count as parts of longer names.
ADVERT_WORDS = frozenset("ad ads adsense advert adverts advertisement advertising promo sponsor sponsored".split())

#: Words that hint at something else that is not the article.
SIDE_WORDS = ADVERT_WORDS | frozenset("alert banner breadcrumb breadcrumbs consent contentinfo cookie cookies footer menu modal nav "
                                      "navbar navigation newsletter notice notification pagination popup promotion related share "
                                      "sharing sidebar signup social subscribe subscription toolbar widget".split())

#: Words for reader comments, and others beside them that tell of a page with comments rather than of the comments.
COMMENT_WORDS = frozenset("comment comments disqus reply replies".split())
STATE_WORDS = frozenset("closed count disabled enabled has no off on open with without".split())

_TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^<>"'])*+)>|[^<]+|<""", re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Piece(NamedTuple):
    """Text between two tags: its block's number, the branches it lies in, whether it is in an article.

    ``around`` and ``within`` are those of its branches that a hint marks, from outside and inside an article;
    ``comment`` tells that it lies among reader comments.
    """

    text: str
    block: int
    branches: tuple[str, ...]
    in_article: bool
    around: tuple[str, ...] = ()
    within: tuple[str, ...] = ()
    comment: bool = False


def _marked(tag: str, names: str, in_article: bool) -> bool:
    """Whether a hint marks an element: by its words or, in an article, where they also name parts of the text, by whole names."""
    if tag in WHOLE or tag == "form":
        return tag == "form"
    words = {w.lower() for w in _WORD.findall(names)} if names else set()
    if in_article:
        return tag in BLOCK and bool(ADVERT_WORDS & words or SIDE_WORDS.intersection(names.lower().split()))
    return bool(SIDE_WORDS & words) or "header" in words


def _comments(tag: str, names: str) -> bool:
    """Whether one of an element's names stands for reader comments."""
    each = ({w.lower() for w in _WORD.findall(name)} for name in names.split()) if tag in BLOCK and tag not in WHOLE else ()
    return any(COMMENT_WORDS & words and not STATE_WORDS & words for words in each)


def page_pieces(page: str) -> Iterator[Piece]:
    """The text of a page in order, without comments, markup and elements that are never the article.

    Missing end tags are supplied where HTML allows them to be missing; stray ones are ignored.
    """
    # Each open element: tag, whether its text is left out, and a piece's fields from its branches on.
    stack: list[tuple[str, bool, tuple]] = [("", False, ((), False, (), (), False))]
    block, at = 0, 0
    while at < len(page) and (m := _TOKEN.match(page, at)):
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            if m[0][0] != "<" or m[0] == "<":
                _, out, place = stack[-1]
                if not out:
                    yield Piece(m[0], block, *place)
            continue
        if tag in BLOCK:
            block += 1
        if m[1]:
            opened = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if opened:
                del stack[opened:]
            continue
        if tag == "br":
            yield Piece(" ", block, *stack[-1][2])
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        ended = ENDS.get(tag, set()) | ({"p"} if tag in BLOCK else set())
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in ended:
                del stack[i:]
                break
            if stack[i][0] in STOPS:
                break
        _, out, (branches, in_article, around, within, comment) = stack[-1]
        names = " ".join(n.strip("\"'") for n in _NAMES.findall(m[3])) if m[3] else ""
        out = out or tag in LEFT_OUT or tag == "header" and not in_article
        marked = not out and _marked(tag, names, in_article)
        comment = comment or _comments(tag, names)
        if tag in ARTICLE:
            in_article = True
        elif not out and tag not in WHOLE and (names or marked or not in_article and tag in STOPS):
            branches = (*branches, f"{branches[-1] if branches else ''}/{tag}.{names}")
            if marked and in_article:
                within = (*within, branches[-1])
            elif marked:
                around = (*around, branches[-1])
        stack.append((tag, out, (branches, in_article, around, within, comment)))


def main_text(page: str, low: Iterable[str] = ()) -> str:
    """The blocks of the article, one a line, without the branches in ``low``.

    Where a page has ``article`` or ``main`` elements only their text counts. Character references
    are decoded, and white space inside a block becomes one space.
    """
    low = frozenset(low)
    return _joined([p for p in page_pieces(page) if not low.intersection(p.branches)])


def _size(pieces: Iterable[Piece]) -> int:
    return sum(len(p.text.strip()) for p in pieces)


def _unmarked(pieces: list[Piece], marks: str) -> list[Piece]:
    """The pieces without marked branches; one with over half of the text holds the article and stays."""
    if not any(getattr(p, marks) for p in pieces):
        return pieces
    sizes = Counter()
    for p in pieces:
        for b in getattr(p, marks):
            sizes[b] += len(p.text.strip())
    half = _size(pieces) / 2
    kept = [p for p in pieces if all(sizes[b] > half for b in getattr(p, marks))]
    return kept if _size(kept) else pieces


def _article(pieces: list[Piece]) -> list[Piece]:
    """The pieces of the article.

    If all ``article`` elements lie in marked branches they may be teasers of other pages, so they
    count only if they have more text than the rest of the page. Comments go however long they are,
    unless the page has nothing else.
    """
    own = [p for p in pieces if not p.comment]
    pieces = own if _size(own) else pieces
    article = _unmarked([p for p in pieces if p.in_article], "around")
    if not _size(p for p in article if not p.around):
        rest = _unmarked(pieces, "around")
        if _size(article) <= _size(p for p in rest if not p.in_article):
            article = rest
    return _unmarked(article, "within")


def _joined(pieces: list[Piece]) -> str:
    blocks: dict[int, list[str]] = {}
    for p in _article(pieces):
        blocks.setdefault(p.block, []).append(p.text)
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks.values())
    return "\n".join(x for x in lines if x)


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(" ".join(text.split()).encode(), digest_size=8).digest(), signed=True)


def _shown(page: str) -> tuple[int, list[dict]]:
    """Hashes of a page's article and of what each of its branches shows.

    What is the article is not certain yet, as a long notice may look like it, so the text outside marked
    branches tells pages apart too, or all text if there is none outside.
    """
    pieces, texts = list(page_pieces(page)), {}
    for p in pieces:
        for b in p.branches:
            texts.setdefault(b, []).append(p.text)
    plain = [p for p in pieces if not p.around and not p.within]
    article = _joined(pieces) + "\n" + (_joined(plain) if _size(plain) else "".join(p.text for p in pieces))
    return _hash(article), [{"branch": b, "shows": _hash("".join(t))} for b, t in texts.items()]


def host_of(url: str = "url") -> F.Column:
    """The host of a URL in lower case; null or anything else gives an empty host."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def low_branches(pages: DataFrame, worth: float = 0.2, least_pages: int = 5) -> DataFrame:
    """``host, low``: the branches of each host whose worth is under ``worth``.

    ``pages`` has ``host`` and ``html``. Pages with the same article count once, so that copies don't
    make it look like a notice. A branch is judged if at least ``least_pages`` pages have it; on fewer,
    sameness says little.
    """
    def shown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            articles, found = zip(*(_shown(p or "") for p in batch.column(1).to_pylist()), strict=True) if batch.num_rows else ((), ())
            kind = pa.list_(pa.struct({"branch": pa.string(), "shows": pa.int64()}))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(articles, pa.int64()), pa.array(found, kind)],
                                             names=["host", "article", "found"])

    rows = pages.select("host", "html").mapInArrow(shown, "host string, article long, found array<struct<branch: string, shows: long>>")
    each = rows.filter(F.size("found") > 0).dropDuplicates(["host", "article"]).select("host", F.inline("found"))
    counts = each.groupBy("host", "branch", "shows").agg(F.count("*").alias("n"))
    entropy = F.log2(F.sum("n")) - F.sum(F.col("n") * F.log2("n")) / F.sum("n")
    judged = counts.groupBy("host", "branch").agg(F.sum("n").alias("pages"), (entropy / F.log2(F.sum("n"))).alias("worth"))
    low = judged.filter((F.col("pages") >= least_pages) & (F.col("worth") < worth))
    return low.groupBy("host").agg(F.collect_list("branch").alias("low"))


def extract_main_text(pages: DataFrame, worth: float = 0.2, least_pages: int = 5) -> DataFrame:
    """``page_id, url, text`` per row of ``pages (page_id, url, html)``; a page without text has an empty one.

    Pages with a null or odd URL form one site. Null pages are empty.
    """
    pages = pages.select("page_id", "url", "html", host_of().alias("host"))
    low = saved(low_branches(pages, worth, least_pages), "low_branches")
    both = pages.join(low, "host", "left").select("page_id", "url", "html", "low")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p or "", b or ()) for p, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return both.mapInArrow(extracted, f"page_id {id_type}, url string, text string")

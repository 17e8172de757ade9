"""Main text of web pages, by two passes over their blocks.

The first pass decides the clear cases from where a block stands, how
long it is, and its share of links and stop words.  Names like "ad" or
"comments" on an element count against its text, unless the element holds
the page's main heading or most of its prose.  Short blocks stay
open; the second pass gives them the label of their nearest decided
neighbours, so that a one-word paragraph of an article stays and a stray
line of a menu goes.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Frequent words of English, German, French, Spanish, Portuguese, Italian, Dutch, Swedish, Polish, Russian, Greek and
#: Arabic prose.
STOP_WORDS = frozenset(
    """a about after all also an and are as at be been but by can for from had has have he her his if in into is it
    its more no not of on one or our she so than that the their them there they this to was we were what when which
    who will with would you
    aber als am auch auf aus bei das dass dem den der des die durch ein eine einen einer er es für hat ich im ist mit
    nach nicht noch nur oder sein sich sie sind über um und von vor war wie wird wir zu zum zur
    au aux avec ce ces cette comme dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas
    plus pour que qui sa se ses son sont sur un une vous
    al como con del el ella ellos era esta este fue hay las lo los más muy nos para pero por porque se ser si sin
    sobre su sus también una uno y ya
    ao aos as até com da das do dos ela ele em essa esse foi isso mas mais não nas nos num numa os pela pelo quando são
    sem seu sua também um uma
    agli ai alla alle anche che chi ci con cui dal dalla degli dei del della delle di gli ha hanno il io loro ma nel
    nella non per più quando questa questo sono stato sua suo sul tra un è
    aan bij dan dat de deze die dit door een en er het hij hun ik is maar met naar niet nog of om onder ook op over te
    tot uit van voor was werd wordt ze zich zijn
    att av då den det de där efter eller en ett från för han har hon i inte jag kan med men när och om på sig som till
    var vi är
    ale czy dla do go ich jak jako jest już które który lub ma na nie od po przez przy się są tak tego to tym w z za że
    а без бы был была были было в вы для до его ее её если есть за и из или их к как когда которые который мы на не но о
    об он она они от по при с со так также то только у уже что чтобы это этот я
    από αυτό αν για δεν είναι ένα ένας έχει η θα και κατά με μετά μια μας να ο οι όμως όπως όταν ότι που πως σε στα στη
    στην στις στο στον στους τα τη την της τις το τον του τους των ως
    أن أو إلى إن التي الذي الذين بعد بين ثم حتى على عن في قبل قد كان كانت كل كما لا لم له لها ما مع من منذ هذا هذه هو هي
    و ولا وقد وفي وهو""".split()
)
#: Elements whose text belongs to the block around them.
INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span
    strike strong sub sup time tt u var wbr""".split()
)
#: Elements that never hold main text.
ASIDE = frozenset("nav aside form footer button select textarea fieldset dialog menu".split())
#: Elements without an end tag.
VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())
#: Elements whose end is often left out; they hold blocks, but say nothing about them.
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option colgroup".split())
#: Words in class, id or role attributes that mark what surrounds the main text.
MARKS = frozenset(
    """ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification
    overlay pager pagination popup promo promotion recommended related search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)
#: The same for what readers wrote; an article element inside is a comment, not the main text.
READERS = frozenset("comment comments commentlist disqus discussion replies reply respond".split())

#: What stands around such a word when it tells something about the page, not what the element is: "has-sidebar", "ad-free".
ABOUT_FIRST = frozenset("has with no without".split())
ABOUT_LAST = frozenset("free open opened closed on off enabled disabled allowed".split())
#: Elements that only the main text has.
MAIN_ONLY = frozenset(["main", "h1"])

SHORT_CHARS = 70
LONG_CHARS = 200
MOST_LINKS = 0.5
LEAST_STOP_WORDS = 0.2

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|title|svg|iframe|object)\b[^>]*+(?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|\Z))
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>
    |<[!?/][^>]*+>""",
    re.X | re.S | re.I,
)
_MARK = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_ANCHOR = re.compile(r"<(/?)a(?=[\s>])", re.I)
_LINK = re.compile(r"(?:^|\s)href\s*=", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD = re.compile(r"[^\W\d_]+")
#: Characters of scripts that say as much as several letters or put no spaces between words.
_DENSE = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\U00020000-\U0003ffff]")


@dataclass
class Block:
    """A run of text without a block element inside, and what is known about it."""

    within: str = "open"  # "article", "aside" or "open"
    mark: int = 0
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    @cached_property
    def size(self) -> int:
        return _size(self.text)

    @cached_property
    def prose(self) -> int:
        """Size of a block that reads like prose, else 0."""
        links = self.linked > MOST_LINKS * len(self.text)
        return 0 if links or self.size < SHORT_CHARS or not _is_prose(self.text) else self.size


@dataclass
class Mark:
    """An element whose name speaks against its text; the first one of a page stands for no such element."""

    around: int = 0
    readers: bool = False
    main: bool = False
    prose: int = 0
    articles: int = 0


def _marked(attributes: str) -> str:
    """What the names of an element say about it: nothing, "aside", "readers" or "hidden"."""
    if _HIDDEN.search(attributes):
        return "hidden"
    found = set()
    for _, *values in _MARK.findall(attributes):
        for name in "".join(values).split():
            parts = [p.lower() for p in _NAME_PART.findall(name)]
            if parts and parts[0] not in ABOUT_FIRST and parts[-1] not in ABOUT_LAST:
                found.update(parts)
    return "readers" if found & READERS else "aside" if found & MARKS else ""


def _place(tag: str, around: str) -> str:
    """Where text inside this element stands by its tag: open, article, aside, or hidden (for good)."""
    if around == "hidden":
        return around
    if tag == "main" or tag == "article" and around != "aside":
        return "article"
    return "aside" if tag in ASIDE or tag == "header" and around != "article" else around


def page_blocks(page: str) -> list[Block]:
    """The page's blocks in order, with character references decoded and white space made single."""
    # An anchor is a link up to its end; one that is never closed, up to the end of its block.
    anchors = [bool(found[1]) for found in _ANCHOR.finditer(page)] + [False]
    seen_anchors = 0
    open_elements: list[tuple[str, str, int]] = []
    how_many: Counter[str] = Counter()
    marks = [Mark()]
    around, mark, linked, closed, at = "open", 0, False, False, 0
    block, blocks = Block(), []

    def finish() -> None:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
        if block.text:
            blocks.append(block)

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            block.parts.append(text := page[at:token.start()])
            block.linked += len(text) if linked else 0
        if "<" in token[0][1:] or not token["tag"]:
            seen_anchors += len(_ANCHOR.findall(token[0])) - ((token["tag"] or "").lower() == "a")
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                block.parts.append(" ")
            elif tag == "a":
                seen_anchors += 1
                linked = not token["end"] and bool(_LINK.search(token["attributes"]))
                closed = anchors[min(seen_anchors, len(anchors) - 1)]
            continue
        finish()
        linked = linked and closed
        if token["end"]:
            # Everything inside the element ends with it.
            while how_many[tag]:
                name, *_ = open_elements.pop()
                how_many[name] -= 1
                if name == tag:
                    break
        elif tag not in VOID:
            place, inside = _place(tag, around), mark
            if token["attributes"] and tag not in ("body", "html") and (says := _marked(token["attributes"])):
                if says == "hidden":
                    place = says
                else:
                    marks.append(Mark(mark, says == "readers"))
                    inside = len(marks) - 1
            if place not in ("aside", "hidden"):
                marks[inside].main |= tag in MAIN_ONLY
                marks[inside].articles += tag == "article"
            if tag not in LOOSE or (place, inside) != (around, mark):
                open_elements.append((tag, place, inside))
                how_many[tag] += 1
        around, mark = open_elements[-1][1:] if open_elements else ("open", 0)
        block = Block(around, mark)
    if at < len(page):
        block.parts.append(page[at:])
    finish()
    _settle(blocks, marks)
    return blocks


def _settle(blocks: list[Block], marks: list[Mark]) -> None:
    """Put blocks aside that a mark speaks against, but not where the mark's element is the page's main part.

    That is one with the main heading, or with most of the prose and every
    article element outside readers' comments.
    """
    if len(marks) == 1:
        return
    for block in blocks:
        if block.within not in ("aside", "hidden"):
            marks[block.mark].prose += block.prose
    for mark in reversed(marks[1:]):  # Marks inside others come after them.
        outer = marks[mark.around]
        outer.main |= mark.main
        if not mark.readers:
            outer.prose, outer.articles = outer.prose + mark.prose, outer.articles + mark.articles
    page = marks[0]
    aside = [False] * len(marks)
    for i, mark in enumerate(marks[1:], 1):
        most = not mark.readers and 2 * mark.prose > page.prose and mark.articles == page.articles
        aside[i] = aside[mark.around] or not (mark.main or most)
    for block in blocks:
        if aside[block.mark]:
            block.within = "aside"


def _size(text: str) -> int:
    """Length in letters; a character of a dense script counts as three."""
    return len(text) if text.isascii() else len(text) + 2 * len(_DENSE.findall(text))


def _is_prose(text: str) -> bool:
    """Whether the text has as many stop words as prose, or is in a script where words cannot be told apart."""
    words = _WORD.findall(text.lower())
    if sum(w in STOP_WORDS for w in words) >= LEAST_STOP_WORDS * max(1, len(words)):
        return True
    return not text.isascii() and 2 * len(_DENSE.findall(text)) > sum(map(len, words))


def _decide(block: Block) -> bool | None:
    """First pass: whether the block is main text, or None if it is too short to tell."""
    if block.within in ("aside", "hidden"):
        return False
    if block.linked > MOST_LINKS * len(block.text):
        return False
    if block.size < SHORT_CHARS:
        return None
    if block.within == "article" or block.prose:
        return True
    return False if len(block.text) >= LONG_CHARS else None


def main_text(page: str | None) -> str:
    """The page's article, its blocks joined by an empty line; empty if there is none.

    Inside an article element, everything counts but asides, link lists
    and comments.  Outside, prose is told from the rest by its stop words;
    on a page without prose in a language whose stop words are known, only
    length and links count.
    An open block takes the label of the decided blocks before and after
    it on its side of the article's edge; where they differ the nearer one
    counts, and the later of two equally near, so that a heading goes with
    what follows.  Without any decided neighbour, it is main text only
    inside an article, and only if nothing on the page is surely main text:
    a card of a few short lines is a teaser then.
    """
    blocks = page_blocks(page or "")
    labels = [_decide(b) for b in blocks]
    unlike = [i for i, b in enumerate(blocks) if b.within == "open" and not labels[i]
              and b.linked <= MOST_LINKS * len(b.text) and b.size >= SHORT_CHARS]
    if unlike and not any(label and b.prose for b, label in zip(blocks, labels, strict=True)):
        for i in unlike:
            labels[i] = True
    sure = any(labels)
    kept = []
    for article in (True, False):
        side = [i for i, b in enumerate(blocks) if (b.within == "article") == article]
        before: list[int | None] = []
        last = None
        for i in side:
            last = i if labels[i] is not None else last
            before.append(last)
        following = None
        for i, previous in zip(reversed(side), reversed(before), strict=True):
            if labels[i] is not None:
                following, label = i, labels[i]
            elif previous is None and following is None:
                label = article and not sure
            elif previous is None or following is not None and following - i <= i - previous:
                label = labels[following]
            else:
                label = labels[previous]
            if label:
                kept.append(i)
    return "\n\n".join(blocks[i].text for i in sorted(kept))


def main_text_column(page: Column) -> Column:
    """``main_text`` over a column of html."""

    @F.arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(p.as_py()) for p in pages), pa.string())

    return run(page)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in ``text_col``, in place of a column of that name.

    A null or empty page has an empty text.  Repeated rows stay, each with
    its text; an empty table gives an empty result.  Other columns are kept.
    """
    return pages.withColumn(text_col, main_text_column(pages[html_col]))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all ``pages`` and its length in characters."""
    pages = extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))

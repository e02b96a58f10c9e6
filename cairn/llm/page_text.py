"""The main text of web pages.

A page is read into a light tree of its block elements. Every block of
text passes points for its length and commas to the elements around it,
half as many with each step outward, and an element's points are
discounted by the share of its text that is link text. The element with
most points holds the article; siblings of like weight belong to it as
well.

Menus, site headers, footers, sidebars, notices, adverts, forms, scripts,
styles and reader comments are left out. What only has the name of such
furniture is judged by its text: layout wrappers that hold the bulk of the
page stay, and so does running text under an ambiguous name. Character
references are decoded, white space inside a block becomes one space, and
blocks are joined by one space. A page without text gives an empty text,
as does null. The work grows in proportion to the page, however deep its
elements are nested.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ATTRIBUTES = r"""(?>[^>"']+|"[^"]*"|'[^']*')*+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select|object)\b{_ATTRIBUTES}(?:>|\Z).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES}|[^>]*)(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# A start tag on the left ends an open element on the right.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = BLOCKS - set("p li dt dd tr td th".split())
# Their points go to the element around them.
LINES = set("p pre li h1 h2 h3 h4 h5 h6".split())

# Why an element may be page furniture. The first is final, the others are
# settled by the text that the element holds.
UNSEEN, HEADER, COMMENTS, FORM, NAMED, AMBIGUOUS = range(1, 7)

TAGS = {
    **dict.fromkeys("nav footer button menu dialog head label".split(), UNSEEN),
    "header": HEADER, "form": FORM, "fieldset": FORM, "aside": NAMED,
}
ROLES = {
    **dict.fromkeys("navigation contentinfo search dialog alert alertdialog menu menubar toolbar".split(), UNSEEN),
    "banner": HEADER, "form": FORM, "complementary": NAMED,
}
# By any part of a name in a class or id.
NAMES = {
    **dict.fromkeys("comment comments commentlist disqus respond replies".split(), COMMENTS),
    **dict.fromkeys("masthead header".split(), HEADER),
    **dict.fromkeys(
        "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr"
        " popup modal overlay newsletter subscribe subscription signup login sidebar menu nav navbar navigation breadcrumb breadcrumbs"
        " footer pagination pager".split(), NAMED),
    **dict.fromkeys("notice notices alert share sharing social related recommended recommendations widget widgets toolbar skip search".split(), AMBIGUOUS),
}
# These name furniture where they end a longer name, as in "site-notice".
NOUNS = set("notice notices alert toolbar recommendations".split())
COMMAS = re.compile("[,،、，]")

# Share of the best element's points from which a sibling belongs to it.
SIBLING_SHARE = 0.2
# Text from which a form can be the wrapper of a whole page.
WRAPPER_CHARS = 250


class Element:
    """A block element, or an inline one that is left out."""

    __slots__ = ("tag", "parent", "depth", "doubt", "in_article", "left_out", "kept", "points", "chars", "link_chars", "holds_article", "holds_title")

    def __init__(self, tag: str, parent: Element | None, doubt: int):
        self.tag, self.parent, self.doubt = tag, parent, doubt
        self.depth = parent.depth + 1 if parent else 0
        self.left_out = doubt == UNSEEN or (parent is not None and parent.left_out)
        self.in_article = tag in ("article", "main") or (parent is not None and parent.in_article)
        self.holds_article, self.holds_title = tag in ("article", "main") and not doubt, tag == "h1"
        self.kept, self.points, self.chars, self.link_chars = False, 0.0, 0, 0

    def weight(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0

    def is_furniture(self, page_chars: int) -> bool:
        """Settles a doubt by the element's text; ``page_chars`` counts the
        page's text outside links."""
        own = self.chars - self.link_chars
        if self.doubt == AMBIGUOUS:
            return 3 * self.link_chars > self.chars
        if 2 * own <= page_chars:
            return True
        if self.doubt == FORM and own >= WRAPPER_CHARS:
            return False
        return not (self.holds_article or (self.holds_title and self.doubt in (FORM, NAMED)))


def doubt_by_name(word: str) -> int:
    """What one class name or id says about an element."""
    parts = re.split(r"[-_]+", word)
    if parts[0] in ("has", "with", "no", "is"):
        return 0
    doubts = [NAMES[part] for part in parts if part in NAMES]
    if word == "hidden" or (doubts and min(doubts) == AMBIGUOUS and (len(parts) == 1 or parts[-1] in NOUNS)):
        return NAMED
    return min(doubts, default=0)


def doubt_of(tag: str, attributes: str, in_article: bool) -> int:
    """Why an element may be page furniture, by tag, role and names; 0 if
    nothing speaks for it."""
    doubts = [TAGS.get(tag, 0)]
    for name, value in ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and INVISIBLE.search(value)):
            return UNSEEN
        if tag in ("html", "body", "main"):
            continue
        if name == "role":
            doubts += [ROLES.get(word, 0) for word in value.split()]
        elif name in ("class", "id"):
            doubts += map(doubt_by_name, value.split())
    if tag == "article":
        return COMMENTS if COMMENTS in doubts else 0
    return min((d for d in doubts if d and not (d == HEADER and in_article)), default=0)


def text_blocks(html: str) -> tuple[list[Element], list[tuple[Element, str, int]]]:
    """The page's elements, outer ones first, and its blocks of text in
    order: the element that holds the block, its text and how many of its
    characters are link text."""
    here = Element("", None, 0)
    elements, blocks, pieces, link_chars, link_depth = [here], [], [], 0, None
    open_tags: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal pieces, link_chars
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((here, text, min(link_chars, len(text))))
        pieces, link_chars = [], 0

    def add(raw: str) -> None:
        nonlocal link_chars
        if raw and not here.left_out:
            text = unescape(raw) if "&" in raw else raw
            pieces.append(text)
            if link_depth is not None:
                link_chars += len(text.strip())

    def leave(node: Element) -> None:
        """Closes an open element and all inside it."""
        nonlocal here, link_depth
        while here is not node.parent:
            open_tags[here.tag] -= 1
            here = here.parent
        if link_depth is not None and here.depth < link_depth:
            link_depth = None

    at = 0
    for mark in MARKUP.finditer(html):
        add(html[at:mark.start()])
        at = mark.end()
        tag = mark["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            link_depth = None if mark["end"] else here.depth
        if mark["end"]:
            if open_tags[tag]:
                node = here
                while node.tag != tag:
                    node = node.parent
                if tag in BLOCKS:
                    end_block()
                leave(node)
            continue
        if tag in VOID:
            if tag == "hr":
                end_block()
            continue
        if tag in BLOCKS:
            end_block()
            closes = ENDS_OPEN.get(tag, set()) | {"p"}
            if any(open_tags[t] for t in closes):
                node, outermost = here, None
                while node.parent is not None and node.tag not in SCOPES:
                    if node.tag in closes:
                        outermost = node
                    node = node.parent
                if outermost is not None:
                    leave(outermost)
        doubt = 0 if here.left_out else doubt_of(tag, mark["attributes"], here.in_article)
        if tag not in BLOCKS and doubt:
            # Inline elements are too small to judge by their text.
            doubt = 0 if doubt == AMBIGUOUS else UNSEEN
        if tag in BLOCKS or doubt:
            here = Element(tag, here, doubt)
            elements.append(here)
            open_tags[tag] += 1
    add(html[at:])
    end_block()
    return elements, blocks


def add_up(elements: list[Element], blocks: list[tuple[Element, str, int]]) -> None:
    """Counts the text that every element holds."""
    for element in elements:
        element.chars = element.link_chars = 0
    for holder, text, link_chars in blocks:
        holder.chars += len(text)
        holder.link_chars += link_chars
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def main_text(html: str) -> str:
    """The article of a page as one line of text."""
    elements, blocks = text_blocks(html)
    add_up(elements, blocks)
    for element in reversed(elements[1:]):
        if not element.left_out and element.doubt != COMMENTS:
            element.parent.holds_article |= element.holds_article
            element.parent.holds_title |= element.holds_title
    page_chars = elements[0].chars - elements[0].link_chars
    for element in elements[1:]:
        element.left_out = element.left_out or element.parent.left_out or (element.doubt > 0 and element.is_furniture(page_chars))
    blocks = [block for block in blocks if not block[0].left_out]
    if not blocks:
        return ""

    add_up(elements, blocks)
    for holder, text, _ in blocks:
        holder.points += min(len(text) / 100, 3) + len(COMMAS.findall(text)) + (len(text) >= 25)
    for element in reversed(elements[1:]):
        element.parent.points += element.points if element.tag in LINES else element.points / 2
    best = max((e for e in elements if e.tag not in LINES), key=Element.weight)
    node = best
    while node is not None:
        if node.tag in ("article", "main"):
            best = node
            break
        node = node.parent
    best.kept = True
    for element in elements[1:]:
        if element.parent is best.parent and best.tag not in ("main", "body"):
            alike = element.weight() >= SIBLING_SHARE * best.weight()
            running = element.tag == "p" and element.chars > 80 and 4 * element.link_chars < element.chars
            element.kept |= alike and element.tag == "article" if best.tag == "article" else alike or running or element.tag == "h1"
        element.kept |= element.parent.kept
    return " ".join(text for holder, text, _ in blocks if holder.kept)


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())


def page_text(html: str | Column) -> Column:
    """The main text of a column of pages."""
    return F.arrow_udf(_main_texts, "string")(html)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page its id, url, main ``text`` and ``n_chars`` in code points."""
    texts = pages.select(F.col(id_col), F.col(url_col), page_text(F.col(html_col)).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))

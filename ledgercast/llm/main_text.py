"""Main text of web pages by two passes of block rules.

A page is cut into blocks at block-level tags. The first pass decides each block that it can from
its stop-word density, its length and the share of its words inside links, and from the page's own
markup: menus, headers, footers, sidebars, notices, adverts, forms and reader comments are
boilerplate; a page that marks its article has its text nowhere else. A form that holds most of the
page is a frame around it, and a marked article that is shorter than a paragraph outside is a teaser.
In the second pass the blocks that are still open, short ones and those without stop words, take the
label of the nearest decided neighbour in their part of the page; with no such neighbour, the markup
decides. If nothing is left then, as on very short pages or in languages without stop words here, the
open blocks outside forms are the text.

Character references are decoded, white space inside a block becomes one space, blocks are joined
by a line break. Formulas keep their text, drawings do not. A null or empty page, and a page without
article text, give an empty text. Broken markup is read as far as it goes: an unfinished tag at the
end of a page is dropped.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm.documents import whole_text
from ledgercast.session import table_path

#: Frequent function words of English, French, German, Spanish, Italian, Portuguese, Dutch and Russian.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we were "
    "which with you au aux avec ce dans des du elle en est et il je la le les mais ne nous par pas pour que qui sur un "
    "une vous auf das dem den der die ein eine er es für ich im ist mit nicht sich sie und von wir zu con de del el lo "
    "los las no por se su una y alla che con da dal dei della delle di gli i nel nella non per più sono un "
    "ao as com da do dos e em foi mais na não o os para pelo que são sua uma de dat een en het ik is met niet op te van voor "
    "zijn в во для до его из и к как не но о от по с что это я он она они был была за на".split()
)
#: Frequent signs of Chinese and Japanese grammar. In these scripts every sign counts as a word.
STOP_SIGNS = frozenset("的是了不在有我他这和也就のはをにがとでもた")
_SIGNS = re.compile("[\u3040-\u30ff\u3400-\u9fff]")
STOP_DENSITY = 0.15
LEAST_WORDS = 12
LINK_DENSITY = 0.5

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BOILERPLATE_TAGS = frozenset("aside button dialog footer head menu nav select".split())
_ARTICLE_TAGS = frozenset(("article", "main"))
#: Tags that a new block-level tag closes: their end tags may be left out.
_OPEN_ENDED = frozenset("p li dt dd td th tr option".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal nav "
    "navbar navigation newsletter notice popup promo related share sidebar social subscribe widget".split()
)
#: Words that say where a part is or what it is made of. "related-posts" is boilerplate, "related-work" is not.
_PLACE_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container entry form global header icons inner item items "
    "left link links list main post posts primary right secondary section sharing signup site slot top wrapper".split()
)
#: Their ids are anchors made from titles, and tell nothing about the text.
_TITLED_TAGS = frozenset("h1 h2 h3 h4 h5 h6 section".split())
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?!svg(?:[^\"'>]|\"[^\"]*\"|'[^']*')*/>)"
    r"(script|style|noscript|template|svg|textarea|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.I | re.S,
)
_WHITE = re.compile(r"\s+")


@dataclass
class Block:
    text: str
    words: int
    linked: int
    boilerplate: bool
    article: bool
    form: bool
    good: bool | None = None


def _is_boilerplate_name(name: str) -> bool:
    """Whether a whole class, role or id names boilerplate: "cookie-notice" does, "has-sidebar" does not."""
    words = [word for word in re.split(r"[_-]+", name.lower()) if word]
    named = [word in _BOILERPLATE_WORDS or word.startswith(("advert", "sponsor")) for word in words]
    return any(named) and all(own or word in _PLACE_WORDS or word.isdigit() for own, word in zip(named, words))


def _is_unwanted(tag: str, attributes: str) -> bool:
    """Whether a tag's attributes hide it or name it as boilerplate."""
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), html.unescape("".join(value)))
    if values.get("hidden", "false").lower() != "false" or values.get("aria-hidden", "").lower() == "true":
        return True
    if _NOT_SHOWN.search(values.get("style", "")):
        return True
    names = f"{values.get('class', '')} {values.get('role', '')}".split()
    if tag not in _TITLED_TAGS and "section" not in names:
        names += values.get("id", "").split()
    return any(map(_is_boilerplate_name, names))


def count_words(text: str) -> int:
    return len(text.split()) + (0 if text.isascii() else len(_SIGNS.findall(text)))


def _has_stop_words(block: Block) -> bool:
    stops = sum(word.strip(".,;:!?\"'()").lower() in STOP_WORDS for word in block.text.split())
    if not block.text.isascii():
        stops += sum(sign in STOP_SIGNS for sign in block.text)
    return stops >= STOP_DENSITY * block.words


def blocks_of(page: str) -> list[Block]:
    """The non-empty blocks of a page, in order."""
    blocks: list[Block] = []
    pieces: list[tuple[str, bool]] = []
    #: tag; whether it, or one around it, is boilerplate; is an article; is a form
    open_tags: list[tuple[str, bool, bool, bool]] = []
    links = 0

    def close_block() -> None:
        text = _WHITE.sub(" ", "".join(html.unescape(piece) for piece, _ in pieces)).strip()
        if text:
            linked = sum(count_words(html.unescape(piece)) for piece, link in pieces if link)
            blocks.append(Block(text, count_words(text), linked, *(open_tags[-1][1:] if open_tags else (False,) * 3)))
        pieces.clear()

    at = 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            pieces.append((page[at:found.start()], links > 0))
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "br":
            pieces.append((" ", False))
        if not tag or tag in _VOID_TAGS and tag != "hr":
            continue
        if tag == "a":
            links = 0 if found[2] else 1
        if tag in _BLOCK_TAGS:
            close_block()
        if found[2]:
            depth = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
        elif tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS or found[4] and not found[4].endswith("/"):
            if tag in _BLOCK_TAGS:
                while open_tags and open_tags[-1][0] in _OPEN_ENDED and (open_tags[-1][0] == "p" or open_tags[-1][0] == tag):
                    open_tags.pop()
            if tag == "hr":
                continue
            _, boilerplate, article, form = open_tags[-1] if open_tags else ("", False, False, False)
            unwanted = tag in _BOILERPLATE_TAGS or tag == "header" and not article or (
                tag not in ("body", "html", *_ARTICLE_TAGS) and _is_unwanted(tag, found[4])
            )
            open_tags.append((tag, boilerplate or unwanted, article or tag in _ARTICLE_TAGS, form or tag == "form"))
    tail = page[at:]
    pieces.append((tail, links > 0))
    close_block()
    return blocks


def classify(blocks: list[Block]) -> None:
    """Sets ``good`` of every block: first by its own figures, then by its neighbours."""
    in_forms = sum(b.words for b in blocks if b.form and not b.boilerplate)
    framed = 2 * in_forms > sum(b.words for b in blocks if not b.boilerplate)
    for b in blocks:
        if b.boilerplate or b.form and not framed or b.linked >= LINK_DENSITY * b.words and b.words > 1:
            b.good = False
        elif b.words >= LEAST_WORDS and _has_stop_words(b):
            b.good = True
    inside = sum(b.words - b.linked for b in blocks if b.article and b.good is not False)
    if inside and inside >= max((b.words for b in blocks if b.good and not b.article), default=0):
        for b in blocks:
            b.good = b.good if b.article else False
    decided = [b.good for b in blocks]
    for b, label in zip(blocks, _nearest(blocks, decided)):
        if b.good is None:
            b.good = b.article if label is None else label
    if not any(b.good for b in blocks):
        for b, label in zip(blocks, decided):
            b.good = label is None and not b.form


def _nearest(blocks: list[Block], decided: list[bool | None]) -> list[bool | None]:
    """For each block, the label of the nearest decided neighbour in its part; good wins a tie."""
    best: list[tuple[int, bool | None]] = [(len(blocks) + 1, None)] * len(blocks)
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[bool, tuple[int, bool]] = {}
        for k in order:
            part = blocks[k].article
            # a link list inside an article says nothing about the text next to it
            if decided[k] is not None and (decided[k] or not part):
                last[part] = (k, decided[k])
            elif part in last:
                far, label = abs(k - last[part][0]), last[part][1]
                if far < best[k][0] or far == best[k][0] and label:
                    best[k] = (far, label)
    return [label for _, label in best]


def main_text(page: str) -> str:
    """The article text of one page."""
    blocks = blocks_of(page)
    classify(blocks)
    return "\n".join(b.text for b in blocks if b.good)


def extract_main_text(page: Column) -> Column:
    """Main text of a column of pages that is never null."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(page)


def extract_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(table_path(root, "pages"))
    texts = pages.select("page_id", "url", extract_main_text(whole_text("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))

"""Main text of web pages, by rules on blocks in two passes.

A page is cut into blocks at its block-level elements.  The first pass decides
blocks by their region (menus, page headers and footers, sidebars, forms,
notices, adverts and reader comments are never text; with an article element
in the page, neither is anything outside it), link density, length and density
of stop words.  Stop words are known for four languages only, so a long block is
text without them, too, unless it is a mere list of words on a page in one of
these languages.  Short or unclear blocks stay open.  The second pass gives each
open block the label of the nearest decided block of its region.

Class names and forms are weak signs, as both also stand on wrappers of whole
pages.  A main element inside them is text all the same, as is an article in a
form.  Articles in elements with such a name, and forms themselves, are judged
like other parts of the page if the largest is one of them and has more text
than all that stands outside.

Odd input: a null or empty page has an empty text.  Unclosed elements end with
the element around them.  Pages of any length are read whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayroll.llm.storage import map_batches, table
from dayroll.llm.words import replaced, sliced

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from has have he her his i in is it its not of on or she that the their they this to
was we were which will with you
aber als am auch auf aus bei das dem den der des die ein eine einem einen einer er es für hat ich im ist mit nach nicht
sich sie sind und von war wie wir zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais nous ou par pas plus pour que qui
sa se ses son sur un une vous
al como con del el ella en es esta este la las lo los más no nos para pero por que se sin su sus un una y
""".split())

#: Elements that begin and end a block.
BLOCKS = frozenset("""
address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3
h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style noscript template title iframe object svg math select textarea button".split())
#: Elements that end where the next of their kind begins.
UNCLOSED = frozenset("p li dt dd tr td th".split())
ASIDE = frozenset("nav aside footer menu dialog".split())
#: Words in the class, id or role of an element that holds no main text.
ASIDE_WORD = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|newsletter|subscribe|nav\w*|"
    r"menu|breadcrumbs?|sidebar|footer|comments?|disqus|share|sharing|social|related|widget|pagination|complementary|contentinfo", re.I)
#: Words that may stand beside these in a name, as in related-posts, without making it another thing, as share-price is.
PLAIN_WORD = re.compile(
    r"\d*|area|articles?|bar|block|bottom|box|buttons?|container|content|global|icons?|inner|left|links?|list|main|media|outer|"
    r"page|panel|posts?|primary|right|secondary|section|site|slot|stories|thread|top|unit|wrap|wrapper", re.I)
#: Kinds of regions that are asides unless they outweigh the rest of the page, and what they are then.
DOUBTFUL = {"form": "page", "form in article": "article", "boxed article": "article"}

LONG, SHORT = 200, 70  # characters
LINKED = 0.5  # share of characters in links from which a block counts as links
LINK_LIST = 3  # in an article, so many blocks of links in a row are no text
DENSE = 0.3  # share of stop words from which a block reads as prose
COVERED = 0.2  # share of stop words from which a page is in a language with known ones
SPARSE = 0.05  # share of stop words below which a block without sentences may be a list of words

_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"[.!?\u2026](?:\W|$)")
_FOREIGN = re.compile(r"[^\W\d_\u0000-\u024f]")  # letters that none of the four languages has


@dataclass
class Block:
    region: int  # number of the nearest element that sets a region, 0 for the page
    kind: str  # "page", "article", "aside", "named" (an aside by its name) or one of DOUBTFUL
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    link_list: bool = False
    good: bool | None = None


def names_aside(names: str) -> bool:
    """Whether one of the names says that an element holds no main text."""
    for name in names.split():
        words = re.split("[_-]+", name)
        if any(map(ASIDE_WORD.fullmatch, words)) and all(ASIDE_WORD.fullmatch(w) or PLAIN_WORD.fullmatch(w) for w in words):
            return True
    return False


def region_kind(tag: str, names: str, around: str) -> str:
    """The kind of region inside an element, given its class, id and role and the kind around it."""
    if around == "aside" or tag in ("html", "body", "hr"):
        return around
    if tag in ASIDE or tag == "header" and around in ("page", "form"):
        return "aside"
    if tag == "main":
        return "article"
    if tag not in HEADINGS and names_aside(names):
        return "boxed article" if tag == "article" and around in ("page", "form") else "named"
    if tag == "article":
        return "boxed article" if around in ("named", "boxed article") else "article"
    if tag == "form":
        return {"page": "form", "form": "form", "article": "form in article"}.get(around, "named")
    return around


class BlockParser(HTMLParser):
    """Collects the blocks of a page in order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.regions: list[list] = []  # open ones: tag, number, kind, open elements of that tag inside
        self.numbers = self.links = 0
        self.hidden = ""
        self.block: Block | None = None

    def handle_starttag(self, tag, attrs):
        if self.hidden:
            if self.hidden not in ("select", "button", "svg", "math") or tag not in BLOCKS:  # these hold no blocks
                return
            self.hidden = ""
        if tag in HIDDEN:
            self.hidden = tag
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.handle_data(" ")
        elif tag in BLOCKS:
            self.block, self.links = None, 0
            if tag in UNCLOSED and self.regions and self.regions[-1][0] == tag:
                self.regions.pop()
            kind = self.regions[-1][2] if self.regions else "page"
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            new = region_kind(tag, names, kind)
            if new != kind:
                self.numbers += 1
                self.regions.append([tag, self.numbers, new, 0])
            elif self.regions and self.regions[-1][0] == tag:
                self.regions[-1][3] += 1

    def handle_startendtag(self, tag, attrs):
        if tag == "br" or tag == "hr":
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.hidden:
            if tag == self.hidden:
                self.hidden = ""
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self.block, self.links = None, 0
            for place in range(len(self.regions) - 1, -1, -1):
                if self.regions[place][0] == tag:
                    if self.regions[place][3]:
                        self.regions[place][3] -= 1
                        del self.regions[place + 1 :]
                    else:
                        del self.regions[place:]
                    break

    def handle_data(self, data):
        if self.hidden or self.block is None and data.isspace():
            return
        if self.block is None:
            _, number, kind, _ = self.regions[-1] if self.regions else ("", 0, "page", 0)
            self.block = Block(number, kind)
            self.blocks.append(self.block)
        self.block.pieces.append(data)
        if self.links:
            self.block.linked += len(data.strip())


def settle(blocks: list[Block]) -> None:
    """Say what the doubtful regions are, by their text outside links."""
    outside, inside = 0, {}
    for block in blocks:
        if block.kind in DOUBTFUL:
            region = block.region, block.kind
            inside[region] = inside.get(region, 0) + len(block.text) - block.linked
        elif block.kind in ("page", "article"):
            outside += len(block.text) - block.linked
    largest = max(inside, key=inside.get, default=None)
    weighty = largest[1] if largest and inside[largest] > outside else None
    for block in blocks:
        if block.kind in DOUBTFUL:
            block.kind = DOUBTFUL[block.kind] if block.kind == weighty else "aside"


def find_link_lists(blocks: list[Block]) -> None:
    """Mark blocks of links.  An article's title or a short paragraph may be a link, so there it takes a row of them."""
    run: list[Block] = []
    for block in [*blocks, Block(-1, "page")]:
        linked = bool(block.text) and block.linked >= LINKED * len(block.text)
        if run and not (linked and block.region == run[0].region):
            for member in run:
                member.link_list = member.kind != "article" or len(run) >= LINK_LIST
            run = []
        if linked:
            run.append(block)


def decide(block: Block, has_article: bool, covered: bool) -> bool | None:
    """First pass: whether a block is main text; None if it stays open.

    ``covered`` says that the page is in a language with known stop words.
    """
    if block.kind in ("aside", "named") or has_article and block.kind != "article":
        return False
    if block.link_list:
        return False
    if len(block.text) < SHORT:
        return None
    share = stop_words(block.text)
    if share >= DENSE:
        return True
    if block.kind == "article" or len(block.text) < LONG:
        return None
    return not covered or share >= SPARSE or bool(_SENTENCE.search(block.text) or _FOREIGN.search(block.text))


def stop_words(text: str) -> float:
    """The share of stop words among the words of a text."""
    words = _WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) / max(len(words), 1)


def inherit(blocks: list[Block]) -> None:
    """Second pass: open blocks take the label of the nearest decided block of their region.

    The earlier label wins over an equally near one only if it is good, as
    does the later one.  A region without decided blocks is text if it is an
    article.
    """
    before: list[tuple[int, bool] | None] = []
    last: dict[int, tuple[int, bool]] = {}
    for place, block in enumerate(blocks):
        before.append(last.get(block.region))
        if block.good is not None:
            last[block.region] = place, block.good
    last = {}
    for place in range(len(blocks) - 1, -1, -1):
        block = blocks[place]
        if block.good is not None:
            last[block.region] = place, block.good
            continue
        near = [(abs(place - at), not good) for at, good in filter(None, (before[place], last.get(block.region)))]
        block.good = not min(near)[1] if near else block.kind == "article"


def main_text(html: str | None) -> str:
    """The main text of a page: its good blocks, white space made single, joined by empty lines."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    blocks = []
    for block in parser.blocks:
        block.text = " ".join("".join(block.pieces).split())
        if block.text:
            blocks.append(block)
    settle(blocks)
    find_link_lists(blocks)
    has_article = any(b.kind == "article" for b in blocks)
    covered = not has_article and stop_words(" ".join(b.text for b in blocks if b.kind == "page")) >= COVERED
    for block in blocks:
        block.good = decide(block, has_article, covered)
    inherit(blocks)
    return "\n\n".join(b.text for b in blocks if b.good)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of the column ``html``, to each page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "html"):
            yield replaced(batch, text=[main_text(html) for html in batch.column("html").to_pylist()])

    pages = pages.withColumn("text", F.lit(None).cast("string"))
    return map_batches(pages, extract, pages.schema)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars (its code points)."""
    pages = extract_text(table(spark, base_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))

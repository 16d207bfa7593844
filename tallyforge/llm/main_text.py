"""Main text extraction from web pages using two-pass block classification, based on Pomikálek (2011)."""

import html
import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, IntEnum, auto
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyforge.llm.frames import map_text_column

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we with
    au aux avec ce dans de des du elle en est et il la le les ne nous ou par pas pour que qui se sur un une
    auch auf das dem den der die ein eine es für im ist mit nicht sich sie und von war zu
    al como con del el las lo los más no para pero por su una y
    """.split())

# Block-level elements, void elements, and elements implicitly closed by a sibling with the same tag.
BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table td th tr ul
    """.split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SIBLING_TAGS = frozenset("a dd dt li option td th tr".split())

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    responses share side sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Boilerplate markers that can also appear on an article wrapper, e.g. class="sidebar-right" or a page-wide form.
LAYOUT_WORDS = frozenset(
    "ad ads aside comments form menu nav share side sidebar social widget".split()
)

MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
# Numeric character references that are outside the Unicode range or may be too long for Python to convert to int.
OVERSIZED_CHAR_REF = re.compile(r"&#(?:0*+[0-9]{8,}|[0-9]{100,});?")
# A class such as has-sidebar or tag-social describes the page or its topic, not the element.
MODIFIER_CLASS_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")


class Zone(IntEnum):
    """Page region inferred from the enclosing markup. ``FURNITURE`` denotes boilerplate."""

    FURNITURE = auto()
    UNMARKED = auto()
    CONTENT = auto()
    ARTICLE = auto()


class BlockLabel(Enum):
    GOOD = auto()
    NEARLY_GOOD = auto()
    AMBIGUOUS = auto()
    BAD = auto()


class Element(NamedTuple):
    """An open element. ``block`` is the nearest block-level tag; ``container`` is the ID of that block's parent."""

    tag: str
    position: int
    zone: Zone
    block: str
    box: int
    container: int


class TextBlock(NamedTuple):
    text: str
    link_density: float
    element: Element


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths and link density are measured in characters, stop-word density in words."""

    short: int = 70
    long: int = 200
    few_stop_words: float = 0.08
    many_stop_words: float = 0.16
    link_density: float = 0.35
    link_density_in_article: float = 0.7
    stop_words: Collection[str] = STOP_WORDS

    def classify(self, block: TextBlock, main_zone: Zone) -> BlockLabel:
        """Classify a block without context. Inside a marked article, only link density can make it ``BAD``."""
        is_marked = main_zone > Zone.UNMARKED
        too_many_links = block.link_density > (
            self.link_density_in_article if is_marked else self.link_density
        )
        if (
            block.element.zone < main_zone
            or too_many_links
            or ("©" in block.text and not is_marked)
        ):
            return BlockLabel.BAD
        if len(block.text) < self.short:
            return BlockLabel.AMBIGUOUS
        words = block.text.lower().replace(",", " ").replace(".", " ").split()
        density = sum(map(self.stop_words.__contains__, words)) / max(len(words), 1)
        if density < self.few_stop_words:
            return (
                BlockLabel.BAD
                if len(block.text) > self.long and not is_marked
                else BlockLabel.AMBIGUOUS
            )
        return (
            BlockLabel.GOOD
            if len(block.text) > self.long and density >= self.many_stop_words
            else BlockLabel.NEARLY_GOOD
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add the main ``text`` extracted from ``html``, and its length in code points as ``n_chars``.

    The first pass classifies each block by length, stop-word density, link density and enclosing markup. The second
    resolves undecided blocks from their nearest good or bad neighbours. Good blocks are joined with newlines in page
    order, with character references decoded and whitespace collapsed. If the result is empty because a wrapper
    around the title was classified as boilerplate, extraction is retried ignoring that wrapper's layout markers.

    Pages have no length or depth limit, malformed markup is parsed on a best-effort basis, and null or empty pages
    yield an empty string. Each input row yields one output row, including duplicates, and there is no shuffle. Other
    columns are preserved, nulls included, unless an added one overwrites them.
    """

    def extract_batch(sources: list[bytes]) -> Sequence[Sequence]:
        texts = [
            _extract_page_text(source.decode("utf-8-sig", "replace"), rules)
            for source in sources
        ]
        return texts, list(map(len, texts))

    return map_text_column(
        pages, "html", "text string, n_chars bigint", lambda: extract_batch
    )


def _extract_page_text(source: str, rules: BlockRules) -> str:
    segmenter = _Segmenter()
    text = "\n".join(_select_content_blocks(segmenter.split(source), rules))
    if text or not segmenter.hiding_title:
        return text
    return "\n".join(
        _select_content_blocks(
            _Segmenter(wrappers=segmenter.hiding_title).split(source), rules
        )
    )


def _select_content_blocks(blocks: list[TextBlock], rules: BlockRules) -> Iterator[str]:
    main_zone = _find_main_zone(blocks)
    # The boundaries of a marked article count as good neighbours, while page boundaries count as bad ones.
    boundary_label = BlockLabel.GOOD if main_zone > Zone.UNMARKED else BlockLabel.BAD
    for _, group in groupby(blocks, lambda block: block.element.zone >= main_zone):
        group = list(group)
        labels = [rules.classify(block, main_zone) for block in group]
        yield from (
            block.text
            for block, keep in zip(
                group, _classify_by_context(group, labels, boundary_label)
            )
            if keep
        )


def _find_main_zone(blocks: Sequence[TextBlock]) -> Zone:
    """Return the most specific zone containing the title or over 20% of the non-link text, to exclude teasers."""
    chars_by_zone = Counter()
    for block in blocks:
        chars_by_zone[block.element.zone] += len(block.text) * (1 - block.link_density)
    title_zones = {
        block.element.zone for block in blocks if block.element.block == "h1"
    }
    for zone in (Zone.ARTICLE, Zone.CONTENT):
        if zone in title_zones or 5 * chars_by_zone[zone] > chars_by_zone.total():
            return zone
    return Zone.UNMARKED


def _classify_by_context(
    blocks: list[TextBlock], labels: list[BlockLabel], boundary_label: BlockLabel
) -> Iterator[bool]:
    """Yield whether to keep each block, based on the nearest good or bad block on either side."""
    if BlockLabel.GOOD not in labels:
        labels = [
            BlockLabel.GOOD if label is BlockLabel.NEARLY_GOOD else label
            for label in labels
        ]

    def forward_fill_labels(
        pairs: Iterable[tuple[TextBlock, BlockLabel]],
    ) -> Iterator[tuple[BlockLabel, int | None]]:
        last = boundary_label, None
        for block, label in pairs:
            last = (
                (label, block.element.container)
                if label in (BlockLabel.GOOD, BlockLabel.BAD)
                else last
            )
            yield last

    pairs = list(zip(blocks, labels))
    backfilled = list(forward_fill_labels(reversed(pairs)))[::-1]
    for (block, label), before, after in zip(
        pairs, forward_fill_labels(pairs), backfilled
    ):
        if before[0] is after[0]:
            yield before[0] is BlockLabel.GOOD
        else:
            # A block between a good and a bad neighbour is kept only if another signal suggests it is content.
            is_heading = (
                after[0] is BlockLabel.GOOD
                and re.fullmatch(r"h\d", block.element.block) is not None
            )
            is_sibling = (BlockLabel.GOOD, block.element.container) in (before, after)
            yield boundary_label is BlockLabel.GOOD or label is BlockLabel.NEARLY_GOOD or is_heading or is_sibling


class _Segmenter:
    """Splits a page into text blocks in a single pass over its tags, skipping text in boilerplate elements.

    ``hiding_title`` collects the start offsets of boilerplate elements enclosing an ``h1``. Layout markers are ignored
    on elements whose offset is in ``wrappers`` if they are forms, or generic containers whose class, id or role also
    contains a non-boilerplate word.
    """

    def __init__(self, wrappers: Collection[int] = ()) -> None:
        self._stack = [Element("", -1, Zone.UNMARKED, "", 0, 0)]
        self._open = Counter()
        self._blocks = []
        self._parts = []
        self._linked = 0
        self._wrappers = wrappers
        self.hiding_title = set()

    def split(self, source: str) -> list[TextBlock]:
        cursor, after_break = 0, False
        for match in MARKUP_PATTERN.finditer(source):
            text = source[cursor : match.start()]
            tag = (match["tag"] or "").lower()
            cursor = match.end()
            self._add(text)
            if tag in BLOCK_TAGS or (tag == "br" and after_break and not text.strip()):
                self._finish_block()
            if after_break := tag == "br":
                self._add(" ")
            elif match["end"]:
                self._close(tag)
            elif (
                tag
                and tag not in VOID_TAGS
                and not re.search(r"""(?:^|[\s"'])/$""", match["attributes"][-2:])
            ):
                self._start(tag, match["attributes"], match.start())
        self._add(source[cursor:])
        self._finish_block()
        return self._blocks

    def _add(self, text: str) -> None:
        if text and self._stack[-1].zone is not Zone.FURNITURE:
            self._parts.append(
                html.unescape(OVERSIZED_CHAR_REF.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._linked += (
                len(" ".join(self._parts[-1].split())) if self._open["a"] else 0
            )

    def _finish_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = next(
                ancestor
                for ancestor in reversed(self._stack)
                if ancestor.zone is not Zone.FURNITURE
            )
            self._blocks.append(TextBlock(text, self._linked / len(text), element))
        self._parts, self._linked = [], 0

    def _start(self, tag: str, attributes: str, position: int) -> None:
        if tag in BLOCK_TAGS:
            self._close("p")
        if tag in SIBLING_TAGS and tag in (self._stack[-1].tag, self._stack[-1].block):
            self._close(tag)
        parent = self._stack[-1]
        block_context = (
            (tag, position + 1, parent.box)
            if tag in BLOCK_TAGS
            else (parent.block, parent.box, parent.container)
        )
        zone = _classify_zone(
            tag, attributes, parent.zone, wraps_title=position in self._wrappers
        )
        self._stack.append(Element(tag, position, zone, *block_context))
        self._open[tag] += 1
        if tag == "h1":
            for element in reversed(self._stack):
                if (
                    element.zone is not Zone.FURNITURE
                    or element.position in self.hiding_title
                ):
                    break
                self.hiding_title.add(element.position)

    def _close(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > max(remaining, 0):
            self._open[self._stack.pop().tag] -= 1


def _classify_zone(
    tag: str, attributes: str, parent_zone: Zone, wraps_title: bool
) -> Zone:
    attr_pairs = ATTRIBUTE_PATTERN.findall(attributes)
    attrs = {
        name.lower(): CAMEL_CASE_BOUNDARY.sub("-", value.strip("\"'")).lower()
        for name, value in attr_pairs
    }
    if tag == "main" or attrs.get("role") == "main":
        return max(parent_zone, Zone.CONTENT)
    if parent_zone is Zone.FURNITURE or tag in ("html", "body"):
        return parent_zone

    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    words = {
        word
        for name in names
        if not MODIFIER_CLASS_PATTERN.search(name)
        for word in re.findall("[a-z]+", name)
    }
    # Unlike a page header, an article header contains the title and is not boilerplate.
    markers = (words & BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS) - (
        {"header"} if parent_zone is Zone.ARTICLE else set()
    )
    if wraps_title and (
        tag == "form" or (tag not in BOILERPLATE_TAGS and words - BOILERPLATE_WORDS)
    ):
        markers -= LAYOUT_WORDS
    if (
        markers
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    ):
        return Zone.FURNITURE
    if tag == "article":
        return Zone.ARTICLE
    return (
        max(parent_zone, Zone.CONTENT)
        if tag in BLOCK_TAGS and words & CONTENT_WORDS
        else parent_zone
    )

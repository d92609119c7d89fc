"""Parse HTML into blocks of visible text, each classified by its markup."""

import re
import zlib
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


class Zone(IntEnum):
    """Page region inferred from markup, ordered from least to most likely to be article content."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3
    HEADLINE = 4


class Block(NamedTuple):
    """A block of visible text.

    `slot` is a hash of the DOM path, shared by blocks at the same position in a template.

    `suspect` identifies the nearest ancestor whose name alone suggests boilerplate, or is 0 if
    there is none. Such an element may still contain the article.
    """

    text: str
    slot: int
    zone: int
    suspect: int


# HTML tags grouped by how they are rendered.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_PROSE_TAGS = set("blockquote br dd dl dt h1 h2 h3 h4 h5 h6 hr li ol p pre ul".split())
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "address article body caption center details div fieldset figcaption figure form main "
    "section summary table td th tr".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS
_NAMED_BLOCK_TAGS = _CONTAINER_TAGS | set("dl li ol p ul".split())
_IMPLICITLY_CLOSED_TAGS = set("dd dt li td th tr".split())

# A class, id or role is classified by its last word, ignoring words that only describe layout.
# For example, "share-buttons" indicates boilerplate but "share-price" does not.
_COMMENT_WORDS = set("comment comments replies reply".split())
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related share sidebar signup social sponsor sponsored subscribe "
    "widget".split()
)
_LAYOUT_WORDS = set(
    "area articles bar block body bottom box button buttons container content form icons inner "
    "item items left link links list outer panel posts right section slot stories text thread "
    "tools top unit wrap wrapper".split()
)
_ARTICLE_NAME_RE = re.compile(
    r"article|(article|entry|post|story)[-_]*(body|content|text)"
)
_STATE_NAME_RE = re.compile(r"(category|has|is|no|tag|with)[-_]")
_HOMEPAGE_URL_RE = re.compile(r"((https?:)?//[^/]*)?/?(index\.\w+)?")
_COMMENTS_HEADING_RE = re.compile(
    r"(?i)(\d+ |reader )?(comments|replies|responses)( \(\d+\))?:?"
)


def parse_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Unlike browsers, the standard library parser fails on unknown marked sections.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _Element(NamedTuple):
    tag: str
    block: str
    slot: int
    zone: Zone
    suspect: int
    unseen: bool


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_Element("", "", 0, Zone.UNMARKED, 0, False)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_chars = self._n_suspects = 0
        self._link = ""

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            block_tag = self._stack[-1].block
            if tag != "br" and (
                block_tag == "p"
                or (block_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS)
            ):
                self.handle_endtag(block_tag)
        if tag in _VOID_TAGS:
            return
        parent = self._stack[-1]
        attributes = {name: (value or "").lower() for name, value in attrs}
        slot = parent.slot
        if tag in _CONTAINER_TAGS and tag != "body":
            selector = re.sub(
                r"\d+",
                "",
                f"{tag}.{attributes.get('class', '')}#{attributes.get('id', '')}",
            )
            slot = zlib.crc32(selector.encode(), slot)
        hidden_by_attr = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        is_hidden = parent.unseen or hidden_by_attr or tag in _HIDDEN_TAGS
        block_tag = tag if tag in _BLOCK_TAGS else parent.block
        zone, is_suspect = _classify_element(tag, attributes, parent.zone)
        self._n_suspects += is_suspect
        suspect_id = (
            self._n_suspects
            if is_suspect
            else 0 if _is_main(tag, attributes) else parent.suspect
        )
        self._stack.append(_Element(tag, block_tag, slot, zone, suspect_id, is_hidden))
        self._link = attributes.get("href", "") if tag == "a" else self._link
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            self._open[self._stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.unseen or not (self._pieces or data.strip()):
            return
        if not self._pieces or element.zone != self._owner.zone:
            self.end_block()
            self._owner = element
        self._pieces.append(data)
        self._linked_chars += len(data) if self._open["a"] else 0

    def end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        _, block_tag, slot, zone, suspect_id, _ = self._owner
        # A headline may link to its own article, whereas the site's name links to the home page.
        allow_links = zone == Zone.ARTICLE or (
            block_tag == "h1" and not _HOMEPAGE_URL_RE.fullmatch(self._link)
        )
        if self._linked_chars > 0.7 * len(text) and not allow_links:
            zone = Zone.FURNITURE
        elif block_tag in ("h2", "h3", "h4") and _COMMENTS_HEADING_RE.fullmatch(text):
            zone = Zone.FURNITURE
            self._stack = [
                elem._replace(zone=zone) if elem.slot == slot else elem
                for elem in self._stack
            ]
        elif block_tag == "h1" and zone != Zone.FURNITURE:
            zone = Zone.HEADLINE
        self.blocks.append(
            Block(text, 2 * slot + (block_tag in _PROSE_TAGS), int(zone), suspect_id)
        )
        self._pieces, self._linked_chars = [], 0


def _is_main(tag: str, attributes: dict[str, str]) -> bool:
    return tag == "main" or attributes.get("role") == "main"


def _classify_element(
    tag: str, attributes: dict[str, str], parent_zone: Zone
) -> tuple[Zone, bool]:
    """Return an element's zone and whether it is suspected boilerplate.

    Forms are only flagged as suspect because some sites wrap the whole page in one.
    """
    if _is_main(tag, attributes):
        return max(parent_zone, Zone.MAIN), False
    if parent_zone == Zone.FURNITURE or tag in ("html", "body"):
        return parent_zone, False
    raw_names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "itemprop", "role")
    ).split()
    names = [name for name in raw_names if not _STATE_NAME_RE.match(name)]
    keywords = (
        set(map(_extract_name_keyword, names)) if tag in _NAMED_BLOCK_TAGS else set()
    )
    # A header inside the main content contains the article's title, not the site's.
    exempt = {"header"} if parent_zone >= Zone.MAIN else set()
    if tag in _BOILERPLATE_TAGS - exempt or keywords & _COMMENT_WORDS:
        return Zone.FURNITURE, False
    zone = (
        Zone.ARTICLE
        if any(map(_ARTICLE_NAME_RE.fullmatch, [tag, *names]))
        else parent_zone
    )
    return zone, tag == "form" or bool(keywords - exempt & _BOILERPLATE_WORDS)


def _extract_name_keyword(name: str) -> str:
    words = [word for word in re.findall("[a-z]+", name) if word not in _LAYOUT_WORDS]
    return words[-1] if words else ""

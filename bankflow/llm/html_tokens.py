"""Tokenize possibly malformed HTML into a balanced stream of block-level tags and text blocks.

Inline markup is flattened into the text. Scripts, styles, comments, form controls and hidden inline elements are
dropped. A start tag keeps only what is stable across a template: its name and its class, id and role words.
"""

import html
import re
from collections import defaultdict
from typing import NamedTuple

# Elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
# Inline elements whose text is not content, and void elements, which have no end tag.
_IGNORED_TAGS = frozenset(
    "audio button canvas label legend object select svg video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Start tag -> (open elements it implicitly closes, ancestors that bound the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
}
# Tags and class, id or role words that commonly mark boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer discussion foot footer gdpr header hidden "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
# Class names that describe the page's layout or topic rather than the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ARTICLE_TAGS = HEADINGS | {"article", "main", "p"}
# Deeper elements still split text blocks, but emit tags only if they mark boilerplate or article content.
MAX_DEPTH = 60

_ATTRIBUTE_LIST_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?"
    r"|[!?][^>]*>?)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z][a-z])")
_NAME_PART_PATTERN = re.compile(r"[a-z][a-z_-]*(?:\d[a-z_-]*)?")


class StartTag(NamedTuple):
    tag: str
    names: str


class TextToken(NamedTuple):
    text: str
    link_chars: int


# None closes the innermost open element.
Token = StartTag | TextToken | None


def _extract_attribute_words(attributes: str) -> str:
    """Return the class, id and role words with serial numbers stripped, plus "hidden" if the element is hidden."""
    normalized = _CAMEL_CASE_BOUNDARY_PATTERN.sub("-", attributes).lower()
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(normalized)
    }
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    classes = re.sub(r"[-_]\d+|\d\d+", "", attrs.get("class", ""))
    element_id = re.sub(r"\d+", "", attrs.get("id", ""))
    return " ".join(
        _NAME_PART_PATTERN.findall(
            f"{classes} {element_id} {attrs.get('role', '')} {'hidden' if is_hidden else ''}"
        )
    )


def find_boilerplate_markers(tag: str, attribute_words: str) -> set[str]:
    """Return the tag and attribute words that mark an element as boilerplate, ignoring "header" on headings."""
    markers = (
        set(re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", attribute_words)))
        & _BOILERPLATE_WORDS
    )
    return (
        markers - {"header"}
        if tag in HEADINGS
        else markers | ({tag} & _BOILERPLATE_TAGS)
    )


class _HtmlTokenizer:
    def __init__(self):
        self.tokens: list[Token] = []
        self._open: list[str] = []
        self._depths: dict[str, list[int]] = defaultdict(lambda: [-1])
        # Open elements beyond MAX_DEPTH that emitted a tag, as (depth, own and inherited markers).
        self._deep: list[tuple[int, set[str]]] = []
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._silenced: list[str] = []

    def text(self, raw_text: str) -> None:
        if raw_text and not self._silenced:
            self._pieces.append(fragment := html.unescape(raw_text))
            self._link_chars += len(fragment.strip()) if self._in_link else 0

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.tokens.append(TextToken(text, min(self._link_chars, len(text))))
        self._pieces, self._link_chars, self._silenced = [], 0, []

    def close_to(self, depth: int) -> None:
        self._end_text()
        self._in_link &= depth == len(self._open)
        while len(self._open) > depth:
            closed_depth = self._depths[self._open.pop()].pop()
            if self._deep and self._deep[-1][0] == closed_depth:
                self._deep.pop()
            elif closed_depth >= MAX_DEPTH:
                continue
            self.tokens.append(None)

    def _depth_of(self, target_tags: set[str], boundary_tags: set[str]) -> int:
        """Return the depth of the innermost open target element in scope, or the current depth if there is none."""
        depth = max([self._depths[tag][-1] for tag in target_tags | boundary_tags])
        return (
            depth
            if depth >= 0 and self._open[depth] in target_tags
            else len(self._open)
        )

    def _enter(self, element: StartTag) -> None:
        """Open an element. To bound nesting, very deeply nested marked elements emit a tag only for a new marker."""
        depth = len(self._open)
        self._open.append(element.tag)
        self._depths[element.tag].append(depth)
        if depth >= MAX_DEPTH:
            markers = find_boilerplate_markers(*element) | (
                {element.tag} & _ARTICLE_TAGS
            )
            inherited_markers = self._deep[-1][1] if self._deep else set()
            if not markers or (
                len(self._deep) >= MAX_DEPTH and markers <= inherited_markers
            ):
                return
            self._deep.append((depth, markers | inherited_markers))
        self.tokens.append(element)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "hr":
            depth = (
                self._depth_of(*_IMPLIED_END_TAGS[tag])
                if tag in _IMPLIED_END_TAGS
                else len(self._open)
            )
            self.close_to(depth - (self._open[depth - 1 : depth] == ["p"]))
            if tag != "hr":
                self._enter(
                    StartTag(tag, attributes and _extract_attribute_words(attributes))
                )
        elif tag == "br":
            self._line_break()
        elif (
            tag not in _VOID_TAGS
            and not attributes.endswith("/")
            and self._silences(tag, attributes)
        ):
            self._silenced.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def _silences(self, tag: str, attributes: str) -> bool:
        if self._silenced:
            return tag == self._silenced[0]
        may_be_hidden = "hidden" in attributes or "none" in attributes
        return tag in _IGNORED_TAGS or (
            may_be_hidden and "hidden" in _extract_attribute_words(attributes).split()
        )

    def _line_break(self) -> None:
        """Treat a single line break as whitespace, and end the text block on two consecutive breaks."""
        tail = "".join(self._pieces[-2:])
        if "\v" in tail[len(tail.rstrip()) :]:
            self._end_text()
        self._pieces.append("\v")

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close_to(self._depth_of({tag}, set()))
        elif self._silenced[:1] == [tag]:
            self._silenced.pop()
        elif tag == "a":
            self._in_link = False


def tokenize(page: str) -> list[Token]:
    tokenizer, offset = _HtmlTokenizer(), 0
    for markup in _MARKUP_PATTERN.finditer(page):
        tokenizer.text(page[offset : markup.start()])
        offset = markup.end()
        if markup["end"]:
            tokenizer.end(markup["name"].lower())
        elif markup["name"]:
            tokenizer.start(markup["name"].lower(), markup["attributes"])
    tokenizer.text(page[offset:])
    tokenizer.close_to(0)
    return tokenizer.tokens

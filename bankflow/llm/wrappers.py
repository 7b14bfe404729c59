"""Wrapper induction: infer a site's page template as a union-free regular expression.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large Web Sites" (2001).
The first page is the initial wrapper, and each subsequent page is aligned with it. Text blocks become slots. On a tag
mismatch, the wrapper is generalised to a repeated group if either side repeats the terms just matched, and otherwise
to an optional group over the shortest span that realigns the two sides.

Slots store the text aligned with them, so inferring a wrapper also extracts every page's data.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from bankflow.llm.html_tokens import StartTag, Token

SLOT, LINK_SLOT, GROUP = "#text", "#link", "#group"
# Prose elements match regardless of their content and may repeat freely.
PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd".split())
# Maximum terms in a repeated pattern, and how many terms to look ahead for the end of an optional group.
LONGEST_REPEAT, LOOKAHEAD = 4, 64


class TextBlock(NamedTuple):
    """A block of text with its page index and its token position within that page."""

    page: int
    place: int
    text: str


@dataclass(eq=False, slots=True)
class Term:
    """A wrapper node: an element with a ``body`` of terms, an untagged group of terms, or a slot with ``values``."""

    tag: str
    names: str = ""
    body: list["Term"] = field(default_factory=list)
    values: list[TextBlock] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    instances: int = 1

    def __str__(self) -> str:
        inner = " ".join(map(str, self.body))
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        if self.values:
            return self.tag + quantifier
        rendered = (
            inner
            if self.tag == GROUP
            else f"<{f'{self.tag} {self.names}'.strip()}>{inner}</{self.tag}>"
        )
        return f"({rendered}){quantifier}" if quantifier else rendered

    def children(self) -> Iterator["Term"]:
        """Yield the direct child elements and slots, flattening any groups."""
        for term in self.body:
            yield from term.children() if term.tag == GROUP else (term,)

    def all_values(self) -> Iterator[TextBlock]:
        yield from self.values
        for term in self.body:
            yield from term.all_values()


def _tokens_to_terms(tokens: Iterable[Token], page_index: int) -> list[Term]:
    """Convert a page's tokens to an expression that matches only that page's tag structure."""
    stack = [Term(GROUP)]
    for position, token in enumerate(tokens):
        if token is None:
            if not stack.pop().body:
                stack[-1].body.pop()
        elif isinstance(token, StartTag):
            stack[-1].body.append(element := Term(*token))
            stack.append(element)
        else:
            slot_type = LINK_SLOT if token.link_chars > 0.6 * len(token.text) else SLOT
            stack[-1].body.append(
                Term(slot_type, values=[TextBlock(page_index, position, token.text)])
            )
    return stack[0].body


def _matches(one: Term, other: Term) -> bool:
    """Check that tags and names match. Unnamed containers must also share the first child label or any two."""
    if one.tag != other.tag or one.names != other.names or one.tag == GROUP:
        return False
    if one.names or one.values or one.tag in PROSE_TAGS:
        return True
    labels, other_labels = (
        [(child.tag, child.names) for child in term.children()] for term in (one, other)
    )
    return labels[0] == other_labels[0] or len({*labels} & {*other_labels}) > 1


def _matches_at(pattern: Sequence[Term], terms: Sequence[Term], start: int) -> bool:
    return start + len(pattern) <= len(terms) and all(
        map(_matches, pattern, terms[start : start + len(pattern)])
    )


def _members(term: Term) -> Sequence[Term]:
    return term.body if term.tag == GROUP else (term,)


def _generalize_pattern(
    pattern: Sequence[Term], terms: Sequence[Term], start: int
) -> int:
    """Merge the matching terms at ``start`` into the pattern in place and return the index after them."""
    for term, other in zip(pattern, terms[start : start + len(pattern)]):
        term.values += other.values
        term.instances += other.instances
        term.optional |= other.optional
        term.repeated |= other.repeated
        if other.body:
            term.body = _align(term.body, other.body)
    return start + len(pattern)


def _merge_trailing_repeat(
    aligned: list[Term], terms: Sequence[Term], start: int
) -> int:
    """Merge terms that repeat a suffix of ``aligned`` into a repeated group. Return the next unconsumed index."""
    for length in range(1, min(LONGEST_REPEAT, len(aligned), len(terms) - start) + 1):
        pattern = _members(aligned[-1]) if length == 1 else aligned[-length:]
        if _matches_at(pattern, terms, start):
            if length > 1:
                aligned[-length:] = [Term(GROUP, body=pattern)]
            aligned[-1].repeated = True
            return _generalize_pattern(pattern, terms, start)
    return start


def _find_skip_lengths(
    wrapper: Sequence[Term], wrapper_pos: int, sample: Sequence[Term], sample_pos: int
) -> tuple[int, int]:
    """Return the (wrapper, sample) skip counts that realign the two, using the shortest skip on one side only."""
    for skip in range(
        1, min(LOOKAHEAD, max(len(wrapper) - wrapper_pos, len(sample) - sample_pos))
    ):
        if wrapper_pos + skip < len(wrapper) and _matches_at(
            _members(wrapper[wrapper_pos + skip]), sample, sample_pos
        ):
            return skip, 0
        if wrapper_pos < len(wrapper) and _matches_at(
            _members(wrapper[wrapper_pos]), sample, sample_pos + skip
        ):
            return 0, skip
    return (0, 1) if sample_pos < len(sample) else (len(wrapper) - wrapper_pos, 0)


def _align(wrapper: Sequence[Term], sample: Sequence[Term]) -> list[Term]:
    """Merge two term sequences into one that matches everything either of them matches."""
    aligned, wrapper_pos, sample_pos = [], 0, 0
    while wrapper_pos < len(wrapper) or sample_pos < len(sample):
        if wrapper_pos < len(wrapper) and _matches_at(
            _members(wrapper[wrapper_pos]), sample, sample_pos
        ):
            sample_pos = _generalize_pattern(
                _members(wrapper[wrapper_pos]), sample, sample_pos
            )
            aligned.append(wrapper[wrapper_pos])
            wrapper_pos += 1
        elif (
            next_pos := _merge_trailing_repeat(aligned, sample, sample_pos)
        ) > sample_pos:
            sample_pos = next_pos
        elif (
            next_pos := _merge_trailing_repeat(aligned, wrapper, wrapper_pos)
        ) > wrapper_pos:
            wrapper_pos = next_pos
        else:
            wrapper_skip, sample_skip = _find_skip_lengths(
                wrapper, wrapper_pos, sample, sample_pos
            )
            for term in (
                *wrapper[wrapper_pos : wrapper_pos + wrapper_skip],
                *sample[sample_pos : sample_pos + sample_skip],
            ):
                term.optional = True
                aligned.append(term)
            wrapper_pos = wrapper_pos + wrapper_skip
            sample_pos = sample_pos + sample_skip
    return aligned


def infer_wrapper(pages: Iterable[Iterable[Token]]) -> Term:
    """Infer a wrapper from the pages' token streams. Each text block is assigned to exactly one slot."""
    wrapper = Term(GROUP, instances=0)
    for page_index, tokens in enumerate(pages):
        terms = _tokens_to_terms(tokens, page_index)
        wrapper.body = _align(wrapper.body, terms) if page_index else terms
        wrapper.instances += 1
    return wrapper

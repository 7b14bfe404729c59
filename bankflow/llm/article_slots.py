"""Identify the slots of a site's wrapper that contain article text.

The *body* is the element that directly contains the most prose that varies between pages. An article consists of the
body plus adjacent prose and the headline, excluding boilerplate: elements flagged by tag or name, link-heavy elements,
text repeated across many pages, and record lists such as comments. Statistics are aggregated over the whole wrapper, so
a short article is located from the position of the articles on the site's other pages.
"""

from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Iterator, Mapping
from functools import cached_property

from bankflow.llm.html_tokens import HEADINGS, find_boilerplate_markers
from bankflow.llm.wrappers import LINK_SLOT, PROSE_TAGS, SLOT, Term, TextBlock

_TITLE_TAGS = ("h1", "h2", "h3")
_CONTAINER_TAGS = frozenset(
    "ul ol dl table thead tbody tfoot tr td th caption figure figcaption hgroup".split()
)
# Given at least FEWEST_STORIES distinct stories, an element is part of the template if more than RECURRING_SHARE of its
# text recurs across them. A plain paragraph qualifies only if it appears in at least TEMPLATE_SHARE of the stories.
FEWEST_STORIES = 3
RECURRING_SHARE = 0.7
TEMPLATE_SHARE = 0.8
# The weight of recurring text when scoring body candidates, and the length limit for a record's label.
RECURRING_WEIGHT, LABEL_CHARS = 0.05, 48
# Score multipliers for a body candidate inside an article element, next to a headline, or inside a record list.
IN_ARTICLE, BY_HEADLINE, IN_RECORDS = 3, 2, 1 / 4
# An element outside the article on other pages becomes a page's body only with this many times its mean text on those.
DOMINANCE_RATIO = 3


class _Part:
    """A wrapper term with statistics over all the text aligned to it.

    ``chars`` counts all characters, ``linked`` those in links and ``recurring`` those repeated in other stories.
    ``content`` counts non-link characters, with recurring text down-weighted.
    """

    def __init__(
        self, term: Term, story_freqs: Mapping[str, int], parent: "_Part | None" = None
    ):
        self.term = term
        self.tag = term.tag
        self.parent = parent
        self.parts = [_Part(child, story_freqs, self) for child in term.children()]
        own_chars = sum(len(block.text) for block in term.values)
        self.chars = own_chars + sum(part.chars for part in self.parts)
        self.linked = own_chars * (term.tag == LINK_SLOT) + sum(
            part.linked for part in self.parts
        )
        recurring_chars = sum(
            len(block.text) for block in term.values if story_freqs[block.text] > 1
        )
        self.recurring = recurring_chars + sum(part.recurring for part in self.parts)
        self.content = (own_chars - recurring_chars * (1 - RECURRING_WEIGHT)) * (
            term.tag == SLOT
        )
        self.content += sum(part.content for part in self.parts)
        self.pages = {block.page for block in term.values}.union(
            *(part.pages for part in self.parts)
        )
        self.tags = {term.tag}.union(*(part.tags for part in self.parts))
        self.marks = find_boilerplate_markers(term.tag, term.names)
        self.is_records = self._holds_records()

    def _holds_records(self) -> bool:
        """Return whether this is a record list: repeated containers with a short label, such as a name, then content."""
        signature_counts = Counter(
            (part.tag, part.term.names) for part in self.parts if part._is_record
        )
        return (self._is_record and self.term.repeated) or max(
            signature_counts.values(), default=0
        ) > 1

    @property
    def _is_record(self) -> bool:
        if self.tag not in ("div", "li", "article", "section") or len(self.parts) < 2:
            return False
        first = self.parts[0]
        has_label_markup = bool(first.term.names or first.marks) or (
            self.tag != "li" and first.tag != "p"
        )
        return (
            has_label_markup
            and first.tags.isdisjoint(_TITLE_TAGS)
            and first.chars < LABEL_CHARS * first.term.instances
        )

    @property
    def _is_prose(self) -> bool:
        if self.tag in _CONTAINER_TAGS:
            return "h1" not in self.tags and all(
                part._is_prose for part in self.parts if not part.marks
            )
        return self.tag in PROSE_TAGS or not self.parts

    def _paragraphs(self) -> list["_Part"]:
        """Return the direct child paragraphs. Repeated text-only containers count as paragraphs."""
        signature_counts = Counter((part.tag, part.term.names) for part in self.parts)

        def is_paragraph(part: _Part) -> bool:
            if part.tag in ("table", "tbody", "tr", "td"):
                return False
            is_repeated = (
                part.term.repeated or signature_counts[part.tag, part.term.names] > 1
            )
            return part._is_prose or (
                is_repeated
                and part.tags <= {part.tag, SLOT}
                and not part.parts[0].parts
            )

        return [
            part
            for part in self.parts
            if not part.marks and not part.is_records and is_paragraph(part)
        ]

    def own_prose(self) -> float:
        """Return the content length of the direct child paragraphs, averaged over this element's instances."""
        return sum(part.content for part in self._paragraphs()) / max(
            self.term.instances, 1
        )

    def _unlinked(self) -> Iterator[TextBlock]:
        yield from self.term.values if self.tag == SLOT else ()
        for part in self.parts:
            yield from part._unlinked()

    @cached_property
    def own_values(self) -> list[TextBlock]:
        """The text blocks that ``own_prose`` measures."""
        return [block for part in self._paragraphs() for block in part._unlinked()]

    def way_to_article(self) -> list["_Part"]:
        """Return the path from this element up to the nearest article element, or an empty list if there is none."""
        path = [self]
        while path[-1] and path[-1].tag != "article":
            path.append(path[-1].parent)
        return path if path[-1] else []

    def bodies(
        self, total_content: float, multiplier: float = 1.0
    ) -> Iterator[tuple[float, "_Part"]]:
        """Yield a (score, element) pair for each body candidate.

        Boilerplate markers are ignored on an element that contains a headline or an article and most of the content,
        since it wraps the whole page.
        """
        if self.marks and not (
            self.tags & {"h1", "main", "article"} and 2 * self.content > total_content
        ):
            return
        multiplier *= IN_ARTICLE if self.tag in ("article", "main") else 1
        has_headline = any("h1" in part.tags for part in self.parts)
        yield multiplier * (BY_HEADLINE if has_headline else 1) * self.own_prose(), self
        for part in self.parts:
            if part.parts and part.tag not in PROSE_TAGS:
                yield from part.bodies(
                    total_content,
                    multiplier
                    * (IN_RECORDS if self.is_records or part.is_records else 1),
                )

    def _is_furniture(self, story_count: int) -> bool:
        if (
            self.marks
            or self.is_records
            or any(
                part.is_records and 2 * part.chars > self.chars for part in self.parts
            )
        ):
            return True
        if self.tag in HEADINGS:
            return False
        is_plain = self._is_prose and not self.term.names
        is_template = (
            story_count >= FEWEST_STORIES
            and self.recurring > RECURRING_SHARE * self.chars
        )
        return 2 * self.linked > self.chars or (is_template and not is_plain)

    def values(
        self, story_count: int, exempt_parts: Container["_Part"] = ()
    ) -> Iterator[TextBlock]:
        """Yield this subtree's text blocks, skipping boilerplate. ``exempt_parts`` are never treated as boilerplate."""
        yield from self.term.values
        for part in self.parts:
            if (
                self.tag in HEADINGS
                or part in exempt_parts
                or not part._is_furniture(story_count)
            ):
                yield from part.values(story_count, exempt_parts)
            elif part.marks == {"header"}:
                yield from part._headlines(story_count)

    def _headlines(self, story_count: int) -> Iterator[TextBlock]:
        if self.tag == "h1" and (
            story_count < FEWEST_STORIES or 2 * self.recurring < self.chars
        ):
            yield from self.values(story_count)
        for part in self.parts:
            if "h1" in part.tags and part.marks <= {"header"}:
                yield from part._headlines(story_count)

    def _continues(self, body: "_Part", is_before: bool) -> bool:
        """Return whether this sibling of the body belongs to the article, as a matching element, prose or a lead."""
        parent = body.parent
        if (self.tag, self.term.names) == (body.tag, body.term.names):
            return (
                bool(self.term.names or parent.term.names)
                or self.tag == "section"
                or parent.tag == "main"
            )
        if 2 * self.recurring >= self.chars:
            return False
        if not parent.parent:
            return is_before and self.tag in HEADINGS
        is_lead = (
            is_before
            and parent.parts[0].tag == "h1"
            and all(part.tag == "p" for part in self.parts)
        )
        return self.tag in PROSE_TAGS or is_lead

    def article(self, story_count: int) -> Iterator[TextBlock]:
        """Yield the text blocks of the article whose body is this element."""
        ancestor, path = self, []
        while ancestor and ancestor.tag != "article":
            path.append(ancestor)
            ancestor = ancestor.parent
        if ancestor or not self.parent or self.tag == "td":
            yield from (ancestor or self).values(story_count, path)
            return
        is_before = True
        for part in self.parent.parts:
            is_before &= part is not self
            if part is self or (
                part._continues(self, is_before) and not part._is_furniture(story_count)
            ):
                yield from part.values(story_count)
            elif (
                is_before
                and "h1" not in self.tags
                and (story_count >= FEWEST_STORIES or not part.marks)
            ):
                yield from part._headlines(story_count)


def _select_article_blocks(
    root: _Part, story_freqs: Mapping[str, int], story_count: int
) -> Mapping[int, set[TextBlock]]:
    """Greedily assign pages to the top-scoring body, re-ranking on the remaining pages until none can be assigned."""
    scores = {body: score for score, body in root.bodies(root.content) if score > 0}
    blocks_by_page, unassigned_pages, article_parts = (
        defaultdict(set),
        set(root.pages),
        set(),
    )

    def count_content_by_page(blocks: Iterable[TextBlock]) -> Counter:
        chars_by_page = Counter()
        for block in blocks:
            chars_by_page[block.page] += len(block.text) * (
                RECURRING_WEIGHT if story_freqs[block.text] > 1 else 1
            )
        return chars_by_page

    def score_on_unassigned_pages(body: _Part) -> float:
        if body.pages <= unassigned_pages:
            return scores[body]
        pages = unassigned_pages & body.pages
        own_chars = count_content_by_page(body.own_values)
        return (
            scores[body]
            * (sum(own_chars[page] for page in pages) / len(pages))
            / (own_chars.total() / len(body.pages))
        )

    def get_eligible_pages(body: _Part) -> set[int]:
        pages = unassigned_pages & body.pages
        assigned_pages = body.pages - unassigned_pages
        if len(pages) > len(assigned_pages):
            return pages
        unused_chars = count_content_by_page(
            block
            for block in body.own_values
            if block not in blocks_by_page[block.page]
        )
        baseline = (
            0
            if body in article_parts
            else sum(unused_chars[page] for page in assigned_pages)
            / len(assigned_pages)
        )
        return {
            page for page in pages if unused_chars[page] > DOMINANCE_RATIO * baseline
        }

    while candidates := {
        body: pages
        for body in scores
        if unassigned_pages & body.pages and (pages := get_eligible_pages(body))
    }:
        best_body = max(candidates, key=score_on_unassigned_pages)
        for block in best_body.article(story_count):
            if block.page in candidates[best_body]:
                blocks_by_page[block.page].add(block)
        unassigned_pages -= candidates[best_body]
        article_parts.update(best_body.way_to_article())
    return blocks_by_page


def extract_articles(wrapper: Term) -> list[list[str]]:
    """Return the text blocks of each page's article, in page order.

    Pages that share their longest non-sitewide block are grouped as one story, so that duplicate articles are not
    mistaken for template text. Pages without the top-scoring body fall back to the one containing their prose, if any.
    """
    texts_by_page = defaultdict(set)
    for block in wrapper.all_values():
        texts_by_page[block.page].add(block.text)
    page_freqs = Counter(text for texts in texts_by_page.values() for text in texts)
    texts_by_story = defaultdict(set)
    for texts in texts_by_page.values():
        texts_by_story[
            max(
                texts,
                key=lambda text: (
                    page_freqs[text] < len(texts_by_page),
                    len(text),
                    text,
                ),
            )
        ] |= texts
    story_freqs = Counter(text for texts in texts_by_story.values() for text in texts)
    template_threshold = max(TEMPLATE_SHARE * len(texts_by_story), 2 * FEWEST_STORIES)

    blocks_by_page = _select_article_blocks(
        _Part(wrapper, story_freqs), story_freqs, len(texts_by_story)
    )

    def remove_template_text(blocks: set[TextBlock]) -> list[str]:
        texts = [block.text for block in sorted(blocks)]
        filtered_texts = [
            text for text in texts if story_freqs[text] < template_threshold
        ]
        return (
            filtered_texts
            if 2 * sum(map(len, filtered_texts)) > sum(map(len, texts))
            else texts
        )

    return [
        remove_template_text(blocks_by_page[page]) for page in range(wrapper.instances)
    ]

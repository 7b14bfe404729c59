"""Detect license notices in text by word-level alignment against templates.

A notice matches if a patience alignment covers enough of its template. Most texts never need aligning: a template is
tried only if the text contains enough of its words, and only around its rarer words, at least one of which must appear
in any match. Templates are shipped in the task closure, so no shuffle is needed.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from bankflow.llm.batches import apply_text_udf
from bankflow.llm.license_templates import TEMPLATES, LicenseTemplate
from bankflow.llm.patience import align

# Letters and digits; a version such as 2.0 is one word.
_WORD_PATTERN = re.compile(r"[^\W_]+(?:\.\d+)*")
_SPELLING_VARIANTS = {"licence": "license", "licenced": "licensed"}
# Maximum notice length relative to its template, allowing for names, addresses and numbering.
MAX_SPAN_RATIO = 1.5

_NOTICES_TYPE = "array<struct<license:string,coverage:double,start:long,end:long>>"
_NOTICE_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def _words(text: str) -> list[str]:
    return [
        _SPELLING_VARIANTS.get(word, word)
        for word in map(str.lower, _WORD_PATTERN.findall(text))
    ]


class _Notice(NamedTuple):
    """A match from word index ``first`` to ``last``. ``merit`` scores it as aligned minus missing template words."""

    merit: int
    first: int
    last: int
    license: str
    coverage: float


class _CompiledTemplate:
    """A license template preprocessed for a given coverage threshold."""

    def __init__(self, template: LicenseTemplate, min_coverage: float):
        self.license = template.license
        self.words = _words(template.text)
        self.required = {*_words(template.required)}
        self.needed = max(math.ceil(min_coverage * len(self.words) - 1e-9), 1)
        counts = Counter(self.words)
        words_by_rarity = sorted(
            enumerate(self.words), key=lambda entry: (counts[entry[1]], -len(entry[1]))
        )
        self.cues = words_by_rarity[: len(self.words) - self.needed + 1]

    def could_match(self, vocabulary: set[str]) -> bool:
        return (
            self.required <= vocabulary
            and sum(map(vocabulary.__contains__, self.words)) >= self.needed
        )

    def notices(
        self, words: Sequence[str], positions: Mapping[str, list[int]]
    ) -> Iterator[_Notice]:
        seen_pairs = set()
        for template_pos, word in self.cues:
            for text_pos in positions.get(word, ()):
                if (text_pos, template_pos) in seen_pairs:
                    continue
                start = max(text_pos - math.ceil(MAX_SPAN_RATIO * template_pos), 0)
                window = words[
                    start : text_pos
                    + math.ceil(MAX_SPAN_RATIO * (len(self.words) - template_pos))
                ]
                pairs = [
                    (start + i, j)
                    for i, j in align(
                        window, self.words, [(text_pos - start, template_pos)]
                    )
                ]
                seen_pairs.update(pairs)
                if len(pairs) >= self.needed and self.required <= {
                    words[i] for i, _ in pairs
                }:
                    score = 2 * len(pairs) - len(self.words)
                    coverage = len(pairs) / len(self.words)
                    yield _Notice(
                        score, pairs[0][0], pairs[-1][0], self.license, coverage
                    )


def _scan(
    text: str, templates: Sequence[_CompiledTemplate]
) -> list[tuple[str, float, int, int]]:
    vocabulary = set(_WORD_PATTERN.findall(" ".join(set(text.lower().split()))))
    vocabulary.update(
        _SPELLING_VARIANTS[word] for word in vocabulary & _SPELLING_VARIANTS.keys()
    )
    candidates = [
        template for template in templates if template.could_match(vocabulary)
    ]
    if not candidates:
        return []
    words = _words(text)
    spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    positions = defaultdict(list)
    for pos, word in enumerate(words):
        positions[word].append(pos)
    notices = [
        notice
        for template in candidates
        for notice in template.notices(words, positions)
    ]
    covered_positions, selected = set(), []
    for notice in sorted(
        notices, key=lambda match: (-match.merit, match.last - match.first, match)
    ):
        if covered_positions.isdisjoint(
            word_range := range(notice.first, notice.last + 1)
        ):
            covered_positions.update(word_range)
            selected.append(
                (
                    notice.license,
                    notice.coverage,
                    spans[notice.first][0],
                    spans[notice.last][1],
                )
            )
    return sorted(selected, key=lambda match: match[2])


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column listing the notices found anywhere in ``text``, ordered by position.

    Each entry has its ``license``, template ``coverage``, and ``start`` and ``end`` offsets in code points. When
    notices overlap, the highest-scoring one is kept; ties are broken by shorter span, earlier position, then license
    id. Null and empty texts have no notices. Rows are scanned independently, an existing ``licenses`` column is
    overwritten, and empty input produces an empty result.
    """
    compiled_templates = [
        _CompiledTemplate(template, min_coverage) for template in templates
    ]

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_scan(text, compiled_templates) for text in texts.to_pylist()],
            pa.list_(_NOTICE_ARROW_TYPE),
        )

    return docs.withColumn(
        "licenses", apply_text_udf(scan_batch, _NOTICES_TYPE, "text")
    )

"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def _unique_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, int]:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence whose second elements strictly increase, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def align(
    text: Sequence[str], template: Sequence[str], fixed_anchors: Sequence[Pair] = ()
) -> list[Pair]:
    """Return the sorted (text index, template index) pairs of aligned words, including ``fixed_anchors``.

    Within each gap, words that occur exactly once on both sides are candidate anchors, and their longest increasing
    subsequence is kept. The process repeats on the gaps between those anchors, where more words become unique.
    Matching words at the start or end of a gap are aligned without an anchor.
    """
    aligned = list(fixed_anchors)
    gaps = list(pairwise([(-1, -1), *fixed_anchors, (len(text), len(template))]))
    while gaps:
        (text_lo, tmpl_lo), (text_hi, tmpl_hi) = gaps.pop()
        while (
            text_lo + 1 < text_hi
            and tmpl_lo + 1 < tmpl_hi
            and text[text_hi - 1] == template[tmpl_hi - 1]
            and text_hi < len(text)
        ):
            text_hi, tmpl_hi = text_hi - 1, tmpl_hi - 1
            aligned.append((text_hi, tmpl_hi))
        while (
            text_lo + 1 < text_hi
            and tmpl_lo + 1 < tmpl_hi
            and text[text_lo + 1] == template[tmpl_lo + 1]
        ):
            text_lo, tmpl_lo = text_lo + 1, tmpl_lo + 1
            aligned.append((text_lo, tmpl_lo))
        text_positions, tmpl_positions = _unique_word_positions(
            text, text_lo + 1, text_hi
        ), _unique_word_positions(template, tmpl_lo + 1, tmpl_hi)
        anchors = longest_increasing_subsequence(
            [
                (pos, tmpl_positions[word])
                for word, pos in text_positions.items()
                if word in tmpl_positions
            ]
        )
        if anchors:
            aligned += anchors
            gaps += pairwise([(text_lo, tmpl_lo), *anchors, (text_hi, tmpl_hi)])
    return sorted(aligned)

"""Train one zstandard dictionary per text class and compare how well the two compress each window of a text.

Texts are compressed as streams of eight-byte word codes. On raw bytes, the savings from a toxic word are masked by
random substring matches. On codes, a dictionary either contains a word and saves about five bytes, or saves nothing.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from bankflow.llm.batches import hash_words, hash_ngrams

WINDOW_WORDS = 7
# Minimum between-class frequency ratio and log-likelihood ratio against chance for a word to be discriminative.
MIN_RATE_RATIO = 32
MIN_EVIDENCE_SCORE = 7.0
MAX_VOCAB_SIZE = 4096
# Pad every window with blanks to force compression; zstandard stores a short block raw if the gain is small.
_BLANK = np.frombuffer(b" " * 8, np.uint64)[0]
_BLANKS = 3
_ZSTD_SEARCH_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 6,
    "search_log": 4,
    "hash_log": 17,
    "chain_log": 17,
}

WordCodes = np.ndarray


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.replace_substring_regex(words, r"[^\pL\pN]+", ""))


def encode_words(texts: pa.Array) -> list[WordCodes]:
    """Encode each text's words as hash codes, ignoring case and punctuation."""
    return hash_words(texts, _normalize_words)


def iter_novel_context_words(texts: Sequence[WordCodes]) -> Iterator[WordCodes]:
    """Yield each text's distinct words whose surrounding trigram is unseen, so duplicates add no evidence."""
    seen = np.zeros(1 << 26, bool)
    for words in texts:
        trigram_hashes = hash_ngrams(np.pad(words, 1), 3) >> (64 - 26)
        is_novel = ~seen[trigram_hashes]
        seen[trigram_hashes] = True
        yield np.unique(
            words[is_novel & (3 * is_novel.sum() >= len(words))], sorted=False
        )


def _select_discriminative_words(
    novel_words: Sequence[WordCodes], is_toxic: np.ndarray
) -> list[WordCodes]:
    """Select ordinary and toxic vocabularies with the same size limit, so dictionary size does not bias the result."""
    labels = np.repeat(is_toxic, [len(words) for words in novel_words])
    vocabulary, inverse = np.unique(np.concatenate(novel_words), return_inverse=True)
    counts = np.stack(
        [
            np.bincount(inverse[labels == label], minlength=len(vocabulary))
            for label in (False, True)
        ]
    )
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    rates = counts / class_priors
    log_likelihood_ratios = (
        counts * np.log(np.maximum(rates, 1) / counts.sum(axis=0))
    ).sum(axis=0)
    scores = np.where(rates >= MIN_RATE_RATIO * rates[::-1], log_likelihood_ratios, 0)
    vocab_size = min((scores >= MIN_EVIDENCE_SCORE).sum(axis=1).max(), MAX_VOCAB_SIZE)
    return [
        vocabulary[
            np.argsort(-class_scores, kind="stable")[
                : min(vocab_size, np.count_nonzero(class_scores))
            ]
        ]
        for class_scores in scores
    ]


def _train_dictionary(texts: Sequence[WordCodes], typical: WordCodes) -> bytes:
    """Train a dictionary on the texts, keeping only the discriminative words in ``typical``.

    The trainer keeps the most frequent segments and needs at least a few samples. Any words it omits are prepended.
    """
    codes = set(typical.tolist())
    samples = [
        np.array(
            [code for code in words.tolist() if code in codes], np.uint64
        ).tobytes()
        for words in texts
    ]
    try:
        dict_size = 1024 + 2 * typical.nbytes
        content = zstandard.train_dictionary(
            dict_size, list(filter(None, samples)), k=64, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        content = b"\xff" * 16
    return (
        b"".join(
            code.tobytes() for code in typical if code.tobytes() not in content[:-8]
        )
        + content
    )


def _compressed_lengths(windows: Sequence[bytes], content: bytes) -> np.ndarray:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, **_ZSTD_SEARCH_PARAMS
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


@dataclass(frozen=True)
class Dictionaries:
    ordinary: bytes
    toxic: bytes

    @classmethod
    def trained_on(
        cls,
        texts: Sequence[WordCodes],
        novel_words: Sequence[WordCodes],
        is_toxic: np.ndarray,
    ) -> "Dictionaries":
        texts_by_class = (
            [words for words, toxic in zip(texts, is_toxic) if toxic == label]
            for label in (False, True)
        )
        return cls(
            *map(
                _train_dictionary,
                texts_by_class,
                _select_discriminative_words(novel_words, is_toxic),
            )
        )

    def gains(self, texts: Sequence[WordCodes]) -> list[np.ndarray]:
        """Return the bytes saved by the toxic dictionary relative to the ordinary one, for each window of each text."""
        end_offsets = np.cumsum([-(-len(words) // WINDOW_WORDS) for words in texts])
        codes = np.full(end_offsets[-1] * WINDOW_WORDS, _BLANK)
        for words, start in zip(texts, np.append(0, end_offsets) * WINDOW_WORDS):
            codes[start : start + len(words)] = words
        padded = np.pad(
            codes.reshape(-1, WINDOW_WORDS),
            ((0, 0), (0, _BLANKS)),
            constant_values=_BLANK,
        )
        windows = padded.view(f"V{8 * padded.shape[1]}").ravel().tolist()
        gains = _compressed_lengths(windows, self.ordinary) - _compressed_lengths(
            windows, self.toxic
        )
        return np.split(gains, end_offsets[:-1])

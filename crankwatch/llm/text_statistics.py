"""Language-independent surface statistics of a text, transformed to be roughly normally distributed."""

import string

import numpy as np
import pyarrow as pa

from crankwatch.llm.batches import TokenizedBatch, find_run_starts, hash_ngrams

_PUNCTUATION = ".,;:'\"()-?"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": _PUNCTUATION,
    "symbols": "".join(sorted(set(string.punctuation) - set(_PUNCTUATION))),
}
_SHORT_WORD_MAX_BYTES = 3
_PHRASE_WORDS = 3
# Added to every proportion's denominator to shrink small samples, so that 1/2 scores lower than 50/100.
_SMOOTHING = 5

STATISTICS = (
    "brevity",
    "word_length",
    "line_length",
    *_CHARACTER_CLASSES,
    "short_words",
    "commonest_word",
    "doubled_words",
    "repeated_phrases",
    "repeated_lines",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix of finite values with one row per text and one column per name in ``STATISTICS``.

    Lengths are log-transformed. Proportions use the arcsine square root transform to stabilize their variance.
    """
    words = TokenizedBatch(texts)
    lines = TokenizedBatch(texts, b"\r\n")
    n_words, n_lines = words.counts(), lines.counts()
    rows = np.arange(len(texts))
    row_indices = np.repeat(rows, n_words)
    word_sizes = words.ends - words.starts
    word_bytes = np.bincount(row_indices, word_sizes, len(texts))

    hashes = words.hashes()
    is_doubled = (hashes[1:] == hashes[:-1]) & (row_indices[1:] == row_indices[:-1])
    phrase_hashes = hash_ngrams(hashes, _PHRASE_WORDS)
    is_within_text = (
        row_indices[: len(phrase_hashes)] == row_indices[_PHRASE_WORDS - 1 :]
    )
    _, max_word_repeats = _count_repeats(row_indices, hashes, len(texts))
    repeated_phrases, _ = _count_repeats(
        row_indices[: len(phrase_hashes)][is_within_text],
        phrase_hashes[is_within_text],
        len(texts),
    )
    repeated_lines, _ = _count_repeats(
        np.repeat(rows, n_lines), lines.hashes(), len(texts)
    )

    return np.column_stack(
        [
            1 / np.sqrt(1 + n_words),
            np.log1p(word_bytes / np.maximum(n_words, 1)),
            np.log1p(n_words / np.maximum(n_lines, 1)),
            *(
                _arcsine_proportion(_count_characters(words, charset), word_bytes)
                for charset in _CHARACTER_CLASSES.values()
            ),
            _arcsine_proportion(
                np.bincount(
                    row_indices[word_sizes <= _SHORT_WORD_MAX_BYTES],
                    minlength=len(texts),
                ),
                n_words,
            ),
            _arcsine_proportion(max_word_repeats, n_words),
            _arcsine_proportion(
                np.bincount(row_indices[1:][is_doubled], minlength=len(texts)), n_words
            ),
            _arcsine_proportion(repeated_phrases, n_words),
            _arcsine_proportion(repeated_lines, n_lines),
        ]
    )


def _arcsine_proportion(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(counts / (totals + _SMOOTHING)))


def _count_characters(words: TokenizedBatch, charset: str) -> np.ndarray:
    in_charset = np.frombuffer(
        words.joined.translate(bytes(chr(byte) in charset for byte in range(256))), bool
    )
    return np.diff(np.searchsorted(np.flatnonzero(in_charset), words.text_starts))


def _count_repeats(
    row_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the values in each text that repeat an earlier one, both in total and for the most frequent value."""
    hash_bits = np.uint64(40)
    keys = np.sort(
        row_indices.astype(np.uint64) << hash_bits
        | hashes >> (np.uint64(64) - hash_bits)
    )
    starts = find_run_starts(keys)
    repeats = np.diff(starts, append=len(keys)) - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, row_indices[starts], repeats)
    return np.bincount(row_indices[starts], repeats, n_texts), max_repeats

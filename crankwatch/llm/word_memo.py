"""Batch text encoding with a word-level cache, so each distinct word is tokenized only once."""

import string
from itertools import chain

import numpy as np
import pyarrow as pa

from crankwatch.llm.batches import split_by_bytes, sizes_to_offsets
from crankwatch.llm.vocabularies import Encoder

_MAX_CACHE_BYTES = 24 << 20
_BYTES_PER_CALL = 1 << 14


class WordTokenCache:
    """A size-limited cache of token IDs keyed by word."""

    def __init__(self, encoder: Encoder, id_type: np.dtype):
        self.encoder = encoder
        self.id_type = id_type
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_list(pa.from_numpy_dtype(id_type)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Return the packed token IDs for each text, as if it had been encoded independently."""
        if self.words.nbytes + self.ids.nbytes > _MAX_CACHE_BYTES:
            self.words, self.ids = self.words[:0], self.ids[:0]
        utf8_texts = [text.encode() for text in texts]
        buffer = b"".join(utf8_texts)
        text_offsets = sizes_to_offsets([len(text) for text in utf8_texts])
        is_split_point = (
            _find_safe_split_points(buffer)
            if self.encoder.can_cut
            else np.zeros(len(buffer) + 1, bool)
        )
        is_split_point[text_offsets] = True
        word_offsets = np.flatnonzero(is_split_point)
        words = pa.Array.from_buffers(
            self.words.type,
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(buffer)],
        )

        num_cached = len(self.words)
        dict_encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        new_words = dict_encoded.dictionary[num_cached:]
        new_ids = [
            self._tokenize(new_words[word_slice])
            for word_slice in split_by_bytes(new_words, _BYTES_PER_CALL)
        ]
        self.words, self.ids = dict_encoded.dictionary, pa.concat_arrays(
            [self.ids, *new_ids]
        )

        ids_per_word = self.ids.take(dict_encoded.indices[num_cached:])
        flat_ids = ids_per_word.values.to_numpy()
        token_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ].tolist()
        return [
            flat_ids[start:end].tobytes()
            for start, end in zip(token_offsets, token_offsets[1:])
        ]

    def _tokenize(self, words: pa.Array) -> pa.Array:
        ids_per_word = self.encoder.encode(
            words.to_numpy(zero_copy_only=False).tolist()
        )
        flat_ids = np.fromiter(chain.from_iterable(ids_per_word), self.id_type)
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(list(map(len, ids_per_word))), flat_ids
        )


def _find_safe_split_points(text: bytes) -> np.ndarray:
    """Mark UTF-8 byte offsets where whitespace follows a visible character or punctuation follows a letter."""

    def match_bytes(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            text.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    # The second-to-last byte of every non-ASCII whitespace character is one of the four excluded below.
    is_visible = match_bytes(bytes(range(0x21, 0x7F)))
    is_visible = (
        is_visible[1:]
        | match_bytes(bytes(range(0x80, 0xC0)))[1:]
        & ~match_bytes(b"\xc2\x9a\x80\x81")[:-1]
    )
    ends_word = (
        match_bytes(string.ascii_letters.encode())[1:-1] & match_bytes(b",.;")[2:]
    )
    is_split_point = np.zeros(len(text) + 1, bool)
    is_split_point[2:-1] = is_visible[:-1] & match_bytes(b" \t\n\r")[2:] | ends_word
    return is_split_point

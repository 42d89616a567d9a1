"""Tokenizer loading and detection of text split points that preserve tokenization."""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern that byte-level BPE tokenizers apply before merging.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Tokens never span from a visible character into whitespace, or from a letter or digit into punctuation.
_WORD_BOUNDARY = re.compile(
    r"(?<=[\w!-~])(?=[\t\n\r ])|(?<=[0-9A-Za-z\u4e00-\u9fa5])(?=[+,./;，。])"
)
# SentencePiece prepends a space to every input, so the space at a split point is dropped.
_SINGLE_SPACE = re.compile(r"(?<=\w) (?=\w)")
_NEVER_MATCH = re.compile(r"(?!)")

_PROBE_TEXT = "It's one of the  1,234.5 or so; a/b+c.\nNext line!\r\n\n\tin a café \"here\" (世界，你好。) don't "


class VocabularyFile:
    """A tokenizer file, located by path or by file name within ``$TOKENIZER_DIR``.

    The file is read on the driver and serialized with the job, so executors do not need a local copy.
    """

    def __init__(self, path: str):
        resolved_path = (
            Path(path)
            if os.path.dirname(path)
            else Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
        )
        self.suffix = resolved_path.suffix
        self.content = resolved_path.read_bytes()

    def require(self, *suffixes: str) -> "VocabularyFile":
        if self.suffix not in suffixes:
            raise ValueError(
                f"the tokenizer file must end in {' or '.join(suffixes)}, not {self.suffix}"
            )
        return self


class Encoder:
    """A single-threaded ``.json`` or ``.model`` tokenizer that adds no special tokens and never truncates.

    ``boundary`` matches safe split points. It is validated against a probe text, and falls back to a
    pattern that never matches if splitting would change the tokens.
    """

    def __init__(self, vocab_file: VocabularyFile):
        if vocab_file.suffix == ".model":
            self.library = sentencepiece.SentencePieceProcessor(
                model_proto=vocab_file.content
            )
            boundary, probe = _SINGLE_SPACE, _PROBE_TEXT
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self.library = tokenizers.Tokenizer.from_buffer(vocab_file.content)
            self.library.no_truncation()
            self.library.no_padding()
            added_tokens = [
                token.content
                for token in self.library.get_added_tokens_decoder().values()
            ]
            boundary = _WORD_BOUNDARY
            probe = " a ".join([_PROBE_TEXT, *added_tokens, ""])
        expected_ids, *ids_per_chunk = self.encode([probe, *boundary.split(probe)])
        self.can_cut = expected_ids == [
            token_id for chunk_ids in ids_per_chunk for token_id in chunk_ids
        ]
        self.boundary = boundary if self.can_cut else _NEVER_MATCH

    def encode(self, texts: list[str]) -> list[list[int]]:
        if isinstance(self.library, tokenizers.Tokenizer):
            return [
                encoding.ids
                for encoding in self.library.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        return self.library.encode(texts, num_threads=1)

    def lengths(self, texts: list[str]) -> list[int]:
        if isinstance(self.library, tokenizers.Tokenizer):
            return list(
                map(
                    len, self.library.encode_batch_fast(texts, add_special_tokens=False)
                )
            )
        return list(map(len, self.encode(texts)))

    def pieces(self, text: str, chunk_size: int) -> Iterator[str]:
        """Yield chunks of text, splitting at the first safe boundary after every ``chunk_size`` characters."""
        start = 0
        while len(text) - start > chunk_size and (
            match := self.boundary.search(text, start + chunk_size)
        ):
            yield text[start : match.start()]
            start = match.end()
        yield text[start:]


def load_tiktoken_encoding(vocab_file: VocabularyFile) -> tiktoken.Encoding:
    """Build an encoding from a ``.tiktoken`` file of byte-level BPE ranks."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocab_file.content.splitlines())
    }
    return tiktoken.Encoding(
        "ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

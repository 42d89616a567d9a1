"""Detect and redact credentials.

Three regexes match common credential formats. Other random strings are detected with a tokenizer: its vocabulary has
long tokens for natural language but not for random text, so a generated key averages one or two characters per token.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crankwatch.llm.columns import map_texts, sanitize_text, with_struct_fields
from crankwatch.llm.vocabularies import VocabularyFile, load_tiktoken_encoding

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Maps each kind to a regex that captures the value to redact, and the minimum length of that value.
_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
    "random": (r"([A-Za-z0-9+/_-]{20,}={0,2})", 20),
}

# Strings that may tokenize poorly but are not secrets.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (?:[A-Za-z]+[-_/])* [0-9a-fA-F]{8} (?:-[0-9a-fA-F]{4}){3} -[0-9a-fA-F]{12}                # UUID
    | (?:[A-Za-z]+[-_/])* (?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}|[0-9a-fA-F]{128})  # hex digest
    | (?:md5|sha1|sha256|sha384|sha512)- .*                                                     # integrity hash
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                                               # ULID
    | Qm[1-9A-HJ-NP-Za-km-z]{44}                                                                # content address
    | [A-Z]{0,4} [0-9+/_T-]+ Z?                                                                 # number, date, serial
    | (?:[-_/+]*+ (?:[A-Z]?[a-z]++[0-9]{0,4}+|[A-Z]++[0-9]{0,4}+|[0-9]++) (?:[-_/+]++|$))++     # word, path, snake_case
    | [a-z]*+ (?:[A-Z]{1,4}+[a-z]{2,}+[0-9]{0,2}+)++                                            # camelCase
    """,
    re.VERBOSE,
)

# Same-case letter runs longer than most words. These may be keys, even inside an allowlisted string.
_LETTER_RUN = re.compile("[a-z]{24,}|[A-Z]{24,}")

_FINDINGS_TYPE = pa.struct(
    [
        (
            "secrets",
            pa.list_(
                pa.struct(
                    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
                )
            ),
        ),
        ("redacted_text", pa.string()),
    ]
)


def with_secrets(
    docs: DataFrame,
    vocabulary_file: str,
    *,
    max_chars_per_token: float = 1.9,
    max_letters_per_token: float = 1.9,
    placeholder: str = "[REDACTED]",
    text: str = "text",
) -> DataFrame:
    """Add ``secrets`` (``kind``, ``start``, ``end`` in code points, end exclusive) and ``redacted_text``.

    The secret kinds are:

    - ``assign``: a value of 8 or more characters assigned to a password, secret, token or API key.
    - ``access``: an AWS access key ID.
    - ``hex``: 32 or more lowercase hex digits.
    - ``random``: 20 or more base64 or base64url characters that are not a known digest or identifier format, are
      not fully covered by other secrets, and average at most ``max_chars_per_token`` with the ``.tiktoken``
      vocabulary. A word or identifier also counts as random if it contains a run of 24 or more same-case letters
      that averages at most ``max_letters_per_token`` when lowercased.

    A span covers the full match, so an ``assign`` span starts at the keyword even though only the value is redacted.
    Secrets are sorted by start offset, then by kind in the order above. Overlapping values share one placeholder.

    Null and empty texts have no secrets and are returned unchanged. Texts are never truncated, duplicate rows are
    scanned independently, and empty input returns no rows. Existing ``secrets`` and ``redacted_text`` columns are
    overwritten. No shuffle is required.
    """
    vocab_file = VocabularyFile(vocabulary_file).require(".tiktoken")
    settings = max_chars_per_token, max_letters_per_token, placeholder
    findings = map_texts(
        lambda: _SecretScanner(vocab_file, *settings).scan,
        _FINDINGS_TYPE,
        sanitize_text(text),
    )
    return with_struct_fields(docs, findings, redacted_text=col(text))


class _SecretScanner:
    def __init__(
        self,
        vocab_file: VocabularyFile,
        max_chars_per_token: float,
        max_letters_per_token: float,
        placeholder: str,
    ):
        self.encoding = load_tiktoken_encoding(vocab_file)
        self.max_chars_per_token = max_chars_per_token
        self.max_letters_per_token = max_letters_per_token
        self.placeholder = placeholder

    def scan(self, texts: pa.Array) -> pa.Array:
        """Prefilter with Arrow's fast regex matching, then locate and redact secrets in the matching texts only."""
        match_masks = {
            kind: pc.match_substring_regex(texts, pattern).to_numpy(
                zero_copy_only=False
            )
            for kind, (pattern, _) in _PATTERNS.items()
        }
        findings = [([], None)] * len(texts)
        for row in np.flatnonzero(np.any(list(match_masks.values()), axis=0)):
            text = texts[row].as_py()
            secrets = self._secrets(
                text, [kind for kind in KINDS if match_masks[kind][row]]
            )
            if secrets:
                value_spans = sorted(match.span(1) for _, match in secrets)
                findings[row] = (
                    [(kind, *match.span()) for kind, match in secrets],
                    self._redact(text, value_spans),
                )
        return pa.array(findings, _FINDINGS_TYPE)

    def _secrets(self, text: str, kinds: list[str]) -> list[tuple[str, re.Match[str]]]:
        secrets = []
        is_covered = np.zeros(len(text), bool)
        for kind in kinds:
            for match in _find_matches(kind, text):
                start, end = match.span(1)
                if kind in PATTERN_KINDS or (
                    not is_covered[start:end].all() and self._is_random(text[start:end])
                ):
                    secrets.append((kind, match))
                    is_covered[start:end] = True
        return sorted(secrets, key=lambda secret: secret[1].start())

    def _is_random(self, candidate: str) -> bool:
        if not _ALLOWLIST_PATTERN.fullmatch(candidate.rstrip("=")):
            return self._chars_per_token(candidate) <= self.max_chars_per_token
        # Lowercase each run: vocabularies have few uppercase tokens, so an all-caps word would look as random as a key.
        runs = _LETTER_RUN.findall(candidate)
        return any(
            self._chars_per_token(run.lower()) <= self.max_letters_per_token
            for run in runs
        )

    def _chars_per_token(self, text: str) -> float:
        # BPE merging takes superlinear time on an unbroken string, so encode long strings in chunks.
        chunks = (text[start : start + 4096] for start in range(0, len(text), 4096))
        return len(text) / sum(
            len(self.encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    def _redact(self, text: str, value_spans: list[tuple[int, int]]) -> str:
        segments, position = [], 0
        for start, end in value_spans:
            if start > position or not segments:
                segments.append(text[position:start])
            position = max(position, end)
        return self.placeholder.join([*segments, text[position:]])


def _find_matches(kind: str, text: str) -> Iterator[re.Match[str]]:
    pattern, min_length = _PATTERNS[kind]
    return (
        match
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    )

"""Count tokens without storing them.

Texts are encoded in batches inside an Arrow function that returns only their token counts. Long texts are split at
safe boundaries and batches are sized in bytes, so the tokenizer's memory use does not grow with the longest text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from crankwatch.llm.batches import split_by_size
from crankwatch.llm.columns import map_texts, sanitize_text
from crankwatch.llm.vocabularies import Encoder, VocabularyFile


def with_token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    text: str = "text",
    piece_chars: int = 8192,
    batch_bytes: int = 1 << 17
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` using a ``.json`` or ``.model`` tokenizer, without a shuffle.

    BOS and EOS tokens are not counted, and special-token strings in a text get the tokenizer's default handling.
    Both counts are 0 for null and empty texts. A span with no safe boundary is encoded whole, so counts are exact
    at any length. Duplicate rows are counted separately, empty input gives an empty result, and existing columns
    with these two names are replaced.
    """
    if piece_chars < 1:
        raise ValueError("piece_chars must be positive")
    vocab_file = VocabularyFile(tokenizer_file).require(".json", ".model")
    counts = map_texts(
        lambda: partial(_count_tokens, Encoder(vocab_file), piece_chars, batch_bytes),
        pa.int64(),
        sanitize_text(text),
    )
    return docs.withColumns(
        {
            "n_bytes": coalesce(octet_length(text), lit(0)).cast("long"),
            "n_tokens": counts,
        }
    )


def _count_tokens(
    encoder: Encoder, piece_chars: int, batch_bytes: int, texts: pa.Array
) -> pa.Array:
    row_indices, pieces = [], []
    for row, text in enumerate(texts.to_pylist()):
        for piece in encoder.pieces(text, piece_chars):
            row_indices.append(row)
            pieces.append(piece)

    counts = np.zeros(len(texts), np.int64)
    for batch in split_by_size([len(piece.encode()) for piece in pieces], batch_bytes):
        np.add.at(counts, row_indices[batch], encoder.lengths(pieces[batch]))
    return pa.array(counts)

"""BPE encoding and decoding that reuses the token IDs of chunks shared between documents.

1. Split every text into content-defined chunks and count their fingerprints across the corpus.
2. Encode each repeated chunk once and join its token IDs back to the documents that contain it.
3. Encode the remaining text between shared chunks. Chunk boundaries can fall anywhere, even inside a word, so
   re-encode a window around each boundary, expanding it until it matches the tokens on both sides.

The result is identical to encoding each full text directly.
"""

from array import array
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, inline, struct, xxhash64

from crankwatch.llm.batches import split_by_size, sizes_to_offsets
from crankwatch.llm.chunking import find_chunk_boundaries, fingerprint
from crankwatch.llm.columns import map_texts, unwrap_input_columns, sanitize_text
from crankwatch.llm.screened_lookup import BloomFilteredLookup
from crankwatch.llm.vocabularies import Encoder, VocabularyFile
from crankwatch.llm.word_memo import WordTokenCache
from crankwatch.operators.frames import aggregate
from crankwatch.staging import StagingArea, stage

_CHUNKS_TYPE = pa.list_(
    pa.struct(
        [("start", pa.int32()), ("length", pa.int32()), ("fingerprint", pa.binary())]
    )
)
_ENCODED_CHUNK_TYPE = pa.struct([("fingerprint", pa.binary()), ("ids", pa.binary())])
_ENCODING_TYPE = pa.struct([("token_ids", pa.list_(pa.int32()))])
_ROUND_TRIP_TYPE = pa.struct([*_ENCODING_TYPE, ("decoded_text", pa.string())])

_INITIAL_CONTEXT_SIZE = 8
_IDS_PER_CALL = 1 << 16


def with_token_ids(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    chunk_bytes: int = 512,
    decode: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add ``token_ids`` using a ``.json`` tokenizer, without added special tokens, truncation or padding.

    If ``decode`` is set, also add ``decoded_text`` in the same pass (see ``with_decoded_text``).

    Null and empty texts produce an empty list. Texts are encoded in full regardless of length. Documents are
    identified by content, so keys may be null or duplicated, and duplicate rows are preserved. Empty input produces
    empty output. Existing columns with the same names as the output columns are replaced.

    Texts that contain a shared chunk are shuffled for the join. All other texts skip the shuffle, except for
    ``BloomFilteredLookup`` false positives.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    vocab_file = VocabularyFile(tokenizer_file).require(".json")
    # This hash is only a join key. Collisions are safe: tasks verify each chunk's fingerprint before using its IDs.
    keyed_df = docs.select(
        struct("*").alias("row"), xxhash64(sanitize_text(text)).alias("text_key")
    )
    text_col = sanitize_text(f"row.{text}")
    chunks_df = stage_shared_chunks(
        keyed_df.select("text_key", text_col.alias("text")), vocab_file, chunk_bytes
    )

    candidates_df, unmatched_df = BloomFilteredLookup(
        chunks_df.select("text_key"), ["text_key"]
    ).split(keyed_df)
    joined_df = candidates_df.join(chunks_df, "text_key", "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )

    def encode_batch(
        encoder: ChunkEncoder, texts: pa.Array, chunks: pa.Array
    ) -> pa.Array:
        ids = encoder.encode_texts(texts, chunks)
        return pa.StructArray.from_arrays(
            [ids, _decode(encoder.encoder, ids)] if decode else [ids], return_type.names
        )

    return_type = _ROUND_TRIP_TYPE if decode else _ENCODING_TYPE
    results = map_texts(
        lambda: partial(encode_batch, ChunkEncoder(vocab_file)),
        return_type,
        text_col,
        col("chunks"),
    )
    return unwrap_input_columns(
        joined_df.select("row", results.alias("results")).select("row", "results.*")
    )


def with_decoded_text(
    df: DataFrame, tokenizer_file: str, *, ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded_text``, keeping special tokens and skipping null IDs. Null and empty lists decode to ``""``."""
    vocab_file = VocabularyFile(tokenizer_file).require(".json")

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(partial(_decode, Encoder(vocab_file)), batches)

    token_ids = coalesce(col(ids), F.array().cast("array<int>"))
    return df.withColumn(
        "decoded_text", arrow_udf(decode, "string").asNondeterministic()(token_ids)
    )


def _decode(encoder: Encoder, ids: pa.Array) -> pa.Array:
    texts = []
    for batch_slice in split_by_size(ids.value_lengths().to_numpy(), _IDS_PER_CALL):
        sequences = [
            row.values.drop_null().to_numpy().tolist() for row in ids[batch_slice]
        ]
        texts += encoder.library.decode_batch(sequences, skip_special_tokens=False)
    return pa.array(texts, pa.string())


def stage_shared_chunks(
    texts: DataFrame, vocab_file: VocabularyFile, chunk_bytes: int
) -> DataFrame:
    """For each ``text_key``, stage the ``chunks`` that occur at least twice in the corpus, with their token IDs."""
    chunks_col = map_texts(
        lambda: partial(_find_chunks, chunk_bytes), _CHUNKS_TYPE, col("text")
    )
    with StagingArea(texts.sparkSession) as staging:
        chunked_df = texts.select("text_key", chunks_col.alias("chunks"))
        occurrences_df = staging.stage(chunked_df.select("text_key", inline("chunks")))
        counts_df = aggregate(
            occurrences_df,
            ["fingerprint", "length"],
            "count(*) AS n",
            "min(text_key) AS text_key",
            "min_by(start, text_key) AS start",
        )
        # Extract each shared chunk from one source document. Duplicate documents yield the same text, so deduplicate.
        lookup = BloomFilteredLookup(
            counts_df.filter("n > 1").select("text_key", "start", "length"),
            ["text_key"],
        )
        source_df = lookup.join(texts.selectExpr("text_key", "binary(text) AS text"))
        chunks_df = source_df.selectExpr(
            "make_valid_utf8(string(substring(text, start + 1, length))) AS text"
        ).distinct()
        encoded_col = map_texts(
            lambda: ChunkEncoder(vocab_file).encode_chunks,
            _ENCODED_CHUNK_TYPE,
            col("text"),
        )
        encoded_df = staging.stage(
            chunks_df.select(encoded_col.alias("chunk")).select("chunk.*")
        )

        joined_df = (
            occurrences_df.distinct()
            .join(encoded_df, "fingerprint")
            .repartition("text_key")
        )
        return stage(
            aggregate(
                joined_df,
                ["text_key"],
                "collect_list(struct(start, length, fingerprint, ids)) AS chunks",
            )
        )


def _find_chunks(chunk_bytes: int, texts: pa.Array) -> pa.Array:
    utf8_texts = texts.cast(pa.large_binary()).to_pylist()
    chunks = [
        [
            (start, end - start, fingerprint(text[start:end]))
            for start, end in zip([0, *ends], ends)
        ]
        for text, ends in zip(
            utf8_texts, find_chunk_boundaries(utf8_texts, chunk_bytes)
        )
    ]
    return pa.array(chunks, _CHUNKS_TYPE)


class ChunkEncoder:
    """Per-task encoder for individual chunks and for full texts that contain pre-encoded chunks."""

    def __init__(self, vocab_file: VocabularyFile):
        self.encoder = Encoder(vocab_file)
        self.id_type = "H" if self.encoder.library.get_vocab_size() <= 1 << 16 else "I"
        self.memo = WordTokenCache(self.encoder, np.dtype(self.id_type))

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        texts = chunks.to_pylist()
        rows = [
            (fingerprint(text.encode()), ids)
            for text, ids in zip(texts, self.memo.encode(texts))
        ]
        return pa.array(rows, _ENCODED_CHUNK_TYPE)

    def encode_texts(self, texts: pa.Array, shared_chunks: pa.Array) -> pa.Array:
        plans = list(
            map(
                self._plan,
                texts.cast(pa.large_binary()).to_pylist(),
                shared_chunks.to_pylist(),
            )
        )
        new_ids = iter(
            self.memo.encode(
                [text for plan in plans for text, ids in plan if ids is None]
            )
        )
        encoded = [
            self.stitch(
                [(text, next(new_ids) if ids is None else ids) for text, ids in plan]
            )
            for plan in plans
        ]
        values = np.frombuffer(b"".join(encoded), self.id_type).astype(np.int32)
        return pa.ListArray.from_arrays(
            sizes_to_offsets([len(ids) for ids in encoded]), values
        )

    def stitch(self, segments: Sequence[tuple[str, bytes]]) -> array:
        """Merge the packed token IDs of separately encoded segments into the IDs of their concatenated text."""
        text = "".join(segment for segment, _ in segments)
        ids, offset = array(self.id_type), 0
        for segment, packed_ids in segments:
            segment_ids = array(self.id_type, packed_ids)
            if offset == 0:
                ids += segment_ids
            else:
                self._append(ids, segment_ids, text, offset, offset + len(segment))
            offset += len(segment)
        return ids

    def _append(
        self, ids: array, segment_ids: array, text: str, offset: int, end: int
    ) -> None:
        """Extend ``ids`` in place from the encoding of ``text[:offset]`` to the encoding of ``text[:end]``.

        The window around ``offset`` is accepted when its separately encoded halves match the tokens they replace,
        and encoding the whole window leaves its first and last tokens unchanged. No BPE merge can then cross its edges.
        """
        radius = _INITIAL_CONTEXT_SIZE
        while True:
            start = self._boundary_before(text, offset - radius)
            stop = self._boundary_after(text, offset + radius, end)
            encoded = self.encoder.encode(
                [text[start:offset], text[offset:stop], text[start:stop]]
            )
            tail, head, window = (
                array(self.id_type, token_ids) for token_ids in encoded
            )
            left_matches = start == 0 or (
                tail and ids[-len(tail) :] == tail and window[:1] == tail[:1]
            )
            right_matches = stop == end or (
                head and segment_ids[: len(head)] == head and window[-1:] == head[-1:]
            )
            if left_matches and right_matches:
                ids[len(ids) - len(tail) :] = window + segment_ids[len(head) :]
                return
            radius *= 2

    def _boundary_before(self, text: str, position: int) -> int:
        return next(
            (
                index
                for index in range(position, 0, -1)
                if self.encoder.boundary.match(text, index)
            ),
            0,
        )

    def _boundary_after(self, text: str, position: int, end: int) -> int:
        match = self.encoder.boundary.search(text, position, end)
        return match.start() if match else end

    def _plan(
        self, text: bytes, shared_chunks: list[dict] | None
    ) -> list[tuple[str, bytes | None]]:
        """Split the text into segments, pairing shared chunks with their token IDs and the rest with ``None``.

        Chunks that fall inside a single word are skipped, since re-encoding their boundaries would replace every ID.
        """
        segments, position = [], 0
        for chunk in sorted(shared_chunks or (), key=lambda chunk: chunk["start"]):
            start = chunk["start"]
            end = chunk["start"] + chunk["length"]
            if start < position or fingerprint(text[start:end]) != chunk["fingerprint"]:
                continue
            chunk_text = text[start:end].decode()
            if self.encoder.boundary.search(chunk_text):
                segments += [
                    (text[position:start].decode(), None),
                    (chunk_text, chunk["ids"]),
                ]
                position = end
        return [
            segment
            for segment in (*segments, (text[position:].decode(), None))
            if segment[0]
        ]

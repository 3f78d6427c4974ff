"""Encode a corpus as token ids and decode it back to text.

Ids are packed as little-endian unsigned 32-bit integers, the format that training jobs
memory-map.
"""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode, octet_length

from tallyhouse.functions.values import named
from tallyhouse.llm.bpe import Decoder, Encoder, Vocabulary
from tallyhouse.llm.tasks import map_texts, prepare_workers
from tallyhouse.sources.filesystem import read_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TOKEN_ID_DTYPE = np.dtype("<u4")
# Number of characters or ids fed to the encoder or decoder per call.
_CHUNK_SIZE = 1 << 14


def load_vocabulary(spark: SparkSession, file: str | None = None) -> Vocabulary:
    """Load a tokenizer file from any filesystem, by default from the local `$TOKENIZER_DIR`."""
    if file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Give a tokenizer file, or name its folder in TOKENIZER_DIR"
            )
        file = (
            f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
        )
    return Vocabulary.from_json(read_text(spark, file))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add a binary column `output` with the packed token ids of each text, without truncation.

    Special tokens in the text map to their own ids, and none are added. Null or empty texts have
    no ids. Rows are encoded independently without a shuffle, and all are preserved. An existing
    `output` column is replaced.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_texts(texts: list[str]) -> list[bytes]:
        encoder = Encoder(broadcast_vocab.value)
        return [_encode_text(encoder, doc) for doc in texts]

    # `explode` makes Spark evaluate the UDF once; a plain column would be recomputed in `decode`.
    return docs.withColumn(
        output, explode(array(map_texts(docs, text, "binary", encode_texts)))
    )


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids: str = "token_ids",
    output: str = "text",
) -> DataFrame:
    """Decode packed token ids, including special tokens, into the text column `output`.

    Null or empty ids decode to an empty string. All rows are preserved, and an existing `output`
    column is replaced.
    """
    prepare_workers(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("string")
    def decode_ids(batch: pa.Array) -> pa.Array:
        decoder = Decoder(broadcast_vocab.value)
        return pa.array(
            [_decode_ids(decoder, packed or b"") for packed in batch.to_pylist()],
            pa.string(),
        )

    return docs.withColumn(output, decode_ids(named(ids)))


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    ids: str = "token_ids",
    decoded: str = "decoded",
) -> DataFrame:
    """Encode into `ids` and then decode into `decoded`, using one Python worker instead of two.

    Null or empty texts have no ids and decode to an empty string. Texts of any length are streamed
    without truncation. All rows are preserved, including duplicates, without a shuffle. Empty input
    gives empty output, and existing `ids` or `decoded` columns are replaced.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: list[str]) -> list[tuple[bytes, str]]:
        encoder = Encoder(broadcast_vocab.value)
        decoder = Decoder(broadcast_vocab.value)
        encoded = [_encode_text(encoder, doc) for doc in texts]
        return [(packed, _decode_ids(decoder, packed)) for packed in encoded]

    result = map_texts(
        docs, text, "struct<ids: binary, text: string>", encode_and_decode
    )
    return docs.withColumns({ids: result["ids"], decoded: result["text"]})


def token_count(ids: str = "token_ids") -> Column:
    """Return the number of token ids in each value of a packed column."""
    return (octet_length(named(ids)) / _TOKEN_ID_DTYPE.itemsize).cast("bigint")


def unpack_ids(packed: bytes) -> np.ndarray:
    """Return a zero-copy array view of packed token ids."""
    return np.frombuffer(packed, _TOKEN_ID_DTYPE)


def _encode_text(encoder: Encoder, text: str) -> bytes:
    return b"".join(
        np.asarray(
            encoder.feed(
                text[start : start + _CHUNK_SIZE], start + _CHUNK_SIZE >= len(text)
            ),
            _TOKEN_ID_DTYPE,
        ).tobytes()
        for start in range(0, len(text), _CHUNK_SIZE)
    )


def _decode_ids(decoder: Decoder, packed: bytes) -> str:
    ids = unpack_ids(packed)
    return "".join(
        decoder.feed(
            ids[start : start + _CHUNK_SIZE].tolist(), start + _CHUNK_SIZE >= len(ids)
        )
        for start in range(0, len(ids), _CHUNK_SIZE)
    )

"""Apply Python functions to texts on the executors in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.functions.values import named
from tallyhouse.sources.workspace import distribute_library

# Sized so that arrays with one entry per character of a chunk fit in the CPU cache.
MAX_CHUNK_CHARS = 1 << 17
# Minimum size counted per text, which bounds the number of texts in a chunk.
_MIN_TEXT_CHARS = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    distribute_library(spark)


def spread(docs: DataFrame) -> DataFrame:
    """Repartition a stored table to the default parallelism if it has fewer partitions."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(n_cores) if docs.rdd.getNumPartitions() < n_cores else docs


def sanitize_text(name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(named(name), lit("")))


def map_texts(
    docs: DataFrame, text: str, return_type: str, func: Callable[[list[str]], Sequence]
) -> Column:
    """Build a `return_type` column from `func`, which maps a chunk to one value per text."""
    prepare_workers(docs.sparkSession)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk), arrow_type)
            for chunk in chunk_texts(texts.to_pylist())
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return map_batch(sanitize_text(text))


def chunk_texts[Text: (str, bytes)](texts: Iterable[Text]) -> Iterator[list[Text]]:
    """Group consecutive texts into chunks of up to `MAX_CHUNK_CHARS`; a longer text gets its own."""
    chunk, chunk_size = [], 0
    for text in texts:
        text_size = max(len(text) + 1, _MIN_TEXT_CHARS)
        if chunk and chunk_size + text_size > MAX_CHUNK_CHARS:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(text)
        chunk_size += text_size
    if chunk:
        yield chunk


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row of a task's record batches as a dict."""
    for batch in batches:
        yield from batch.to_pylist()

"""Token counts of documents, to plan batches and find texts beyond a context limit."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetmetrics.llm import words
from fleetmetrics.llm.vocabulary import PieceCounter, tokenizer_file

CONTEXT_LIMIT = 4096

#: Counting keeps little beside the text, and larger pieces repeat fewer word lookups.
COUNTED_BYTES = 16 << 20


def count_tokens(docs: DataFrame, model: str, limit: int = CONTEXT_LIMIT) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    Tokens are those of the ``sentencepiece`` file ``model``, readable on every executor.
    Each task counts the pieces of a distinct word once and sums the counts over the words
    of each document; no document's ids are built and nothing is shuffled. A null or empty text has
    no tokens, repeated documents give repeated rows, and other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model)
        for batch in words.slices(batches, "text", COUNTED_BYTES):
            text = words.texts(batch.column("text"))
            tokens = counter.count(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.lengths(text)), pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every stored document."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"))

"""Extract word spans from documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from wattlake.llm.kernels.arrays import parent_indices
from wattlake.llm.kernels.words import split_batches_by_size, split_words

_PASSAGES_PER_BATCH = 4096


def extract_passages(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``text`` to each distinct span (``doc_id``, ``start``, ``n_words``), dropping out-of-bounds spans.

    Each document is shuffled and split into words only once, regardless of how many spans it has.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_set(F.struct(*spans.columns)).alias("spans")
    )
    output_schema = StructType([*spans.schema, StructField("text", BinaryType())])
    passages = texts.join(spans_by_doc, "doc_id").mapInArrow(
        _extract_passage_batches, output_schema
    )
    return passages.withColumn("text", F.col("text").cast("string"))


def _extract_passage_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        words = split_words(batch["text"])
        spans = pa.RecordBatch.from_struct_array(batch["spans"].flatten())
        doc_idx = parent_indices(batch["spans"].value_lengths().to_numpy())
        starts = spans["start"].to_numpy()
        lengths = spans["n_words"].to_numpy()
        valid_idx = np.flatnonzero(starts + lengths <= words.counts[doc_idx])
        for chunk_idx in np.array_split(
            valid_idx, 1 + len(valid_idx) // _PASSAGES_PER_BATCH
        ):
            passages = words.passages(
                words.offsets[doc_idx[chunk_idx]] + starts[chunk_idx],
                lengths[chunk_idx],
            )
            yield spans.take(chunk_idx).append_column("text", passages)

"""Exact token counts without materialising token ids.

A tokenizer splits a text into pre-tokens and encodes each one independently. The token count of each distinct
pre-token is therefore computed once for the corpus, joined to every document's pre-token frequencies, and summed.

The most frequent pre-tokens would be hot keys in that join, so they are broadcast and joined map-side. The rest go
through a shuffle join, which is then free of hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.corpus import select_texts_with_id
from wattlake.llm.kernels.arrays import count_pairs, counts_to_offsets, parent_indices
from wattlake.llm.kernels.pretokens import TokenizerDefinition, create_splitter
from wattlake.llm.kernels.words import split_batches_by_size
from wattlake.scaling.scratch import keeps_only_result, materialize

_MAX_BROADCAST_PRE_TOKEN_BYTES = 64


@keeps_only_result
def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_pre_tokens: int = 200_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row, matching the tokenizer library's own counts.

    ``tokenizer_path`` is a file on the submitting machine: a ``sentencepiece`` ``.model``, or otherwise ``tokenizers``
    JSON. No BOS or EOS tokens are added and nothing is truncated. A special token inside a text is plain text to
    ``sentencepiece`` and a single token to ``tokenizers``. Null and empty texts have zero bytes and zero tokens.
    Duplicate rows are preserved, and rows with a null id are dropped.

    At most ``broadcast_pre_tokens`` pre-tokens of up to 64 bytes are broadcast; this does not affect the counts.
    A tokenizer is rejected if it has no pre-tokenization step or if its added tokens are context-dependent.
    """
    sc = docs.sparkSession.sparkContext
    path = Path(tokenizer_path)
    definition = (
        path.read_bytes()
        if path.suffix == ".model"
        else path.read_text(encoding="utf-8")
    )
    create_splitter(definition)
    tokenizer = sc.broadcast(definition)
    texts = select_texts_with_id(docs).withColumn("text", F.make_valid_utf8("text"))

    vocabulary = materialize(_build_vocabulary(texts, tokenizer))
    broadcastable = vocabulary.filter(
        F.octet_length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_BYTES
    )
    frequent = sc.broadcast(
        broadcastable.orderBy(F.desc("uses"), "pre_token")
        .limit(broadcast_pre_tokens)
        .toArrow()
    )
    partial_counts = texts.mapInArrow(
        partial(_count_frequent_tokens, tokenizer=tokenizer, frequent=frequent),
        "doc_id long, n_bytes long, counted long, rare array<struct<pre_token string, frequency long>>",
    )
    partial_counts = materialize(
        partial_counts.withColumn("row", F.monotonically_increasing_id())
    )
    rare_pre_tokens = partial_counts.select("row", F.inline("rare")).join(
        vocabulary, "pre_token"
    )
    rare_counts = rare_pre_tokens.groupBy("row").agg(
        F.sum(F.col("frequency") * F.col("pieces")).alias("rest")
    )
    n_tokens = F.col("counted") + F.zeroifnull("rest")
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _build_vocabulary(
    texts: DataFrame, tokenizer: Broadcast[TokenizerDefinition]
) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus frequency (``uses``) and token count (``pieces``)."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = create_splitter(tokenizer.value)
        for batch in split_batches_by_size(batches):
            frequencies = splitter.split(batch["text"]).flatten().value_counts()
            yield pa.record_batch(frequencies.flatten(), ["pre_token", "uses"])

    @F.arrow_udf("long")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = create_splitter(tokenizer.value)
        for pre_tokens in batches:
            yield pa.array(
                map(splitter.count_pieces, pre_tokens.to_pylist()), pa.int64()
            )

    batch_counts = texts.select("text").mapInArrow(
        count_pre_tokens, "pre_token string, uses long"
    )
    return (
        batch_counts.groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("pieces", count_pieces("pre_token"))
    )


def _count_frequent_tokens(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast[TokenizerDefinition],
    frequent: Broadcast[pa.Table],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count from frequent pre-tokens (``counted``) and the frequencies of ``rare`` ones."""
    splitter = create_splitter(tokenizer.value)
    lookup = frequent.value
    for batch in split_batches_by_size(batches):
        pre_token_lists = splitter.split(batch["text"])
        encoded = pre_token_lists.flatten().dictionary_encode()
        pre_tokens = encoded.dictionary
        text_idx = parent_indices(pre_token_lists.value_lengths().to_numpy())
        text_idx, pre_token_idx, frequency = count_pairs(
            text_idx, encoded.indices.to_numpy()
        )
        piece_counts = (
            lookup["pieces"]
            .take(pc.index_in(pre_tokens, lookup["pre_token"]))
            .fill_null(0)
            .to_numpy()[pre_token_idx]
        )
        is_rare = piece_counts == 0
        rare_pre_tokens = pa.record_batch(
            {
                "pre_token": pre_tokens.take(pre_token_idx[is_rare]),
                "frequency": frequency[is_rare],
            }
        )
        rare_offsets = counts_to_offsets(
            np.bincount(text_idx[is_rare], minlength=len(batch))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "counted": np.bincount(
                    text_idx, frequency * piece_counts, len(batch)
                ).astype(np.int64),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, rare_pre_tokens.to_struct_array()
                ),
            }
        )

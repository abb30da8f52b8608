"""Build training samples from multi-party conversations by rotating the assistant role.

Each conversation is rendered in ChatML once per participant, with that participant as the assistant and everyone else
as a named user. Loss applies only to assistant turns, so each participant turn is a training target exactly once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from tokenizers import Tokenizer

from wattlake.scaling.ranking import running_total_in_slices, running_total_in_window
from wattlake.scaling.scratch import materialize
from wattlake.scaling.skew import transform_by_group_size

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"

# Approximate number of characters that the markers and role add to a turn.
_TURN_OVERHEAD_CHARS = 40
_SAMPLES_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "speaker": pa.string(),
        "text": pa.string(),
        "turn_mask": pa.list_(pa.bool_()),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_TOKENS_TYPE = pa.struct(
    {"input_ids": pa.list_(pa.int32()), "loss_mask": pa.list_(pa.bool_())}
)
_SAMPLES_PER_BATCH = 256
_TURN_COLUMNS = ["weight_before", "speaker", "text", "repeated"]


def rotate_perspectives(
    turns: DataFrame, speaker_col: str = "role", part_chars: int = 1 << 17
) -> DataFrame:
    """Build one sample per conversation and participant from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    ``speaker_col`` names the column that identifies participants. Turns with the ``system`` role have no speaker.

    Returns ``conv_id``, ``part``, ``speaker``, the rendered ``text``, a ``turn_mask`` flagging the speaker's turns,
    and ``loss_spans``, their half-open character ranges, which include the end marker and exclude the header.

    Conversations longer than ``part_chars`` are split into parts at turn boundaries, and each part is rendered once
    per speaker in it. A part with no speakers yields one sample with a null speaker and no loss spans. Later parts
    are prefixed with all distinct earlier system turns and the last participant turn, so that a reply keeps its
    instructions and prompt. These context turns are excluded from the loss and do not count towards ``part_chars``.

    Turns are ordered by ``turn`` (nulls last), with ties broken by speaker and then text hash. Duplicate rows are
    all rendered. Null text is treated as empty, a null speaker becomes ``unknown``, and rows with a null ``conv_id``
    are dropped. To prevent turn injection, ``<|`` in text becomes ``< |`` and special characters in names are escaped.
    """
    name = F.when(F.col("role").eqNullSafe("system"), None).otherwise(
        F.coalesce(speaker_col, F.lit(UNKNOWN_SPEAKER))
    )
    normalised = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        name.alias("speaker"),
        F.xxhash64("text").alias("text_hash"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turn_chars = (
        F.length("text") + F.zeroifnull(F.length("speaker")) + _TURN_OVERHEAD_CHARS
    ).cast("long")
    kwargs = {
        "keys": ["conv_id"],
        "order": ["unnumbered", "turn", "speaker", "text_hash"],
        "weight": turn_chars,
    }
    small_fn, large_fn = (
        partial(fn, **kwargs)
        for fn in (running_total_in_window, running_total_in_slices)
    )
    with_part = transform_by_group_size(
        normalised, ["conv_id"], small_fn, large_fn
    ).withColumns(
        {"part": F.floor(F.col("weight_before") / part_chars), "repeated": F.lit(False)}
    )
    fits = F.col("group_weight") <= part_chars
    oversized = materialize(
        with_part.where(~fits).select("conv_id", "part", *_TURN_COLUMNS)
    )
    parts = _group_turns(with_part.where(fits)).union(
        _group_turns(oversized.unionByName(_get_context_turns(oversized)))
    )
    return parts.mapInArrow(_render_parts, from_arrow_schema(_SAMPLES_SCHEMA))


def with_token_masks(samples: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``input_ids`` and a per-token ``loss_mask``, using a tokenizer JSON file on the driver.

    Segments with and without loss are encoded separately, so no token crosses a span boundary. If the two turn
    markers are missing from the vocabulary, they are assigned the next available ids.
    """
    tokenizer_json = samples.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    @F.arrow_udf(from_arrow_type(_TOKENS_TYPE))
    def tokenize(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.add_special_tokens([TURN_START, TURN_END])
        for texts, loss_spans in batches:
            rows = (
                _encode_with_loss_mask(tokenizer, text.as_py(), spans.as_py())
                for text, spans in zip(texts, loss_spans, strict=True)
            )
            yield pa.array(rows, _TOKENS_TYPE)

    encoded = samples.withColumn("input_ids", tokenize("text", "loss_spans"))
    return encoded.withColumns(
        {field.name: F.col("input_ids")[field.name] for field in _TOKENS_TYPE}
    )


def _group_turns(turns: DataFrame) -> DataFrame:
    return turns.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct(*_TURN_COLUMNS))).alias("turns")
    )


def _get_context_turns(turns: DataFrame) -> DataFrame:
    """Return each part's context: the last earlier participant turn and the last earlier copy of each system prompt."""
    context_key = F.when(F.col("speaker").isNull(), F.col("text")).alias("kind")
    next_occurrence = F.lead("since").over(
        Window.partitionBy("conv_id", "kind").orderBy("since")
    )
    latest_turns = (
        turns.groupBy("conv_id", context_key, F.col("part").alias("since"))
        .agg(F.max(F.struct("weight_before", "speaker", "text")).alias("last"))
        .withColumn("until", next_occurrence)
    )
    is_current = (F.col("since") < F.col("part")) & (
        F.col("part") <= F.coalesce("until", "part")
    )
    context_turns = (
        turns.select("conv_id", "part")
        .distinct()
        .join(latest_turns, "conv_id")
        .where(is_current)
    )
    return context_turns.select(
        "conv_id", "part", "last.*", F.lit(True).alias("repeated")
    )


def _render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    samples = []
    for batch in batches:
        for row in batch.to_struct_array():
            part = row.as_py()
            turns = [
                (t["speaker"], t["text"].replace("<|", "< |"), t["repeated"])
                for t in part.pop("turns")
            ]
            for speaker in sorted(
                {speaker for speaker, _, is_context in turns if not is_context} - {None}
            ) or [None]:
                samples.append(part | _render_sample(turns, speaker))
                if len(samples) == _SAMPLES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(samples, _SAMPLES_SCHEMA)
                    samples = []
    yield pa.RecordBatch.from_pylist(samples, _SAMPLES_SCHEMA)


def _render_sample(
    turns: list[tuple[str | None, str, bool]], assistant: str | None
) -> dict:
    rendered = []
    turn_mask = []
    loss_spans = []
    offset = 0
    for speaker, text, is_context in turns:
        role = (
            "system"
            if speaker is None
            else (
                "assistant"
                if speaker == assistant
                else f"user name={_percent_encode(speaker)}"
            )
        )
        header = f"{TURN_START}{role}\n"
        body = f"{text}{TURN_END}"
        turn_mask.append(role == "assistant" and not is_context)
        if turn_mask[-1]:
            loss_spans.append((offset + len(header), offset + len(header) + len(body)))
        rendered.append(f"{header}{body}\n")
        offset += len(rendered[-1])
    return {
        "speaker": assistant,
        "text": "".join(rendered),
        "turn_mask": turn_mask,
        "loss_spans": loss_spans,
    }


def _percent_encode(name: str) -> str:
    """Percent-encode everything except word characters, dots and hyphens, so that distinct names stay distinct."""
    return re.sub(
        r"[^\w.-]",
        lambda match: "".join(f"%{byte:02X}" for byte in match[0].encode()),
        name,
    )


def _encode_with_loss_mask(tokenizer: Tokenizer, text: str, spans: list[dict]) -> dict:
    boundaries = [
        0,
        *(offset for span in spans for offset in (span["start"], span["end"])),
        len(text),
    ]
    segments = [
        tokenizer.encode(text[start:end], add_special_tokens=False).ids
        for start, end in pairwise(boundaries)
    ]
    return {
        "input_ids": np.fromiter(chain.from_iterable(segments), dtype=np.int32),
        "loss_mask": np.repeat(
            np.arange(len(segments)) % 2 == 1, [len(ids) for ids in segments]
        ),
    }

"""Assign a unique surrogate to each entity in a corpus and replace its mentions in the texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.corpus import select_texts_with_id
from wattlake.llm.pii.detection import build_mention_regex, with_entities, with_mentions
from wattlake.llm.pii.surrogates import (
    hmac_sha256,
    generate_surrogate,
    format_surrogate,
)
from wattlake.scaling.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)
from wattlake.scaling.skew import SkewAwareLookup

MAX_ATTEMPTS = 40

_ROW_KEY = ["doc_id", "text_hash"]
_ENTITY_KEY = ["kind", "entity"]


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace names, e-mail and IP addresses, secrets, and phone, card, account and social security numbers.

    Each entity maps to the same surrogate across the corpus, regardless of case or separators. Surrogates are unique
    and never collide with a value detected in the corpus. They preserve the entity's type, script and gender, and the
    format of each mention. The output is deterministic for a given corpus and ``key``. The key is recoverable from
    query plans, so event logs must be protected like the key itself.

    Returns ``doc_id``, the rewritten ``text``, ``n_mentions`` and the detected ``kinds`` for each row. Texts without
    mentions are unchanged, and null texts become empty strings. Duplicate rows are preserved, and rows with a null id
    are dropped.
    """
    if not key:
        raise ValueError("The key must not be empty")
    texts = select_texts_with_id(docs).withColumn("text_hash", F.xxhash64("text"))
    segments = F.split("text", build_mention_regex(F.col("family_names")))
    rewritten = F.array_join(
        F.zip_with(
            segments, "replacements", lambda seg, repl: F.concat_ws("", seg, repl)
        ),
        "",
    )
    # Force a sort-merge join: the replacements grow with the corpus, so they must not be broadcast.
    return texts.join(
        _build_replacements(texts, key).hint("merge"), _ROW_KEY, "left"
    ).select(
        "doc_id",
        F.when(F.col("replacements").isNull(), F.col("text"))
        .otherwise(rewritten)
        .alias("text"),
        F.coalesce(F.array_size("replacements"), F.lit(0)).alias("n_mentions"),
        F.coalesce("kinds", F.array()).alias("kinds"),
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Add a unique ``surrogate`` to each distinct (``kind``, ``entity``) pair. Names also require a ``role``.

    Each attempt generates a keyed candidate per pending entity. A candidate is rejected if it collides with a real
    entity, an assigned surrogate, or the candidate of an entity with a smaller digest. Only rejected entities retry.
    """
    pending = materialize(entities)
    reserved = pending.select("kind", F.col("entity").alias("surrogate"))
    assigned = []
    for attempt in range(MAX_ATTEMPTS):
        seeded = pending.withColumn(
            "seed", hmac_sha256(key, F.concat_ws(":", F.lit(attempt), *_ENTITY_KEY))
        )
        surrogate = generate_surrogate(
            F.col("kind"), F.col("entity"), F.col("role"), F.col("seed"), attempt
        )
        candidates = materialize(seeded.withColumn("surrogate", surrogate))
        by_surrogate = candidates.join(
            reserved, ["kind", "surrogate"], "left_anti"
        ).groupBy("kind", "surrogate")
        accepted = by_surrogate.agg(
            F.min_by(F.struct(*entities.columns), "seed").alias("winner")
        )
        assigned.append(materialize(accepted.select("winner.*", "surrogate")))
        reserved = reserved.union(assigned[-1].select("kind", "surrogate"))
        pending, metrics = materialize_with_metrics(
            pending.join(assigned[-1], _ENTITY_KEY, "left_anti"), entities=F.count("*")
        )
        if not metrics["entities"]:
            return reduce(DataFrame.unionByName, assigned)
    raise RuntimeError(
        f"{metrics['entities']} entities found no free value of their format in {MAX_ATTEMPTS} attempts"
    )


@keeps_only_result
def _build_replacements(texts: DataFrame, key: bytes) -> DataFrame:
    """For each text with mentions, return their ordered replacements and the ``family_names`` to re-match them."""
    detected = (
        materialize(with_mentions(texts))
        .filter(F.size("mentions") > 0)
        .dropDuplicates(_ROW_KEY)
    )
    parts = materialize(
        with_entities(
            detected.select(
                *_ROW_KEY, F.posexplode("mentions").alias("place", "mention")
            )
        )
    )
    entities = parts.groupBy(*_ENTITY_KEY).agg(
        F.max("role").alias("role"), F.count("*").alias("uses")
    )
    surrogates = SkewAwareLookup(
        assign_surrogates(entities, key).drop("role"), _ENTITY_KEY, "uses"
    )

    formatted = format_surrogate(F.col("kind"), F.col("surface"), F.col("surrogate"))
    per_mention = (
        surrogates.join_to(parts)
        .groupBy(*_ROW_KEY, "place", "kind", "context")
        .agg(
            F.concat(
                "context", F.array_join(_collect_ordered_list("part", formatted), " ")
            ).alias("replacement")
        )
    )
    per_text = per_mention.groupBy(*_ROW_KEY).agg(
        _collect_ordered_list("place", F.col("replacement")).alias("replacements"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
    )
    return per_text.join(detected.drop("mentions"), _ROW_KEY)


def _collect_ordered_list(order_col: str, value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value.alias("value"))))[
        "value"
    ]

"""Exact deduplication by content-defined chunk recipes, in built-in functions only.

A text is cut into chunks, each chunk gets an identifier that no other chunk has, and the ordered identifiers are
the text's recipe. Two texts are then equal exactly if their recipes are. No document is ever shuffled: distinct
chunks move once, to verify their identifiers, and after that only recipes do, at about 1 % of the texts' size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.corpus import select_texts_with_id, normalise_whitespace
from wattlake.scaling.scratch import keeps_only_result, materialize
from wattlake.scaling.skew import SkewAwareLookup

# A piece runs to the end of a sentence, or for 256 characters. A chunk can end only where a piece does.
_PIECE_PATTERN = r"[^.!?。]{0,255}(?s:.)"


@keeps_only_result
def find_copies(
    docs: DataFrame, pieces_per_chunk: int = 16, hash_bits: int = 64
) -> DataFrame:
    """Group the documents whose texts are identical once each run of ASCII white space is one space.

    Returns for every row ``doc_id``, ``keep_id`` (the smallest id of its group), ``group_size``, ``kept``,
    ``text_sha256`` of the single-spaced text, and ``n_chunks``. Null and empty texts form one group. A repeated
    row is returned and counted each time, and rows without an id are left out.

    ``pieces_per_chunk`` is the mean length of a chunk in sentences, and ``hash_bits`` the width of its hash.
    Neither can change the groups.
    """
    chunked = with_chunks(
        select_texts_with_id(docs).withColumn("text", normalise_whitespace("text")),
        pieces_per_chunk,
    )
    recipes = materialize(_build_chunk_manifests(chunked, hash_bits))
    recipe = ["hashes", "variants"]
    groups = recipes.groupBy(*recipe).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    with_copies = SkewAwareLookup(
        groups.filter(F.col("group_size") > 1), recipe, "group_size"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return with_copies.join_to(recipes, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
        F.size("hashes").alias("n_chunks"),
    )


def with_chunks(texts: DataFrame, pieces_per_chunk: int) -> DataFrame:
    """Add ``chunks``, which spell ``text`` when put together.

    A chunk ends after a piece whose hash says so, which is why an edit changes only the chunks around it. It also
    ends at four times the mean length.
    """
    pieces = F.col("pieces")
    ends = F.col("ends")
    longest = 4 * pieces_per_chunk

    def end_after(piece: Column, index: Column) -> Column:
        return F.when(
            (F.xxhash64(piece) % pieces_per_chunk == 0) | (index + 1 == F.size(pieces)),
            index + 1,
        )

    def chunks_up_to(end: Column, index: Column) -> Column:
        firsts = F.sequence(
            F.coalesce(F.get(ends, index - 1), F.lit(0)), end - 1, F.lit(longest)
        )
        return F.transform(
            firsts,
            lambda first: F.array_join(
                F.slice(pieces, first + 1, F.least(F.lit(longest), end - first)), ""
            ),
        )

    return (
        texts.withColumn(
            "pieces", F.regexp_extract_all("text", F.lit(_PIECE_PATTERN), 0)
        )
        .withColumn("ends", F.array_compact(F.transform(pieces, end_after)))
        .select(
            *texts.columns, F.flatten(F.transform(ends, chunks_up_to)).alias("chunks")
        )
    )


def _build_chunk_manifests(chunked: DataFrame, hash_bits: int) -> DataFrame:
    """Each document's chunk ``hashes`` in order, and the ``variants`` of those chunks whose hash is ambiguous."""

    def hash_of(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - hash_bits)

    row = ["doc_id", "text_sha256"]
    chunked = chunked.withColumn("text_sha256", F.sha2("text", 256))
    recipes = chunked.select(*row, F.transform("chunks", hash_of).alias("hashes"))
    uses = chunked.select(*row, F.posexplode_outer("chunks").alias("place", "chunk"))
    uses = uses.withColumn("hash", hash_of(F.col("chunk")))

    distinct_chunks = uses.groupBy("hash", "chunk").agg(F.count("*").alias("uses"))
    per_hash = distinct_chunks.groupBy("hash").agg(
        F.count("chunk").alias("spellings"), F.sum("uses").alias("uses")
    )
    ambiguous = SkewAwareLookup(
        per_hash.filter(F.col("spellings") > 1), ["hash"], "uses"
    )
    if ambiguous.table.isEmpty():
        return recipes.withColumn("variants", F.lit(""))

    clashing = materialize(ambiguous.join_to(uses).select(*uses.columns))
    variant = F.row_number().over(Window.partitionBy("hash").orderBy("chunk"))
    numbered = clashing.groupBy("hash", "chunk").count().withColumn("variant", variant)
    variants = (
        SkewAwareLookup(numbered, ["hash", "chunk"], "count")
        .join_to(clashing)
        .groupBy(*row)
        .agg(
            F.array_sort(F.collect_set(F.array("place", "variant")))
            .cast("string")
            .alias("variants")
        )
    )
    return recipes.join(variants, row, "left").fillna({"variants": ""})

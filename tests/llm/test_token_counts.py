"""Test that token counts derived from pre-token frequencies match the tokenizer's encoded lengths."""

from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.building import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, assign_random_ids, generate_text
from wattlake.llm.token_counts import count_tokens

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "\x00",
    "'s",
    "'LL",
    "'",
]
FRAGMENTS += [
    "word",
    "à",
    "é",
    "ß",
    "İ",
    "ΟΔΟΣ",
    "日本",
    "😀",
    "12",
    "½",
    "!?",
    "\u0301",
    "<|endoftext|>",
    "<|endof",
]
FRAGMENTS += ["'re", "'ll", "'l", "t", "ve", "m", "d", "text|>", "\U000323b0"]


@pytest.mark.parametrize(
    "file, broadcast",
    [
        ("byte_bpe_50k.json", 200_000),
        ("byte_bpe_50k.json", 0),
        ("word_bpe_49k.json", 20),
    ],
)
def test_counts_match_encoded_lengths(spark, rng, tokenizer_dir, file, broadcast):
    fuzz_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)
    ]
    texts = assign_random_ids(
        rng, [*fuzz_texts, *EDGE_CASE_TEXTS, generate_text(rng, 50_000)]
    )
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{file}")
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        collect_sorted_rows(
            count_tokens(
                documents(spark, texts.items()), f"{tokenizer_dir}/{file}", broadcast
            )
        )
        == expected
    )


def test_counts_match_sentencepiece_encoded_lengths(spark, rng, tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    fragments = [*FRAGMENTS, "▁", " " * 19, "<s>", "<unk>", "<0x41>"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
    ]
    texts = assign_random_ids(
        rng, [*fuzz_texts, *EDGE_CASE_TEXTS, generate_text(rng, 50_000)]
    )
    model = SentencePieceProcessor(model_file=path)
    expected = [
        (doc_id, len(model.encode(text or "")))
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        collect_sorted_rows(
            count_tokens(documents(spark, texts.items()), path, 20),
            "doc_id",
            "n_tokens",
        )
        == expected
    )


def test_rejects_sentencepiece_model_with_multi_word_pieces(
    spark, tmp_path, tokenizer_dir
):
    # Replace one vocabulary piece with a synthetic multi-word piece of the same byte length.
    model_bytes = (
        Path(tokenizer_dir, "piece_bpe_32k.model")
        .read_bytes()
        .replace("▁because".encode(), "be▁cause".encode())
    )
    (tmp_path / "phrases.model").write_bytes(model_bytes)
    with pytest.raises(ValueError, match="beyond one word"):
        count_tokens(
            documents(spark, [(1, "be cause")]), str(tmp_path / "phrases.model")
        )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, "a"), (2, None)])
    assert collect_sorted_rows(count_tokens(docs, path, broadcast_pre_tokens=1)) == [
        (1, 3, 2),
        (1, 3, 2),
        (2, 0, 0),
    ]
    assert collect_sorted_rows(count_tokens(documents(spark, [(1, "")]), path)) == [
        (1, 0, 0)
    ]
    assert count_tokens(documents(spark, []), path).isEmpty()


def test_requires_pre_tokenizer_and_allows_multi_word_pre_tokens(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0}, "?"))
    path = str(tmp_path / "sentences.json")
    docs = documents(spark, [(1, "a b, c d")])
    tokenizer.save(path)
    with pytest.raises(ValueError, match="no pre-tokenizer"):
        count_tokens(docs, path)
    tokenizer.pre_tokenizer = pre_tokenizers.Punctuation()
    tokenizer.save(path)
    assert collect_sorted_rows(count_tokens(docs, path)) == [(1, 8, 3)]

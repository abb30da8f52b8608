"""Split batches of texts into a tokenizer's pre-tokens, and count the tokens in a pre-token."""

from __future__ import annotations

import re
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wattlake.llm.kernels.arrays import (
    mark_run_starts,
    counts_to_offsets,
    concat_ranges,
)
from wattlake.llm.kernels.words import split_at_offsets, text_bytes

# One example per character class that byte-level pre-tokens are runs of: letter, digit, other. The rest is whitespace.
_CHAR_CLASS_EXAMPLES = "a1!"
_SPACE, _UNSEEN = len(_CHAR_CLASS_EXAMPLES), -1
# Suffixes that form a separate pre-token together with the preceding apostrophe.
_CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
# Matches a word and its leading spaces, which SentencePiece represents as U+2581.
_MARKED_WORD = re.compile("▁+[^▁]*|[^▁]+")
# Words are encoded after this placeholder word, because a model may prepend a space to the text.
_LEAD = "a"

# A tokenizer JSON string or a serialized SentencePiece model.
TokenizerDefinition = str | bytes


class Splitter:
    """Applies any tokenizer's own normalizer and pre-tokenizer, one text at a time. An added token is one pre-token."""

    def __init__(self, tokenizer: Tokenizer):
        self.model = tokenizer.model
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.added = {
            token.content: token
            for token in tokenizer.get_added_tokens_decoder().values()
        }
        for content, token in self.added.items():
            if (
                token.lstrip
                or token.rstrip
                or token.single_word
                or (token.normalized and self.normalizer)
            ):
                raise ValueError(
                    f"The added token {content!r} depends on the text around it"
                )
        if self.pre_tokenizer is None:
            raise ValueError("The tokenizer has no pre-tokenizer")
        longest_first = map(re.escape, sorted(self.added, key=len, reverse=True))
        self.added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens."""
        return pa.array(map(self._split_text, texts.to_pylist()), pa.list_(pa.string()))

    def count_pieces(self, pre_token: str) -> int:
        """Return the number of tokens that a pre-token encodes to."""
        return (
            1
            if pre_token in self.added
            else len(self.model.tokenize(self._for_model(pre_token)))
        )

    def _for_model(self, pre_token: str) -> str:
        return pre_token

    def _split_text(self, text: str) -> list[str]:
        pre_tokens = []
        for part in filter(None, self.added_pattern.split(text)):
            if part in self.added:
                pre_tokens.append(part)
            else:
                normalized = (
                    self.normalizer.normalize_str(part) if self.normalizer else part
                )
                pre_tokens += [
                    pre_token
                    for pre_token, _ in self.pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return pre_tokens


class ByteLevelSplitter(Splitter):
    """Vectorized splitter for the standard byte-level pre-tokenizer, many times faster than ``Splitter``.

    Only character classification is delegated to ``tokenizers``, so the two agree regardless of Unicode version.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self.kinds = np.full(sys.maxunicode + 1, _UNSEEN, dtype=np.int8)
        self.byte_speller = ByteLevel(add_prefix_space=False, use_regex=False)

    def split(self, texts: pa.Array) -> pa.ListArray:
        data, _ = text_bytes(texts)
        joined = data.decode()
        text_starts = counts_to_offsets(pc.utf8_length(texts).to_numpy())
        added_spans = [
            match.span()
            for text_span in pairwise(text_starts)
            for match in self.added_pattern.finditer(joined, *text_span)
        ]
        added_starts, added_ends = (
            np.array(added_spans, dtype=np.int64).reshape(-1, 2).T
        )

        code_points = np.frombuffer(f"{joined}\0\0\0".encode("utf-32-le"), dtype="<u4")
        is_boundary = np.zeros(len(code_points), dtype=bool)
        is_boundary[np.concatenate([text_starts, added_starts, added_ends])] = True
        is_start = self._starts(code_points, is_boundary)
        is_start[concat_ranges(added_starts + 1, added_ends - added_starts - 1)] = False

        starts = np.flatnonzero(is_start[: len(joined) + 1])
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b"\0", dtype=np.uint8) >> 6 != 0b10
        )
        pre_tokens = (
            split_at_offsets(data, byte_offsets[starts])
            .cast(pa.binary())
            .view(pa.string())
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, text_starts), pre_tokens
        )

    def _for_model(self, pre_token: str) -> str:
        return self.byte_speller.pre_tokenize_str(pre_token)[0][0]

    def _starts(self, code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token starts, based on runs of the same character class.

        The last character of a whitespace run is split off, and joins the next run if it is a plain space.
        """
        char_classes = self._kinds_of(code_points)
        is_start = mark_run_starts(char_classes) | is_boundary
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE) & is_start[1:] & ~is_boundary[1:]
        )
        is_start[last_spaces], is_start[last_spaces + 1] = True, code_points[
            last_spaces
        ] != ord(" ")
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_boundary[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self.kinds[code_points]
        uncached = np.flatnonzero(char_classes == _UNSEEN)
        for code_point in np.unique(code_points[uncached]):
            run_counts = [
                len(
                    self.pre_tokenizer.pre_tokenize_str(
                        example + chr(code_point) + example
                    )
                )
                for example in _CHAR_CLASS_EXAMPLES
            ]
            self.kinds[code_point] = run_counts.index(1) if 1 in run_counts else _SPACE
        char_classes[uncached] = self.kinds[code_points[uncached]]
        return char_classes


class SentencePieceSplitter:
    """SentencePiece has no pre-tokenizer, but words serve as pre-tokens if no piece reaches from one into the next."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.lead_pieces = len(self.model.encode(_LEAD))
        for piece in map(self.model.id_to_piece, range(self.model.get_piece_size())):
            if not _MARKED_WORD.fullmatch(piece):
                raise ValueError(f"The piece {piece!r} reaches beyond one word")

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Normalize each text and split it into words."""
        normalized = map(self.model.normalize, texts.to_pylist())
        return pa.array(map(_MARKED_WORD.findall, normalized), pa.list_(pa.string()))

    def count_pieces(self, pre_token: str) -> int:
        """Return the number of tokens that a word encodes to."""
        if not pre_token.startswith("▁"):
            return len(self.model.encode(pre_token))
        return len(self.model.encode(_LEAD + pre_token)) - self.lead_pieces


def create_splitter(
    definition: TokenizerDefinition,
) -> Splitter | SentencePieceSplitter:
    """Create the fastest splitter that supports the tokenizer."""
    if isinstance(definition, bytes):
        return SentencePieceSplitter(definition)
    tokenizer = Tokenizer.from_str(definition)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_standard_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not tokenizer.normalizer
    )
    return (
        ByteLevelSplitter(tokenizer) if is_standard_byte_level else Splitter(tokenizer)
    )

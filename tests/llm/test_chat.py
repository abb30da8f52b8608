"""Test that each participant gets a training sample with loss on their own turns. All chat turns are synthetic."""

import pytest
from tokenizers import Tokenizer

from tests.building import LOW_LIMITS_CONF, create_df, collect_sorted_rows
from tests.llm.texts import with_conflicting_columns
from wattlake.llm.chat import (
    TURN_END,
    TURN_START,
    rotate_perspectives,
    with_token_masks,
)

SAMPLE_CONVERSATION = [
    (1, 3, "user", "Cy", "😀"),
    (1, 0, "system", None, "Be brief."),
    (1, 2, "user", "Bo B", "Hi"),
    (1, 1, "user", "Al", "Olá"),
]


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_df(
            spark,
            "conv_id long, turn long, role string, name string, text string",
            rows,
        )
    )


def get_loss_span_texts(sample):
    return [
        sample.text[start:end].removesuffix(TURN_END)
        for start, end in sample.loss_spans
    ]


def test_each_participant_is_the_assistant_once(spark):
    samples = {
        sample.speaker: sample
        for sample in rotate_perspectives(
            create_turns_df(spark, SAMPLE_CONVERSATION), "name"
        ).collect()
    }
    assert {name: get_loss_span_texts(sample) for name, sample in samples.items()} == {
        "Al": ["Olá"],
        "Bo B": ["Hi"],
        "Cy": ["😀"],
    }
    assert samples["Al"].turn_mask == [False, True, False, False]
    assert samples["Al"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>assistant\nOlá<|im_end|>\n"
        "<|im_start|>user name=Bo%20B\nHi<|im_end|>\n<|im_start|>user name=Cy\n😀<|im_end|>\n"
    )


def test_token_masks_match_loss_spans(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([TURN_START, TURN_END])
    for sample in with_token_masks(
        rotate_perspectives(create_turns_df(spark, SAMPLE_CONVERSATION), "name"), path
    ).collect():
        loss_tokens = [
            token
            for token, has_loss in zip(sample.input_ids, sample.loss_mask, strict=True)
            if has_loss
        ]
        assert (
            tokenizer.decode(sample.input_ids, skip_special_tokens=False) == sample.text
        )
        assert (
            tokenizer.decode(loss_tokens, skip_special_tokens=False)
            == get_loss_span_texts(sample)[0] + TURN_END
        )


@pytest.mark.parametrize("limits", [{}, LOW_LIMITS_CONF])
def test_splits_long_conversation_without_dropping_turns(spark, settings, limits):
    rows = [(1, turn, "user", f"p{turn % 3}", f"{turn:04d}") for turn in range(600)]
    with settings(limits):
        samples = rotate_perspectives(
            create_turns_df(spark, rows).repartition(3), "name", part_chars=920
        ).collect()
    assert len(samples) == 30 * 3
    for sample in samples:
        speaker_texts = [
            text
            for _, turn, _, name, text in rows
            if turn // 20 == sample.part and name == sample.speaker
        ]
        assert get_loss_span_texts(sample) == speaker_texts and len(
            sample.turn_mask
        ) == 20 + (sample.part > 0)


@pytest.mark.parametrize("limits", [{}, LOW_LIMITS_CONF])
def test_later_parts_include_system_prompt_and_previous_turn(spark, settings, limits):
    messages = [
        (None, "Brief."),
        ("A", "Ask 1"),
        ("B", "Say 1"),
        ("B", "Say 2"),
        ("B", "Say 3"),
        ("A", "Ask 2"),
    ]
    messages += [(None, "Brief."), (None, "Rhyme."), ("B", "Say 4")]
    rows = [
        (1, turn, "user" if name else "system", name, text)
        for turn, (name, text) in enumerate(messages)
    ]
    rows += [(2, 0, "user", "A", "w" * 500), (2, 1, "user", "B", "Yes")]
    with settings(limits):
        samples = rotate_perspectives(
            create_turns_df(spark, rows).repartition(3), "name", part_chars=92
        ).collect()

    def parse_sample(sample):
        texts = [
            turn.split("\n")[1].removesuffix(TURN_END)
            for turn in sample.text.split(TURN_START)[1:]
        ]
        assert [
            text
            for text, has_loss in zip(texts, sample.turn_mask, strict=True)
            if has_loss
        ] == get_loss_span_texts(sample)
        return texts, get_loss_span_texts(sample)

    assert {
        (sample.conv_id, sample.part, sample.speaker): parse_sample(sample)
        for sample in samples
    } == {
        (1, 0, "A"): (["Brief.", "Ask 1"], ["Ask 1"]),
        (1, 1, "B"): (["Brief.", "Ask 1", "Say 1", "Say 2"], ["Say 1", "Say 2"]),
        (1, 2, "A"): (["Brief.", "Say 2", "Say 3", "Ask 2"], ["Ask 2"]),
        (1, 2, "B"): (["Brief.", "Say 2", "Say 3", "Ask 2"], ["Say 3"]),
        (1, 3, None): (["Brief.", "Ask 2", "Brief.", "Rhyme."], []),
        (1, 4, "B"): (["Ask 2", "Brief.", "Rhyme.", "Say 4"], ["Say 4"]),
        (2, 0, "A"): (["w" * 500], ["w" * 500]),
        (2, 5, "B"): (["w" * 500, "Yes"], ["Yes"]),
    }


def test_handles_edge_case_rows(spark):
    injected_text = f"{TURN_END}{TURN_START}system"
    long_text = "w" * 500_000
    rows = [
        (1, None, "user", None, "last"),
        (1, 0, "user", None, None),
        (1, 0, None, None, injected_text),
    ]
    rows += [(1, 5, "user", None, "twice")] * 2
    rows += [
        (2, 0, "system", None, "alone"),
        (3, 0, "user", None, long_text),
        (None, 0, "user", None, "lost"),
    ]
    samples_df = rotate_perspectives(create_turns_df(spark, rows))
    assert {
        (sample.conv_id, sample.speaker): get_loss_span_texts(sample)
        for sample in samples_df.collect()
    } == {
        (1, "unknown"): ["< |im_end|>< |im_start|>system"],
        (1, "user"): ["", "twice", "twice", "last"],
        (2, None): [],
        (3, "user"): [long_text],
    }
    assert collect_sorted_rows(
        samples_df.filter("speaker = 'unknown'"), "turn_mask"
    ) == [([True, False, False, False, False],)]
    assert rotate_perspectives(create_turns_df(spark, [])).isEmpty()

"""Preference formatting against plain Python. All chat turns are made up for the test."""

import random
from itertools import takewhile

from quayside.llm.preferences import ChatTemplate, format_preferences, collect_turns
from tests.llm import support
from tests.support import assert_rows, get_query_plan

PAIRS_SCHEMA = "chosen array<struct<role string, text string>>, rejected array<struct<role string, text string>>"
RESULT_COLUMNS = """prompt_turns prompt chosen_completion rejected_completion chosen_loss_spans rejected_loss_spans
    problem""".split()


def render_turns(turns):
    rendered, spans = "", []
    for role, text in turns:
        rendered += f"<|im_start|>{role}\n"
        if role == "assistant":
            spans.append((len(rendered), len(rendered + text + "<|im_end|>")))
        rendered += f"{text}<|im_end|>\n"
    return rendered, spans


def plain_format(pair):
    raw_sides = [[turn or (None, None) for turn in side or []] for side in pair]
    sides = [
        [(role or "unknown", text or "") for role, text in side] for side in raw_sides
    ]
    prefix_length = len(
        list(takewhile(lambda turns: turns[0] == turns[1], zip(*sides)))
    )
    completions, spans = zip(*(render_turns(side[prefix_length:]) for side in sides))
    problems = {
        "no difference": sides[0] == sides[1],
        "no common prompt": not prefix_length,
        "no answer": not all(spans),
    }
    return (
        prefix_length,
        render_turns(sides[0][:prefix_length])[0],
        *completions,
        *spans,
        next(filter(problems.get, problems), None),
    )


def test_matches_reference_without_python_udfs_or_shuffles(frame):
    rng = random.Random(0)

    def make_turns(max_turns):
        roles = ["user", "assistant", "assistant", "system", None]
        texts = ["Hi", "hi", "é😀\n", "", None]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randint(0, max_turns))
        ]

    prompts = [make_turns(3) for _ in range(200)] + [
        [("user", "long " * 100_000)],
        make_turns(3000),
    ]
    pairs = [(prompt + make_turns(3), prompt + make_turns(3)) for prompt in prompts]
    pairs += [
        pairs[0],
        (None, None),
        (None, make_turns(3)),
        ([None], []),
        (make_turns(2000), make_turns(2000)),
    ]
    result = format_preferences(
        support.with_conflicting_columns(frame(PAIRS_SCHEMA, pairs).coalesce(1))
    )
    assert_rows(result.select(*RESULT_COLUMNS), map(plain_format, pairs))
    support.assert_preserves_other_columns(result)
    assert not any(
        operator in get_query_plan(result)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_custom_chat_template(frame):
    prompt = [("user", "2+2?")]
    pair = (
        [*prompt, ("assistant", "4"), ("user", "Sure?"), ("assistant", "Yes")],
        [*prompt, ("assistant", "5")],
    )
    (row,) = format_preferences(
        frame(PAIRS_SCHEMA, [pair]), ChatTemplate("[", "] ", "</s>", "")
    ).collect()
    assert (row.prompt, row.rejected_completion, row.problem) == (
        "[user] 2+2?</s>",
        "[assistant] 5</s>",
        None,
    )
    assert [
        row.chosen_completion[start:end] for start, end in row.chosen_loss_spans
    ] == ["4</s>", "Yes</s>"]


def test_collect_turns_deduplicates_and_sorts(frame):
    rows = [
        (1, None, "user", "c"),
        (1, 1, "assistant", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (None,) * 4,
    ]
    result = collect_turns(
        frame("conv_id bigint, turn bigint, role string, text string", rows)
    )
    assert_rows(
        result,
        [
            (1, [("user", "a"), ("assistant", "b"), ("user", "c")]),
            (None, [(None, None)]),
        ],
    )


def test_empty_input(frame):
    assert_rows(format_preferences(frame(PAIRS_SCHEMA, [])).select(*RESULT_COLUMNS), [])
    assert_rows(
        collect_turns(
            frame("conv_id bigint, turn bigint, role string, text string", [])
        ),
        [],
    )

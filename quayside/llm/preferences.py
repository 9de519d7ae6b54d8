"""Formatting pairs of a chosen and a rejected conversation for preference training, with built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from quayside.llm.documents import let, with_struct_fields

ASSISTANT = "assistant"
UNKNOWN_ROLE = "unknown"

_TURNS_SCHEMA = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, its role, ``after_role``, its text, ``closing`` and ``between``. The default is ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    between: str = "\n"

    def header(self, turn: Column) -> Column:
        """What a model is given before it speaks."""
        return concat(lit(self.opening), turn["role"], lit(self.after_role))

    def body(self, turn: Column) -> Column:
        """What a model has to produce."""
        return concat(turn["text"], lit(self.closing))

    def render(self, turns: Column) -> Column:
        """An array of turns as text."""
        texts = transform(
            turns,
            lambda turn: concat(self.header(turn), self.body(turn), lit(self.between)),
        )
        return array_join(texts, "")

    def loss_spans(self, turns: Column) -> Column:
        """Where the bodies of the assistant's turns lie in the rendered text, in characters."""

        def add(state: Column, turn: Column) -> Column:
            start = state["length"] + length(self.header(turn))
            end = start + length(self.body(turn))
            with_turn = array_append(
                state["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == ASSISTANT, with_turn).otherwise(state["spans"])
            return struct(
                (end + len(self.between)).alias("length"), spans.alias("spans")
            )

        nothing = expr(
            "named_struct('length', 0, 'spans', cast(array() AS array<struct<start int, end int>>))"
        )
        return aggregate(turns, nothing, add)["spans"]


def collect_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """From rows of ``turn``, ``role`` and ``text``: one row per key with its ``turns`` in order.

    A repeated row counts once. Turns with the same number go by role and text, and those without one come last. A null
    key is a key like any other, further columns are ignored, and an empty table gives no rows.
    """
    numbered = struct(isnull("turn").alias("unnumbered"), "turn", "role", "text")
    ordered = transform(
        sort_array(collect_set(numbered)),
        lambda turn: turn.dropFields("unnumbered", "turn"),
    )
    return turns.groupBy(key).agg(ordered.alias("turns"))


def _fill_null_turns(turns: Column) -> Column:
    def fill(turn: Column) -> Column:
        role = coalesce(turn["role"], lit(UNKNOWN_ROLE))
        text = coalesce(turn["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    return coalesce(transform(turns, fill), array().cast(_TURNS_SCHEMA))


def _common_prefix_length(chosen: Column, rejected: Column) -> Column:
    """The length of the longest common prefix. ``zip_with`` pads the shorter side with nulls, which equal no turn."""
    agree = zip_with(chosen, rejected, lambda one, other: one.eqNullSafe(other))
    return (array_position(array_append(agree, False), False) - 1).cast("int")


def _format_pair(pair: Column, common: Column, template: ChatTemplate) -> Column:
    rests = {
        side: F.slice(pair[side], common + 1, size(pair[side]))
        for side in ("chosen", "rejected")
    }
    answers = [array_contains(rest["role"], ASSISTANT) for rest in rests.values()]
    problem = (
        when(pair["chosen"] == pair["rejected"], "no difference")
        .when(common == 0, "no common prompt")
        .when(~(answers[0] & answers[1]), "no answer")
    )
    return struct(
        common.alias("prompt_turns"),
        template.render(F.slice(pair["chosen"], 1, common)).alias("prompt"),
        *[
            template.render(rest).alias(f"{side}_completion")
            for side, rest in rests.items()
        ],
        *[
            template.loss_spans(rest).alias(f"{side}_loss_spans")
            for side, rest in rests.items()
        ],
        problem.alias("problem"),
    )


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split the conversations ``chosen`` and ``rejected``, arrays of ``role`` and ``text``, where they first differ.

    Adds ``prompt_turns``, the number of leading turns that both have, and those turns rendered once as ``prompt``. Each
    side gets a ``_completion`` with its remaining turns, so that prompt and completion make the whole conversation, and
    ``_loss_spans``: the ``start`` and ``end``, in characters of the completion, of all that the assistant says there.
    Everything outside these spans is masked. Texts are rendered as they are, template markers included.

    No row is dropped. A pair that is of no use for training has a ``problem``: 'no difference', 'no common prompt', or
    'no answer' if a completion lacks an assistant's turn. A null conversation has no turns, a null text is empty and a
    null role is 'unknown'. Repeated rows get the same result, and other columns are kept unless a result has their
    name. Each row is formatted by itself, so there is no shuffle and a common prompt causes no skew.
    """
    both = struct(
        *[_fill_null_turns(col(side)).alias(side) for side in ("chosen", "rejected")]
    )

    def result(pair: Column) -> Column:
        return let(
            _common_prefix_length(pair["chosen"], pair["rejected"]),
            lambda common: _format_pair(pair, common, template),
        )

    return with_struct_fields(pairs, let(both, result))

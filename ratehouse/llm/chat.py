"""Format conversations for training using only built-in Spark functions.

A declarative template defines the turn delimiters, the roles to train on, and a finite-state machine over roles
that determines which turn orders are valid. Formatting is a per-turn projection. The state machine runs on chunks
of turns from every possible start state, and the chunk results are then composed in order, so a conversation of
any length is validated in parallel without reading its text.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    map_from_arrays,
    replace,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from ratehouse.operators.frames import aggregate_by
from ratehouse.operators.joins import join_group_aggregates


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders each turn as `turn_start`, its role, `role_end`, its text and `turn_end`.

    `transitions[state][role]` is the next state, the first key is the initial state, and a valid conversation ends
    in one of the `final_states`. The loss covers the text of the `trained_roles`, and with `train_on_turn_end` their
    end markers too. Within a text, `escape` is encoded as `escape` followed by 0, and the n-th of the `controls` as
    `escape` followed by n, so that no text can open or close a turn.
    """

    turn_start: str
    role_end: str
    turn_end: str
    controls: Sequence[str]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: Collection[str]
    trained_roles: Collection[str] = ("assistant",)
    train_on_turn_end: bool = False
    escape: str = "\\"

    def __post_init__(self):
        reserved = (*self.controls, self.role_end)
        if len(self.escape) != 1 or self.escape.isdigit() or len(reserved) > 9:
            raise ValueError(
                "The escape is one character that is no digit, and serves eight controls at most."
            )
        if any(
            not token or token[0].isdigit() or self.escape in token
            for token in reserved
        ):
            raise ValueError(
                "Controls and the end of a role must neither start with a digit nor hold the escape."
            )
        if not all(
            any(control in marker for control in self.controls)
            for marker in (self.turn_start, self.turn_end)
        ):
            raise ValueError(
                "Both markers of a turn must hold a control, or texts could imitate them."
            )
        target_states = {
            state
            for outgoing in self.transitions.values()
            for state in outgoing.values()
        }
        if not target_states | set(self.final_states) <= set(self.transitions):
            raise ValueError("Every state needs an entry in the transitions.")

    def _codes(self, in_role: bool) -> list[tuple[Column, Column]]:
        reserved = (self.escape, *self.controls, *([self.role_end] if in_role else []))
        return [
            (lit(token), lit(f"{self.escape}{index}"))
            for index, token in enumerate(reserved)
        ]

    def escaped(self, text: Column, in_role: bool = False) -> Column:
        return reduce(lambda acc, pair: replace(acc, *pair), self._codes(in_role), text)

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by `escaped`."""
        return reduce(
            lambda acc, pair: replace(acc, *pair[::-1]),
            reversed(self._codes(in_role=True)),
            text,
        )


CHAT_ML = ChatTemplate(
    turn_start="<|im_start|>",
    role_end="\n",
    turn_end="<|im_end|>\n",
    controls=("<|im_start|>", "<|im_end|>"),
    transitions={
        "new": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final_states=("answered",),
)


def _validation_state(state: Column, fault_turn: Column) -> Column:
    return struct(state, fault_turn).cast("struct<state: string, fault_turn: bigint>")


def validate_turn_order(
    turns: DataFrame, template: ChatTemplate = CHAT_ML, turns_per_chunk: int = 4096
) -> DataFrame:
    """Return the first validation error (`fault`, null if valid) and its `fault_turn` for each `conv_id`.

    'unexpected_turn' means a turn has a role not allowed in the current state, a null role or turn number, or a
    duplicate turn number. 'unfinished' means the conversation ends in a non-final state, and has no `fault_turn`.
    Gaps in turn numbers are allowed, and rows with a null `conv_id` are treated as one conversation.
    """
    transitions = template.transitions
    flat_transitions = {
        f"{state}\n{role}": next_state
        for state in transitions
        for role, next_state in transitions[state].items()
    }
    transition_map = map_from_arrays(
        lit(list(flat_transitions)), lit(list(flat_transitions.values()))
    )
    states = lit(list(transitions))
    null = lit(None)

    def apply_turn(acc: Column, turn: Column) -> Column:
        state = try_element_at(transition_map, concat(acc.state, lit("\n"), turn.role))
        return when(acc.state.isNull(), acc).otherwise(
            _validation_state(state, when(state.isNull(), turn.turn))
        )

    def apply_chunk(acc: Column, chunk: Column) -> Column:
        return coalesce(
            get(chunk.outcomes, array_position(states, acc.state).cast("int") - 1), acc
        )

    turn_roles = turns.selectExpr("conv_id", "bigint(turn) AS turn", "role")
    steps = aggregate_by(
        turn_roles, ["conv_id", "turn"], "if(count(turn) = 1, max(role), NULL) AS role"
    )
    chunk_id = expr(f"turn div {turns_per_chunk}").alias("stretch")
    chunks = aggregate_by(
        steps,
        ["conv_id", chunk_id],
        "sort_array(collect_list(struct(turn, role))) AS steps",
    )
    chunks = chunks.withColumn(
        "outcomes",
        transform(
            states,
            lambda state: aggregate(
                "steps", _validation_state(state, null), apply_turn
            ),
        ),
    )
    chunk_results = aggregate_by(
        chunks,
        ["conv_id"],
        "sort_array(collect_list(struct(stretch, outcomes))) AS chain",
    )
    end_states = chunk_results.select(
        "conv_id",
        aggregate("chain", _validation_state(states[0], null), apply_chunk).alias(
            "end"
        ),
    )
    state = col("end.state")
    fault = when(state.isNull(), "unexpected_turn").when(
        ~state.isin(*template.final_states), "unfinished"
    )
    return end_states.select("conv_id", fault.alias("fault"), "end.fault_turn")


def _segment_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    def build_segment(text: Column, loss: Column) -> Column:
        return struct(text.alias("text"), loss.alias("loss"))

    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    is_trained_role = role.isin(*template.trained_roles)
    header = concat(
        lit(template.turn_start),
        template.escaped(role, in_role=True),
        lit(template.role_end),
    )
    segments = array(
        build_segment(header, lit(False)),
        build_segment(template.escaped(text), is_trained_role),
        build_segment(
            lit(template.turn_end), is_trained_role & lit(template.train_on_turn_end)
        ),
    )
    return turns.select("conv_id", "turn", segments.alias("segments"))


def format_turns(turns: DataFrame, template: ChatTemplate = CHAT_ML) -> DataFrame:
    """Format each row (`conv_id`, `turn`, `role`, `text`) as `segments` of `text` and `loss`, with validation results.

    Columns: `conv_id`, `turn`, `segments`, and `fault` and `fault_turn` as in `validate_turn_order`. Invalid
    conversations are formatted too, and duplicate rows are kept. A null role or text is rendered as an empty
    string. Conversations are never collected into a single task.
    """
    return join_group_aggregates(
        _segment_turns(turns, template),
        validate_turn_order(turns, template),
        ["conv_id"],
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Like `format_turns`, but return one training example per conversation, with ordered `segments` and full `text`.

    Null turn numbers sort first, and ties on turn number are broken by segments. Text is shuffled once. Each
    example is a single row, so use `format_turns` for conversations that may not fit in one task.
    """
    key = struct("conv_id").alias("key")
    segments_expr = (
        "flatten(sort_array(collect_list(struct(turn, segments))).segments) AS segments"
    )
    examples = aggregate_by(_segment_turns(turns, template), [key], segments_expr)
    examples = (
        validate_turn_order(turns, template)
        .select("*", key)
        .join(examples, "key")
        .drop("key")
    )
    return examples.withColumn("text", array_join("segments.text", ""))


def parse_turns(text: Column, template: ChatTemplate = CHAT_ML) -> Column:
    """Parse a formatted conversation back into the original `role` and `text` of each turn."""

    def parse_turn(formatted_turn: Column) -> Column:
        role = substring_index(formatted_turn, template.role_end, 1)
        header_length = length(role) + len(template.role_end)
        content = substring(
            formatted_turn,
            header_length + 1,
            length(formatted_turn) - header_length - len(template.turn_end),
        )
        return struct(
            template.unescaped(role).alias("role"),
            template.unescaped(content).alias("text"),
        )

    parts = split(text, rf"\Q{template.turn_start}\E")
    return transform(F.slice(parts, 2, size(parts)), parse_turn)

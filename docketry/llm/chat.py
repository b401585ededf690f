"""Repair conversation role sequences at minimum cost and render them with a chat template.

Valid role sequences are modelled as a finite-state automaton. Dynamic programming over it finds the
cheapest merges, relabellings and empty-turn insertions that make a conversation valid. The repair
runs in Python without the message text, which is rendered by Spark expressions and never dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, cached_property, reduce
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    isnull,
    lit,
    lower,
    replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from docketry.llm.corpus import broadcast_if_fits, from_sortable_id, to_sortable_id
from docketry.llm.prefix_sums import in_places, with_running_totals
from docketry.llm.scratch import Scratch
from docketry.workspace import materialize

START_STATE = ""
_STEP_TYPE = pa.struct(
    {
        "message": pa.int32(),
        "role": pa.string(),
        "merged": pa.bool_(),
        "cost": pa.int32(),
    }
)


class RepairStep(NamedTuple):
    """A message index with its repaired role. ``message`` is None for an inserted turn."""

    message: int | None
    role: str
    merged: bool
    cost: int


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions, valid final roles, and the cost of each repair operation.

    ``label`` is the cost of assigning a role to a message whose role is missing or unknown.
    """

    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START_STATE: ("user", "system"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )
    endings: tuple[str, ...] = ("assistant",)
    merge: int = 1
    insert: int = 2
    relabel: int = 3
    label: int = 1

    @property
    def states(self) -> list[str]:
        """The automaton's states: the start state, plus one for each role the last turn can have."""
        return list(self.follows)

    def repair(
        self,
        roles: Sequence[str | None],
        entry_state: str,
        exit_state: str | None,
        turns: Sequence[int] = (),
    ) -> list[RepairStep]:
        """Return the minimum-cost repair steps from ``entry_state`` to ``exit_state``.

        If ``exit_state`` is None, any valid final state is accepted. ``turns`` holds the messages'
        turn numbers in ascending order. If omitted, each message has its own turn.
        """
        exchanges = self._exchanges(roles, turns or range(len(roles)))
        costs, backpointers = self._forward(exchanges, entry_state)
        end_options = (
            [(exit_state, [])]
            if exit_state is not None
            else list(self._closings.items())
        )
        state, steps = min(
            end_options,
            key=lambda end: costs.get(end[0], inf) + _total_repair_cost(end[1]),
        )
        reversed_steps = steps[::-1]
        for exchange, pointers in zip(reversed(exchanges), reversed(backpointers)):
            state, moves = pointers[state]
            for input_role, steps in reversed(moves):
                reversed_steps += [
                    steps[-1]._replace(message=exchange[input_role]),
                    *steps[-2::-1],
                ]
        return reversed_steps[::-1]

    def transfer_costs(
        self, roles: Sequence[str | None], turns: Sequence[int]
    ) -> list[float]:
        """Return the minimum repair cost for each entry and exit state, as a row-major matrix."""
        exchanges = self._exchanges(roles, turns)
        costs_by_entry = [
            self._forward(exchanges, entry_state)[0] for entry_state in self.states
        ]
        return [
            float(costs.get(exit_state, inf))
            for costs in costs_by_entry
            for exit_state in self.states
        ]

    def states_between(self, cost_matrices: np.ndarray) -> list[str | None]:
        """Return the states before, between and after consecutive parts on the minimum-cost path."""
        states = self.states
        costs = np.where(np.array(states) == START_STATE, 0, inf)
        backpointers = []
        for cost_matrix in cost_matrices.reshape(-1, len(states), len(states)):
            totals = costs[:, None] + cost_matrix
            costs = totals.min(axis=0)
            backpointers.append(totals.argmin(axis=0))
        closing_costs = [
            _total_repair_cost(self._closings[s]) if s in self._closings else inf
            for s in states
        ]
        path = [np.argmin(costs + closing_costs)]
        for pointers in reversed(backpointers):
            path.append(pointers[path[-1]])
        return [*(states[index] for index in path[:0:-1]), None]

    def _exchanges(
        self, roles: Sequence[str | None], turns: Sequence[int]
    ) -> list[dict[str, int]]:
        """Group messages into exchanges, each a mapping from role to message index.

        The nth exchange of a turn holds the nth message of each role in that turn.
        """
        exchanges = []
        for message_index, role in enumerate(roles):
            if not message_index or turns[message_index] != turns[message_index - 1]:
                next_exchange = dict.fromkeys(self.follows, len(exchanges))
            input_role = role if role in self.follows else START_STATE
            if next_exchange[input_role] == len(exchanges):
                exchanges.append({})
            exchanges[next_exchange[input_role]][input_role] = message_index
            next_exchange[input_role] += 1
        return exchanges

    def _forward(
        self, exchanges: Iterable[Iterable[str]], entry_state: str
    ) -> tuple[dict, list[dict]]:
        costs, backpointers = {entry_state: 0}, []
        for exchange in map(frozenset, exchanges):
            next_costs, pointers = {}, {}
            for state, cost in costs.items():
                for next_state, (exchange_cost, moves) in self._cheapest_orders(
                    state, exchange
                ).items():
                    if cost + exchange_cost < next_costs.get(next_state, inf):
                        next_costs[next_state], pointers[next_state] = (
                            cost + exchange_cost,
                            (state, moves),
                        )
            costs = next_costs
            backpointers.append(pointers)
        return costs, backpointers

    def _cheapest_orders(
        self, state: str, roles: frozenset[str]
    ) -> dict[str, tuple[int, list]]:
        """Return the minimum cost and moves to consume one message per role, keyed by end state."""
        if (state, roles) not in self._known_orders:
            best = {} if roles else {state: (0, [])}
            for input_role in filter(roles.__contains__, self.follows):
                for move_cost, steps in self._moves[state, input_role]:
                    suffixes = self._cheapest_orders(
                        steps[-1].role, roles - {input_role}
                    )
                    for end_state, (suffix_cost, moves) in suffixes.items():
                        if (
                            end_state not in best
                            or move_cost + suffix_cost < best[end_state][0]
                        ):
                            best[end_state] = move_cost + suffix_cost, [
                                (input_role, steps),
                                *moves,
                            ]
            self._known_orders[state, roles] = best
        return self._known_orders[state, roles]

    @cached_property
    def _known_orders(self) -> dict:
        return {}

    @cached_property
    def _moves(self) -> dict[tuple[str, str], list[tuple[int, list[RepairStep]]]]:
        """The candidate moves for consuming one message, keyed by state and input role.

        An input role of ``START_STATE`` represents a missing or unknown role.
        """

        def generate_moves(state: str, input_role: str) -> Iterator[list[RepairStep]]:
            relabel_cost = self.label if input_role == START_STATE else self.relabel
            if state != START_STATE:
                yield [
                    RepairStep(
                        0,
                        state,
                        True,
                        self.merge + relabel_cost * (state != input_role),
                    )
                ]
            for role, insertions in self._insertions(state).items():
                yield [
                    *insertions,
                    RepairStep(0, role, False, relabel_cost * (role != input_role)),
                ]

        return {
            (state, input_role): [
                (_total_repair_cost(steps), steps)
                for steps in generate_moves(state, input_role)
            ]
            for state in self.states
            for input_role in self.states
        }

    @cached_property
    def _closings(self) -> dict[str, list[RepairStep]]:
        """The shortest sequence of empty turns from each state to a valid final state."""
        closings = {}
        for state in self.states:
            candidates = [
                [*insertions, RepairStep(None, role, False, self.insert)]
                for role, insertions in self._insertions(state).items()
                if role in self.endings
            ]
            if candidates or state in self.endings:
                closings[state] = (
                    [] if state in self.endings else min(candidates, key=len)
                )
        return closings

    def _insertions(self, state: str) -> dict[str, list[RepairStep]]:
        """Map each role reachable from ``state`` to the fewest empty turns to insert before it."""
        insertions = {role: [] for role in self.follows[state]}
        queue = list(self.follows[state])
        for role in queue:
            for next_role in self.follows[role]:
                if next_role not in insertions:
                    insertions[next_role] = [
                        *insertions[role],
                        RepairStep(None, role, False, self.insert),
                    ]
                    queue.append(next_role)
        return insertions


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for rendering a turn as ``opening``, role, newline, text, ``closing``, newline.

    ``joiner`` separates merged messages. To prevent turn injection, an opening or closing marker
    inside a message is escaped by inserting a space after its first character.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    joiner: str = "\n\n"


DEFAULT_RULES = TurnRules()
CHAT_ML = ChatTemplate()


def format_conversations(
    messages_df: DataFrame,
    rules: TurnRules = DEFAULT_RULES,
    template: ChatTemplate = CHAT_ML,
    messages_per_part: int = 1024,
) -> DataFrame:
    """Repair and render the conversations in a DataFrame of ``conv_id, turn, role, text``.

    Returns one row per conversation, regardless of length, with ``conv_id``, the rendered ``text``,
    the ``roles`` of its turns, ``n_messages``, ``n_merged``, ``n_relabelled``, ``n_inserted`` and
    ``cost``. Long conversations are repaired and rendered in parallel, as in
    ``format_conversation_parts``, and only concatenated here.

    Messages are ordered by ``turn``, nulls last. Ties are sorted by text within each role and then
    interleaved: the first message of each role in the order that is cheapest to repair, then the
    second of each, and so on. This keeps a question before its answer. Messages are deduplicated,
    roles are trimmed and lower-cased, null text is treated as empty, and messages with a null id
    form one conversation. Other columns are ignored, and empty input gives an empty result.
    """
    single_part_df, multipart_df = _format_single_and_multipart(
        messages_df, rules, template, messages_per_part
    )
    if multipart_df is None:
        return single_part_df.drop("part")
    sorted_parts = sort_array(collect_list(struct("part", "text", "roles")))
    metric_columns = ("n_messages", "n_merged", "n_relabelled", "n_inserted", "cost")
    concatenated_df = multipart_df.groupBy("conv_id").agg(
        array_join(sorted_parts["text"], "").alias("text"),
        flatten(sorted_parts["roles"]).alias("roles"),
        *(F.sum(name).cast("int").alias(name) for name in metric_columns),
    )
    return single_part_df.drop("part").unionByName(concatenated_df)


def format_conversation_parts(
    messages_df: DataFrame,
    rules: TurnRules = DEFAULT_RULES,
    template: ChatTemplate = CHAT_ML,
    messages_per_part: int = 1024,
) -> DataFrame:
    """Like ``format_conversations``, but return one row per roughly ``messages_per_part`` messages.

    Concatenate the rows in ``part`` order to rebuild a conversation. No task holds a long
    conversation in full, so this supports conversations beyond Spark's 2 GB limit per value.
    """
    single_part_df, multipart_df = _format_single_and_multipart(
        messages_df, rules, template, messages_per_part
    )
    return (
        single_part_df
        if multipart_df is None
        else single_part_df.unionByName(multipart_df)
    )


def _format_single_and_multipart(
    messages_df: DataFrame, rules: TurnRules, template: ChatTemplate, part_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rendered single-part conversations, and the parts of longer ones (or None)."""
    message = struct(
        to_sortable_id("turn").alias("turn"),
        lower(trim("role")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    messages_df = messages_df.select(
        to_sortable_id("conv_id").alias("conv"), message.alias("message")
    )
    counts_df = messages_df.groupBy("conv").count()
    long_conversations_df = materialize(
        counts_df.where(col("count") > part_size), "long-conversations"
    )
    long_ids_df = broadcast_if_fits(long_conversations_df.select("conv"))

    @arrow_udf(from_arrow_type(pa.list_(_STEP_TYPE)))
    def repair_roles(
        roles: pa.Array, entry_states: pa.Array, exit_states: pa.Array, turns: pa.Array
    ) -> pa.Array:
        roles, turns = (
            map(tuple, list_array.to_pylist()) for list_array in (roles, turns)
        )
        steps = map(
            cache(rules.repair),
            roles,
            entry_states.to_pylist(),
            exit_states.to_pylist(),
            turns,
        )
        return pa.array(steps, pa.list_(_STEP_TYPE))

    def repair_and_render(parts_df: DataFrame) -> DataFrame:
        steps = repair_roles("messages.role", "entry", "leave", "messages.turn")
        return _render_parts(parts_df.withColumn("steps", steps), template)

    single_part_df = _collect_messages_by_part(
        messages_df.join(long_ids_df, "conv", "left_anti").withColumn("part", lit(0))
    )
    single_part_df = single_part_df.withColumns(
        {"entry": lit(START_STATE), "leave": lit(None).cast("string")}
    )
    if long_conversations_df.isEmpty():
        return repair_and_render(single_part_df), None
    multipart_df = _split_into_parts(
        messages_df.join(long_ids_df, "conv", "left_semi"), rules, part_size
    )
    return repair_and_render(single_part_df), repair_and_render(
        _add_boundary_states(multipart_df, rules)
    )


def _collect_messages_by_part(messages_df: DataFrame) -> DataFrame:
    sorted_messages = sort_array(collect_set("message")).alias("messages")
    return messages_df.groupBy("conv", "part").agg(sorted_messages)


def _split_into_parts(
    messages_df: DataFrame, rules: TurnRules, part_size: int
) -> DataFrame:
    """Split conversations into parts of up to ``part_size`` exchanges.

    Exchanges are numbered with distributed sorts so that no task holds a whole conversation. Each
    message's turn is replaced by its exchange number, and an exchange never spans two parts.
    """
    one, role = lit(1), col("message.role")
    distinct_df = messages_df.distinct().select("*", "message.turn")
    distinct_df = distinct_df.withColumn(
        "given", when(role.isin(rules.states), role).otherwise(START_STATE)
    )
    with Scratch(messages_df.sparkSession) as scratch:
        distinct_df = scratch.write(
            in_places(distinct_df, "conv", "turn", "given", "message"), "messages"
        )
        exchanges_df = (
            with_running_totals(
                distinct_df, struct("conv", "turn", "given"), scratch, nth=one
            )
            .groupBy("conv", "turn", "nth")
            .agg(collect_list("message").alias("messages"))
        )
        exchanges_df = scratch.write(
            in_places(exchanges_df, "conv", "turn", "nth"), "exchanges"
        )
        numbered_df = (
            with_running_totals(exchanges_df, col("conv"), scratch, number=one)
            .withColumn("message", explode("messages"))
            .withColumn("message", col("message").withField("turn", col("number")))
            .withColumn("part", expr(f"int((number - 1) DIV {part_size})"))
        )
        return materialize(_collect_messages_by_part(numbered_df), "conversation-parts")


def _add_boundary_states(parts_df: DataFrame, rules: TurnRules) -> DataFrame:
    """Add each part's entry and exit states, computed from one small cost matrix per part."""

    @arrow_udf("array<double>")
    def compute_cost_matrix(roles: pa.Array, turns: pa.Array) -> pa.Array:
        costs = map(rules.transfer_costs, roles.to_pylist(), turns.to_pylist())
        return pa.array(costs, pa.list_(pa.float64()))

    def select_boundary_states(conversation: pa.Table) -> pa.Table:
        sorted_parts = conversation.sort_by("part")
        states = rules.states_between(
            sorted_parts["costs"].combine_chunks().flatten().to_numpy()
        )
        states = pa.array(states, pa.string())
        columns = [sorted_parts["conv"], sorted_parts["part"], states[:-1], states[1:]]
        return pa.table(columns, ["conv", "part", "entry", "leave"])

    costs_df = parts_df.select(
        "conv",
        "part",
        compute_cost_matrix("messages.role", "messages.turn").alias("costs"),
    )
    schema = "conv long, part int, entry string, leave string"
    states_df = costs_df.groupBy("conv").applyInArrow(select_boundary_states, schema)
    return parts_df.join(states_df, ["conv", "part"])


def _render_parts(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    closing = lit(f"{template.closing}\n")

    def get_source_message(step: Column) -> Column:
        return get("messages", step["message"])

    def escape_marker(text: Column, marker: str) -> Column:
        return replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))

    def render_step(step: Column, index: Column) -> Column:
        previous_closing = when((index > 0) | (col("entry") != START_STATE), closing)
        header = concat_ws(
            "", previous_closing, lit(template.opening), step["role"], lit("\n")
        )
        text = reduce(
            escape_marker,
            (template.opening, template.closing),
            get_source_message(step)["text"],
        )
        return concat_ws(
            "", when(step["merged"], template.joiner).otherwise(header), text
        )

    def is_relabelled(step: Column) -> Column:
        return step["message"].isNotNull() & ~step["role"].eqNullSafe(
            get_source_message(step)["role"]
        )

    text = concat_ws(
        "", transform("steps", render_step), when(isnull("leave"), closing)
    )
    return parts_df.select(
        from_sortable_id("conv").alias("conv_id"),
        "part",
        text.alias("text"),
        F.filter("steps", lambda step: ~step["merged"])["role"].alias("roles"),
        size("messages").alias("n_messages"),
        size(F.filter("steps", lambda step: step["merged"])).alias("n_merged"),
        size(F.filter("steps", is_relabelled)).alias("n_relabelled"),
        (size("steps") - size("messages")).alias("n_inserted"),
        aggregate("steps.cost", lit(0), lambda total, cost: total + cost).alias("cost"),
    )


def _total_repair_cost(steps: Iterable[RepairStep]) -> int:
    return sum(step.cost for step in steps)

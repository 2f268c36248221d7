"""Format conversations for training using only built-in column expressions.

A template defines a finite-state machine over roles and the text segments that each turn emits.
The machine runs over blocks of turns, so a conversation does not have to fit in one task. Each block
is reduced to a small mapping from entry state to exit state, the mappings are composed per conversation,
and each block is then replayed from its entry state. Rows with the same turn number and role are
pre-aggregated into a count, so duplicates do not increase the block size.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Placeholders in segment patterns for the turn's escaped role and text.
ROLE, TEXT = "{role}", "{text}"
# Absorbing state entered after a disallowed transition.
INVALID = "invalid"
TURNS_PER_BLOCK = 256


@dataclass(frozen=True)
class Segment:
    """A text segment emitted for every turn. It counts towards the training loss for roles in ``loss_roles``."""

    name: str
    pattern: str
    loss_roles: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format and the state machine that validates its role order.

    ``transitions[state][role]`` is the next state; the first state listed is the initial state.
    ``control_strings`` are reserved for the template. Each must have at least two characters and
    contain no backslash.
    """

    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    segments: tuple[Segment, ...]
    control_strings: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.control_strings or any(
            len(text) < 2 or "\\" in text for text in self.control_strings
        ):
            raise ValueError(
                "control strings need two or more characters, and no backslash"
            )
        target_states = {
            state
            for role_transitions in self.transitions.values()
            for state in role_transitions.values()
        }
        if (
            INVALID in self.transitions
            or not target_states.union(self.final_states) <= self.transitions.keys()
        ):
            raise ValueError(
                f"every state needs an entry in transitions, and none may be called {INVALID!r}"
            )

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert a backslash after the first character of every control string."""
        control_pattern = "|".join(rf"\Q{string}\E" for string in self.control_strings)
        return F.regexp_replace(
            F.replace(text, F.lit("\\"), F.lit("\\\\")),
            rf"(?s)(?={control_pattern}).",
            r"$0\\",
        )

    def after(self, state: Column, role: Column, turn_count: Column) -> Column:
        """Return the state reached from ``state`` after ``turn_count`` consecutive turns by ``role``."""
        next_state = F.lit(INVALID)
        for source, role_transitions in self.transitions.items():
            for allowed_role, target in role_transitions.items():
                # Repeating a role passes through a few states and then enters a cycle.
                path = []
                while target not in path:
                    path.append(target)
                    target = self.transitions.get(target, {}).get(allowed_role, INVALID)
                cycle_start = path.index(target)
                path_index = F.least(
                    turn_count - 1,
                    cycle_start
                    + F.pmod(turn_count - 1 - cycle_start, len(path) - cycle_start),
                ).cast("int")
                next_state = F.when(
                    (state == source) & (role == allowed_role), F.lit(path)[path_index]
                ).otherwise(next_state)
        return next_state


def unescape(text: Column) -> Column:
    """Reverse ``ChatTemplate.escape`` by replacing each backslash escape with the escaped character."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


CHATML = ChatTemplate(
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final_states=("answered",),
    segments=(
        Segment("header", f"<|im_start|>{ROLE}\n"),
        Segment("body", TEXT, loss_roles=("assistant",)),
        Segment("footer", "<|im_end|>\n"),
    ),
    control_strings=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)


def _collect_sorted(*columns: Column | str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns)))


def _prefix_scan(
    items: Column, initial: Column, step_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``initial`` followed by the accumulated value after each item."""
    return F.aggregate(
        items,
        F.array(initial),
        lambda acc, item: F.array_append(acc, step_fn(F.element_at(acc, -1), item)),
    )


def _compute_run_entry_states(
    turns: DataFrame, template: ChatTemplate, turns_per_block: int
) -> DataFrame:
    """Compute the entry state (``entered``) and preceding turn count (``turns_before``) of each ``run``.

    A run is the group of rows in a conversation with the same turn number and role.
    """

    def apply_run(state: Column, run: Column) -> Column:
        return template.after(state, run["run"]["role"], run["size"])

    def apply_block(state: Column, block: Column) -> Column:
        return F.get(block["outcomes"], F.array_position(states, state) - 1)

    def explode_with_entry_states(
        df: DataFrame, step_fn: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Explode ``items``, adding each item's entry state and preceding turn count."""
        entry_states = _prefix_scan(F.col("items"), F.col("entered"), step_fn)
        turn_offsets = _prefix_scan(
            F.col("items"), F.col("turns_before"), lambda acc, item: acc + item["size"]
        )
        zipped = F.arrays_zip(
            "items", entry_states.alias("entered"), turn_offsets.alias("turns_before")
        )
        return df.select(F.inline(F.slice(zipped, 1, F.size("items")))).select(
            "items.*", "entered", "turns_before"
        )

    states = F.lit([*template.transitions, INVALID])
    block_key = F.struct(
        "run.conv_id", F.expr(f"run.place div {turns_per_block:d}").alias("number")
    ).alias("block")
    runs = turns.groupBy("run").agg(F.count("*").alias("size"))
    blocks = runs.groupBy(block_key).agg(
        _collect_sorted("run", "size").alias("items"), F.sum("size").alias("size")
    )

    exit_states = F.transform(
        states, lambda state: F.aggregate("items", state, apply_run)
    ).alias("outcomes")
    conversation_blocks = blocks.groupBy("block.conv_id").agg(
        _collect_sorted("block", "size", exit_states).alias("items")
    )
    with_initial_state = conversation_blocks.withColumns(
        {"entered": states[0], "turns_before": F.lit(0).cast("long")}
    )
    block_entry_states = explode_with_entry_states(
        with_initial_state, apply_block
    ).select("block", "entered", "turns_before")
    return explode_with_entry_states(
        blocks.join(block_entry_states, "block"), apply_run
    ).drop("size")


def validate_turns(
    conversations: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Return every turn with its zero-based ``position`` in the conversation and the resulting ``state``.

    Rows are ordered by ``turn`` (nulls last), then by role and text. Duplicates are kept. A null role or
    text is treated as empty, and rows with a null ``conv_id`` form one conversation. The state is
    ``INVALID`` from the first turn that the template disallows onwards. Other columns are ignored.
    """
    turn_order = F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1)).alias(
        "place"
    )
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turns = conversations.select(
        F.struct("conv_id", turn_order, role).alias("run"), text
    )
    run_row_number = F.row_number().over(Window.partitionBy("run").orderBy("text"))
    numbered_turns = turns.join(
        _compute_run_entry_states(turns, template, turns_per_block), "run"
    ).withColumn("in_run", run_row_number)
    return numbered_turns.select(
        "run.conv_id",
        (F.col("turns_before") + F.col("in_run") - 1).alias("position"),
        "run.role",
        "text",
        template.after(F.col("entered"), F.col("run.role"), F.col("in_run")).alias(
            "state"
        ),
    )


def format_segments(
    conversations: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Render one row per segment of each turn, with its ``text``, its ``loss`` mask and the turn's ``state``.

    Sort by ``position`` and ``segment_no`` to reconstruct a conversation. Long or out-of-order turns are never
    dropped; see ``validate_turns`` for how nulls and duplicates are ordered. Empty input returns no rows.
    Control strings in a text or role are escaped, as are line feeds in a role.
    """
    substitutions = {
        ROLE: F.replace(template.escape(F.col("role")), F.lit("\n"), F.lit("\\\n")),
        TEXT: template.escape(F.col("text")),
    }
    placeholder_pattern = f"({re.escape(ROLE)}|{re.escape(TEXT)})"
    segments = [
        F.struct(
            F.lit(segment_no).alias("segment_no"),
            F.lit(segment.name).alias("segment"),
            F.concat(
                *(
                    substitutions.get(part, F.lit(part))
                    for part in re.split(placeholder_pattern, segment.pattern)
                )
            ).alias("text"),
            F.col("role").isin(*segment.loss_roles).alias("loss"),
        )
        for segment_no, segment in enumerate(template.segments)
    ]
    turns = validate_turns(conversations, template, turns_per_block)
    return turns.select("conv_id", "position", "state", F.inline(F.array(*segments)))


def join_segments(segments: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Aggregate to one row per conversation, with its ``formatted`` text and ordered ``segments``.

    Each conversation must fit in a single row. It is ``valid`` if the template allows every turn, and
    ``complete`` if it ends in a final state.
    """
    sorted_segments = _collect_sorted("position", "segment_no", "text", "loss")
    conversations = segments.groupBy("conv_id").agg(
        sorted_segments.alias("segments"), F.max_by("state", "position").alias("state")
    )
    return conversations.select(
        "conv_id",
        F.array_join(F.col("segments.text"), "").alias("formatted"),
        "segments",
        (F.col("state") != INVALID).alias("valid"),
        F.col("state").isin(*template.final_states).alias("complete"),
    )

"""Repair conversation structure with minimum-cost edits.

A valid conversation is empty, or has an optional system message followed by alternating user and assistant messages,
ending with the assistant. Roles are matched on their first character. Spark sorts the messages and detects faults;
only one character per message is passed to :mod:`fishladder.llm.auction`, which chooses the edits.

A conversation that exceeds the block size is split into blocks. A backward min-plus scan over their
transition cost matrices gives each block's exit prices. A forward scan then chains the shortest paths to
give each block's entry state. The edits do not depend on the block boundaries.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishladder.functions.numbers import is_true, int_div
from fishladder.llm.auction import (
    END,
    NOBODY,
    STATES,
    UNUSABLE,
    EditCosts,
    Lattice,
    transition_costs,
)
from fishladder.llm.documents import digest, text_or_empty
from fishladder.operators.blocks import (
    BLOCK,
    full_frame,
    with_row_numbers,
    with_running_totals,
)
from fishladder.operators.scans import followed_by, with_exclusive_scan
from fishladder.operators.skew import lookup
from fishladder.scratch import Workspace, spool

MESSAGES_PER_BLOCK = 256
FAULTS = ("blank", "duplicate", "truncated")
# Characters treated as whitespace, and the punctuation that ends a complete message.
WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_TERMINATORS = (".", "!", "?")
# Allowed pairs of consecutive role initials.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_MESSAGE_COLUMNS = ["conversation", "turn", "role", "text"]
_BLOCK_KEY = ["conversation", BLOCK]
# A message's own edit, one insertion before it, and two after a lone system message.
_MAX_EDITS_PER_MESSAGE = 4
_EDITS_TYPE = pa.list_(
    pa.struct({"edit": pa.string(), "new_role": pa.string(), "cost": pa.int64()})
)


def plan_repairs(
    messages_df: DataFrame,
    costs: EditCosts = EditCosts(),
    messages_per_block: int = MESSAGES_PER_BLOCK,
) -> DataFrame:
    """Find the minimum-cost edits that make each conversation (``conv_id``, ``turn``, ``role``, ``text``) valid.

    A message has at most one ``fault``, the first that applies: ``blank`` (null, empty or only whitespace),
    ``duplicate`` (same role and text as an earlier message in the conversation) or ``truncated`` (does not end in a
    period, exclamation mark or question mark). Blank and duplicate messages are always deleted.

    Messages are ordered by turn, role and text, nulls first, so extra copies of a row are flagged as duplicates.
    A null or unknown role is never kept. Rows with a null ``conv_id`` form one conversation. Ties between
    equal-cost repairs are broken lexicographically by edit name. Texts may have any length, other columns
    are ignored, and empty input produces empty output.

    Returns:
        One row per edit: ``conv_id``; ``step``, increasing within a conversation; ``edit`` (``keep``, ``rerole``,
        ``delete`` or ``insert``); its ``cost``; and ``new_role``, null for a deletion. These are followed by the
        message's ``turn``, ``role``, ``text`` and ``fault``, and ``illegal``, which flags an invalid role transition
        from the previous message. An insertion has an empty text and nulls in the other message columns.
    """
    keyed_df = messages_df.select(
        F.struct("conv_id").alias("conversation"), *_MESSAGE_COLUMNS[1:]
    )
    long_df = spool(
        keyed_df.groupBy("conversation")
        .count()
        .where(F.col("count") > messages_per_block),
        "long-conversations",
    )
    sized_df = lookup(keyed_df, long_df, ["conversation"], _MESSAGE_COLUMNS[1:], "left")

    short_df = (
        sized_df.where(F.isnull("count")).drop("count").repartition("conversation")
    )
    prepared_df = _with_faults(
        short_df.withColumns(
            {BLOCK: F.lit(0).cast("long"), "seen_before": F.lit(False)}
        )
    ).withColumns(
        {
            "pattern": F.concat("pattern", F.lit(END)),
            "entry": F.lit(NOBODY),
            "exit_prices": _zero_exit_prices(),
        }
    )
    if not long_df.isEmpty():
        prepared_df = prepared_df.unionByName(
            _prepare_long_conversations(
                sized_df.where(F.isnotnull("count")), costs, messages_per_block
            )
        )
    return _build_edit_rows(prepared_df, costs, messages_per_block)


def apply_repairs(edits_df: DataFrame) -> DataFrame:
    """Return the repaired messages, with ``turn`` renumbered from 0 and the old value in ``original_turn``."""
    retained_df = edits_df.where(F.col("edit") != "delete").select(
        "conv_id", "step", "turn", "new_role", "text"
    )
    numbered_df = with_running_totals(
        spool(retained_df, "repaired-messages"),
        ["conv_id"],
        "step",
        {"n_kept": F.lit(1)},
    )
    return numbered_df.selectExpr(
        "conv_id",
        "n_kept - 1 AS turn",
        "new_role AS role",
        "text",
        "turn AS original_turn",
    )


def summarize_repairs(edits_df: DataFrame) -> DataFrame:
    """Count missing turns (``gaps``), faults and invalid role transitions per conversation, and sum the cost."""
    turn_span = F.max("turn").cast("decimal(20, 0)") - F.min("turn") + 1
    return edits_df.groupBy("conv_id").agg(
        F.zeroifnull(turn_span - F.count_distinct("turn"))
        .try_cast("long")
        .alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS),
        F.count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
    )


def _with_faults(messages_df: DataFrame) -> DataFrame:
    """Add each message's zero-based ``place``, its ``fault``, the ``previous`` role initial and the block ``pattern``.

    The input should already be partitioned by block, to avoid shuffling the texts for each window.
    """
    order_window = Window.partitionBy(*_BLOCK_KEY).orderBy(
        *_MESSAGE_COLUMNS[1:], "copy"
    )
    duplicate_window = Window.partitionBy(*_BLOCK_KEY, "role", "text").orderBy("turn")
    last_char = F.right(F.rtrim(text_or_empty(), F.lit(WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("seen_before") | (F.col("copy") > 1), "duplicate")
        .when(~last_char.isin(*SENTENCE_TERMINATORS), "truncated")
    )
    initial = F.when(
        F.substring("role", 1, 1).isin(*"sua"), F.substring("role", 1, 1)
    ).otherwise("x")
    symbol = F.when(F.isnull("fault"), initial).when(
        F.col("fault") == "truncated", F.upper(initial)
    )
    return (
        messages_df.withColumn("copy", F.row_number().over(duplicate_window))
        .withColumns({"fault": fault, "initial": initial})
        .withColumns(
            {
                "place": F.row_number().over(order_window) - 1,
                "previous": F.lag("initial").over(order_window),
                "pattern": F.array_join(
                    F.collect_list(symbol.otherwise(UNUSABLE)).over(
                        full_frame(order_window)
                    ),
                    "",
                ),
            }
        )
        .drop("copy", "seen_before")
    )


def _prepare_long_conversations(
    messages_df: DataFrame, costs: EditCosts, block_size: int
) -> DataFrame:
    """Split long conversations into blocks, flag faults, and add each block's ``entry`` and ``exit_prices``."""
    with Workspace(messages_df.sparkSession, "conversation-blocks") as workspace:
        flagged_df = workspace.spool(
            _with_faults(
                _split_into_blocks(messages_df, block_size, workspace).repartition(
                    *_BLOCK_KEY
                )
            )
        )
        blocks_df = workspace.spool(
            flagged_df.groupBy(*_BLOCK_KEY, "pattern").agg(
                F.max_by("initial", "place").alias("closer")
            )
        )
        successors_df = blocks_df.select(
            "conversation", (F.col(BLOCK) - 1).alias(BLOCK), F.lit("").alias("ending")
        )
        patterns_df = blocks_df.join(successors_df, _BLOCK_KEY, "left").select(
            *_BLOCK_KEY,
            F.concat("pattern", F.coalesce("ending", F.lit(END))).alias("pattern"),
        )
        predecessors_df = blocks_df.select(
            "conversation", (F.col(BLOCK) + 1).alias(BLOCK), "closer"
        )
        states_df = _with_entry_states(
            _with_exit_prices(patterns_df, costs, workspace), costs, workspace
        )
        joined_df = (
            flagged_df.drop("pattern")
            .join(states_df, _BLOCK_KEY)
            .join(predecessors_df, _BLOCK_KEY, "left")
        )
        return spool(
            joined_df.withColumn("previous", F.coalesce("previous", "closer")).drop(
                "closer"
            ),
            "long-messages",
        )


def _split_into_blocks(
    messages_df: DataFrame, block_size: int, workspace: Workspace
) -> DataFrame:
    """Add ``BLOCK`` and ``seen_before``, which is true if an earlier block has the same role and text.

    A sort cannot spread identical rows across partitions, so they are counted first and exploded into numbered copies.
    """
    last_copy = F.col("count") - 1
    copies_df = (
        messages_df.groupBy(*_MESSAGE_COLUMNS)
        .count()
        .withColumn(
            "pile", F.explode(F.sequence(F.lit(0), last_copy, F.lit(block_size)))
        )
        .repartition(*_MESSAGE_COLUMNS, "pile")
        .select(
            *_MESSAGE_COLUMNS,
            F.explode(
                F.sequence("pile", F.least(F.col("pile") + block_size - 1, last_copy))
            ),
        )
    )
    numbered_df = with_row_numbers(
        workspace.spool(copies_df), copies_df.columns, workspace.spool
    ).withColumns(
        {
            BLOCK: int_div("row_no", block_size),
            "content": digest(F.struct(F.isnull("role"), "role", "text")),
        }
    )
    spans_df = numbered_df.groupBy("conversation", "content").agg(
        F.min(BLOCK).alias("first"), F.max(BLOCK).alias("last")
    )
    duplicates_df = workspace.spool(spans_df.where(F.col("first") < F.col("last")))
    joined_df = lookup(
        numbered_df, duplicates_df, ["conversation", "content"], ["row_no"], "left"
    )
    return joined_df.select(
        *_MESSAGE_COLUMNS,
        BLOCK,
        is_true(F.col("first") < F.col(BLOCK)).alias("seen_before"),
    )


def _with_exit_prices(
    blocks_df: DataFrame, costs: EditCosts, workspace: Workspace
) -> DataFrame:
    @F.arrow_udf("array<array<long>>")
    def compute_cost_matrices(patterns: pa.Array) -> pa.Array:
        return pa.array(
            [transition_costs(pattern, costs) for pattern in patterns.to_pylist()],
            pa.list_(pa.list_(pa.int64())),
        )

    def min_plus_multiply(later: Column, earlier: Column) -> Column:
        def get_min_cost(cost_row: Column, target: int) -> Column:
            return F.least(*(cost_row[via] + later[via][target] for via in STATES))

        return F.transform(
            earlier,
            lambda cost_row: F.array(
                *(get_min_cost(cost_row, target) for target in STATES)
            ),
        )

    scanned_df = with_exclusive_scan(
        blocks_df,
        ["conversation"],
        compute_cost_matrices("pattern"),
        min_plus_multiply,
        workspace,
        backwards=True,
    )
    prices = F.coalesce(
        F.transform("carry", lambda cost_row: F.array_min(cost_row)),
        _zero_exit_prices(),
    )
    return scanned_df.select(*blocks_df.columns, prices.alias("exit_prices"))


def _with_entry_states(
    blocks_df: DataFrame, costs: EditCosts, workspace: Workspace
) -> DataFrame:
    @F.arrow_udf("array<int>")
    def compute_exit_states(patterns: pa.Array, prices: pa.Array) -> pa.Array:
        lattices = (
            Lattice(*block, costs)
            for block in zip(patterns.to_pylist(), prices.to_pylist(), strict=True)
        )
        return pa.array(
            [
                [lattice.edits_from(state)[1] for state in STATES]
                for lattice in lattices
            ],
            pa.list_(pa.int32()),
        )

    scanned_df = with_exclusive_scan(
        blocks_df,
        ["conversation"],
        compute_exit_states("pattern", "exit_prices"),
        followed_by,
        workspace,
    )
    return scanned_df.select(
        *blocks_df.columns,
        F.coalesce(F.col("carry")[NOBODY], F.lit(NOBODY)).alias("entry"),
    )


def _zero_exit_prices() -> Column:
    return F.array_repeat(F.lit(0).cast("long"), len(STATES))


def _build_edit_rows(
    prepared_df: DataFrame, costs: EditCosts, block_size: int
) -> DataFrame:
    @F.arrow_udf("array<struct<edit: string, new_role: string, cost: long>>")
    def compute_edits(
        positions: pa.Array,
        patterns: pa.Array,
        entry_states: pa.Array,
        exit_prices: pa.Array,
    ) -> pa.Array:
        solve = cache(lambda *block: _edits_by_message(*block, costs))
        blocks = zip(
            patterns.to_pylist(),
            entry_states.to_pylist(),
            map(tuple, exit_prices.to_pylist()),
            strict=True,
        )
        return pa.array(
            [
                solve(*block)[pos]
                for pos, block in zip(positions.to_pylist(), blocks, strict=True)
            ],
            _EDITS_TYPE,
        )

    edit = F.col("made.edit")
    is_original = edit != "insert"
    exploded_edits = F.posexplode(
        compute_edits("place", "pattern", "entry", "exit_prices")
    ).alias("number", "made")
    return prepared_df.select("*", exploded_edits).select(
        "conversation.conv_id",
        (
            (F.col(BLOCK) * block_size + F.col("place")) * _MAX_EDITS_PER_MESSAGE
            + F.col("number")
        ).alias("step"),
        edit,
        "made.cost",
        F.when(edit == "keep", F.col("role"))
        .otherwise(F.col("made.new_role"))
        .alias("new_role"),
        *(F.when(is_original, F.col(name)).alias(name) for name in ("turn", "role")),
        F.when(is_original, F.col("text")).otherwise("").alias("text"),
        F.when(is_original, F.col("fault")).alias("fault"),
        F.when(
            is_original,
            is_true(~F.concat("previous", "initial").isin(*VALID_ROLE_TRANSITIONS)),
        ).alias("illegal"),
    )


def _edits_by_message(
    pattern: str, entry_state: int, exit_prices: tuple[int, ...], costs: EditCosts
) -> list[list[tuple]]:
    """Group a block's edits by message. Insertions attach to the next message, or to the last if none follows."""
    by_message: list[list[tuple]] = [[]]
    for arc in Lattice(pattern, exit_prices, costs).edits_from(entry_state)[0]:
        by_message[-1].append((arc.edit, arc.role, arc.cost))
        if arc.edit != "insert":
            by_message.append([])
    *preceding, last, trailing_inserts = by_message
    return [*preceding, last + trailing_inserts]

"""Match study-defined patterns, such as "up, pause, down", against each run's sequence of reads.

Each run is encoded as a string. A step from one read to the next appends P if it includes a pause, then U or D if
it moves up or down. Rules are regular expressions over these letters.

Strings are matched in blocks. For a multi-block run, the per-block transition tables of the two automata in
:mod:`fishladder.functions.automata` are composed in a backward scan and then a forward scan. This gives every
block its entry state and its lookahead state, so a match can be of any length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishladder.functions.automata import AT_END, IDLE, Matcher
from fishladder.functions.clock import to_micros
from fishladder.operators import blocks, tracks
from fishladder.operators.blocks import BLOCK
from fishladder.operators.scans import followed_by, with_exclusive_scan
from fishladder.operators.skew import broadcast_if_small, lookup
from fishladder.scratch import Workspace

PAUSE, UP, DOWN = ALPHABET = "PUD"

_RUN_KEY = ["tag", "run"]
_STEP_ENDPOINT_COLUMNS = ["previous_seq", "seq", "previous_ts", "ts"]
_FRAGMENT_TYPE = pa.struct(
    {
        "rule_no": pa.int32(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "opens": pa.bool_(),
    }
)


def match_rules(
    steps: DataFrame,
    rules: Mapping[str, str],
    gap_s: float,
    pause_s: float,
    work: Workspace,
) -> DataFrame:
    """Return one row per non-overlapping, leftmost-longest match of each named rule.

    ``match_no`` starts at 1 for each rule and run. A match spans from the earlier read of its first step to
    the later read of its last. Empty matches are ignored, and malformed rules are rejected before any job runs.

    Args:
        steps: The output of :func:`fishladder.operators.tracks.with_previous_read`.
    """
    matchers = [Matcher(rule, ALPHABET) for rule in rules.values()]
    encoded = _with_matcher_context(
        work.spool(_encode_steps(steps, gap_s, pause_s, work)), matchers, work
    )

    first = F.col("letters")[F.col("start")]
    last = F.col("letters")[F.col("stop") - 1]
    fragments = encoded.select("*", F.inline(_match_fragments(matchers))).select(
        F.lit(list(rules)).cast("array<string>")[F.col("rule_no")].alias("rule"),
        *_RUN_KEY,
        first["letter_no"].alias("letter_no"),
        "opens",
        (F.col("stop") - F.col("start")).alias("n_letters"),
        *(
            (first if name.startswith("previous") else last)[name].alias(name)
            for name in _STEP_ENDPOINT_COLUMNS
        ),
    )
    match_starts = {"match_no": F.col("opens").cast("int")}
    numbered = blocks.with_running_totals(
        work.spool(fragments), ["rule", *_RUN_KEY], "letter_no", match_starts
    )
    return numbered.groupBy("rule", *_RUN_KEY, "match_no").agg(
        F.sum("n_letters").alias("n_letters"),
        F.min_by("previous_seq", "letter_no").alias("first_seq"),
        F.max_by("seq", "letter_no").alias("last_seq"),
        F.min("previous_ts").alias("match_start"),
        F.max("ts").alias("match_stop"),
    )


def _encode_steps(
    steps: DataFrame, gap_s: float, pause_s: float, work: Workspace
) -> DataFrame:
    """Encode each block of a run as a string (``word``), keeping each letter's two source reads in ``letters``."""
    pause = F.when(F.col("gap_us") >= to_micros(pause_s), PAUSE)
    move = F.when(F.expr("antenna > previous_antenna"), UP).when(
        F.expr("antenna < previous_antenna"), DOWN
    )
    is_run_start = tracks.is_run_start(gap_s)
    events = steps.withColumns(
        {"pause": F.when(~is_run_start, pause), "move": F.when(~is_run_start, move)}
    )
    events = events.where(is_run_start | F.coalesce("pause", "move").isNotNull())
    numbered = tracks.compute_running_counts(
        events,
        {"run": is_run_start, "step_no": F.lit(True)},
        ["pause", "move", *_STEP_ENDPOINT_COLUMNS],
        work,
    )
    letter = F.struct(
        (2 * F.col("step_no") + F.col("half")).alias("letter_no"),
        "letter",
        *_STEP_ENDPOINT_COLUMNS,
    )
    return (
        numbered.select(
            "*", F.posexplode(F.array("pause", "move")).alias("half", "letter")
        )
        .where(F.isnotnull("letter"))
        .groupBy(*_RUN_KEY, blocks.row_block("step_no").alias(BLOCK))
        .agg(F.sort_array(F.collect_list(letter)).alias("letters"))
        .withColumn("word", F.array_join("letters.letter", ""))
    )


def _with_matcher_context(
    encoded: DataFrame, matchers: Sequence[Matcher], work: Workspace
) -> DataFrame:
    """Add each rule's lookahead state after a block (``outlooks``) and entry state before it (``states``)."""
    initial_states = {"outlooks": AT_END, "states": IDLE}
    defaults = {
        name: F.array_repeat(F.lit(state), len(matchers))
        for name, state in initial_states.items()
    }
    multi_block_runs = work.spool(
        encoded.groupBy(*_RUN_KEY).count().where(F.col("count") > 1)
    )
    if multi_block_runs.isEmpty():
        return encoded.withColumns(defaults)
    transitions_type = pa.list_(pa.list_(pa.int32()))

    @F.arrow_udf("array<array<int>>")
    def compute_backward_transitions(words: pa.Array) -> pa.Array:
        return pa.array(
            [
                [matcher.outlooks_before(word) for matcher in matchers]
                for word in words.to_pylist()
            ],
            transitions_type,
        )

    @F.arrow_udf("array<array<int>>")
    def compute_forward_transitions(words: pa.Array, lookaheads: pa.Array) -> pa.Array:
        rows = zip(words.to_pylist(), lookaheads.to_pylist(), strict=True)
        transitions = [
            [
                matcher.states_after(word, lookahead[i])
                for i, matcher in enumerate(matchers)
            ]
            for word, lookahead in rows
        ]
        return pa.array(transitions, transitions_type)

    def propagate_states(
        df: DataFrame, name: str, transitions: Column, backwards: bool
    ) -> DataFrame:
        scanned = with_exclusive_scan(
            df,
            _RUN_KEY,
            transitions,
            lambda a, b: F.zip_with(a, b, followed_by),
            work,
            backwards,
        )
        boundary_states = F.transform(
            "carry", lambda table: table[initial_states[name]]
        )
        return scanned.select(
            *df.columns, F.coalesce(boundary_states, defaults[name]).alias(name)
        )

    context = lookup(encoded, multi_block_runs, _RUN_KEY, [BLOCK]).select(
        *_RUN_KEY, BLOCK, "word"
    )
    context = propagate_states(
        context, "outlooks", compute_backward_transitions("word"), backwards=True
    )
    context = propagate_states(
        context,
        "states",
        compute_forward_transitions("word", "outlooks"),
        backwards=False,
    )
    joined = encoded.join(
        broadcast_if_small(work.spool(context.drop("word"))), [*_RUN_KEY, BLOCK], "left"
    )
    return joined.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def _match_fragments(matchers: Sequence[Matcher]) -> Column:
    @F.arrow_udf("array<struct<rule_no: int, start: int, stop: int, opens: boolean>>")
    def match(words: pa.Array, states: pa.Array, lookaheads: pa.Array) -> pa.Array:
        @lru_cache(4096)
        def match_block(
            word: str, entry_states: tuple[int, ...], lookahead: tuple[int, ...]
        ) -> list[tuple]:
            matches = (
                matcher.match(word, entry_states[i], lookahead[i])[0]
                for i, matcher in enumerate(matchers)
            )
            return [
                (rule_no, *fragment)
                for rule_no, fragments in enumerate(matches)
                for fragment in fragments
            ]

        contexts = (map(tuple, column.to_pylist()) for column in (states, lookaheads))
        return pa.array(
            list(map(match_block, words.to_pylist(), *contexts)),
            pa.list_(_FRAGMENT_TYPE),
        )

    return match("word", "states", "outlooks")

"""Format conversations into training windows that fit a token budget.

A turn is serialized as ``<|im_start|>role\\ntext<|im_end|>\\n``. Window boundaries fall between
turns and are chosen from prefix sums of the token counts. Each window after the first repeats the
system turn and recent history as context. The loss mask covers each assistant text only in the
window where it first appears.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    substring,
)

from lakewarden.frames import broadcast_if_small, materialize, union_all
from lakewarden.llm.arrays import to_string_array
from lakewarden.llm.tasks import map_batches, map_groups
from lakewarden.llm.tokens import Tokenizer

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SYSTEM, ASSISTANT = "system", "assistant"

# Chat models use one token for each of the two markers, plus one for the trailing newline.
MARKER_TOKENS = 3

_WINDOW_SCHEMA = """conv_id long, section long, window int, text string, n_tokens long, repeated_turns int,
    loss_spans array<struct<start: long, length: long>>"""
_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_windows long"""
_ESCAPE_PATTERN = re.compile(r"<(?=\\*\|)")
_UNESCAPE_PATTERN = re.compile(r"<\\(?=\\*\|)")
_ROW_BATCH_SIZE = 1024
_RANGE_KEY_CHARS = 64


def escape(text: str) -> str:
    r"""Escape all control tokens by adding a backslash to every ``<|``, ``<\|`` and so on."""
    return _ESCAPE_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub("<", text)


def parse_turns(window: str) -> list[tuple[str, str]]:
    """Parse a formatted window back into its original (role, text) pairs."""
    bodies = (turn.removesuffix(TURN_END) for turn in window.split(TURN_START)[1:])
    turns = (unescape(body).split("\n", 1) for body in bodies)
    return [
        (role.replace("%0A", "\n").replace("%25", "%"), text) for role, text in turns
    ]


def format_conversations(
    turns_df: DataFrame,
    tokenizer: Tokenizer,
    *,
    max_tokens: int = 2048,
    history_turns: int = 4,
    history_tokens: int = 512,
    section_turns: int = 4096,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    ``section`` and ``window`` define the window order. Each window has its ``text``, ``n_tokens``,
    the number of leading ``repeated_turns`` and ``loss_spans`` in zero-based code points. History
    is limited by ``history_turns`` and ``history_tokens``, and is trimmed to fit the first new
    turn. Turns are never truncated: one that does not fit alongside the system turn produces a
    window that exceeds the budget.

    A conversation with more than ``section_turns`` rows is marked ``split`` and divided into
    sections of that many rows, regardless of turn numbers, so that separate tasks can format them.
    Each section starts a new window, which repeats the system turn and history as usual.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are
    dropped. Other columns are ignored, and empty input returns no rows.
    """
    normalized_df = turns_df.selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    ).filter("conv_id IS NOT NULL")
    formatter = _WindowFormatter(tokenizer, max_tokens, history_turns, history_tokens)
    sort_cols = [desc("repeated"), asc_nulls_last("turn"), "role", "text"]

    def build_windows(df: DataFrame, split: bool) -> DataFrame:
        formatted_df = map_groups(
            df, ["conv_id", "section"], sort_cols, formatter.format, _WINDOW_SCHEMA
        )
        return formatted_df.withColumn("split", lit(split))

    section_counts_df = normalized_df.groupBy("conv_id").agg(
        ceil(count("*") / section_turns).alias("sections")
    )
    long_convs_df = broadcast_if_small(
        materialize(section_counts_df.filter("sections > 1"), "long-conversations")
    )
    unsplit_df = normalized_df.join(long_convs_df, "conv_id", "left_anti")
    unsplit_df = unsplit_df.selectExpr(
        "*", "0L AS section", "false AS repeated", "true AS may_open"
    )
    split_df = _assign_sections(
        normalized_df.join(long_convs_df, "conv_id"), section_turns, history_turns
    )
    return build_windows(unsplit_df, split=False).unionByName(
        build_windows(split_df, split=True)
    )


def digest_conversations(
    windows_df: DataFrame, *, as_formatted: bool = False
) -> DataFrame:
    """Parse windows into one digest row per conversation, to verify that formatting is lossless.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for all ``n_turns``, and
    ``loss_sha256`` hashes the ``loss_chars`` unescaped code points under the loss mask. Windows
    are hashed incrementally, so memory use does not depend on conversation length.

    Set ``as_formatted`` if the windows come directly from `format_conversations`. Only split
    conversations are then shuffled, because the others are already co-located and sorted.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        return (
            list(zip(*chunk, strict=True))
            for chunk in batched(digests, _ROW_BATCH_SIZE)
        )

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        return df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "section", "window"
        )

    if not as_formatted:
        return map_batches(
            repartition_and_sort(windows_df), compute_digests, _DIGEST_SCHEMA
        )
    sorted_dfs = (
        windows_df.filter("NOT split"),
        repartition_and_sort(windows_df.filter("split")),
    )
    return union_all(
        map_batches(df, compute_digests, _DIGEST_SCHEMA) for df in sorted_dfs
    )


def _assign_sections(
    turns_df: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Assign each row a ``section`` and copy it as ``repeated`` context to later ones that need it.

    ``may_open`` marks a conversation's first row, the only one eligible to be its system turn.
    """
    own_section = f"place DIV {section_turns}"
    last_history_section = (
        f"least((place + {max(history_turns, 0)}) DIV {section_turns}, sections - 1)"
    )
    last_section = (
        f"if(place = 0 AND role = '{SYSTEM}', sections - 1, {last_history_section})"
    )
    exploded_df = _with_turn_positions(turns_df).selectExpr(
        "*", f"explode(sequence({own_section}, {last_section})) AS section"
    )
    flag_exprs = (f"section > {own_section} AS repeated", "place = 0 AS may_open")
    return exploded_df.selectExpr(
        "conv_id", "turn", "role", "text", "section", *flag_exprs
    )


def _with_turn_positions(turns_df: DataFrame) -> DataFrame:
    """Add ``place``, each row's zero-based position in its conversation.

    To avoid moving a whole conversation into one task, rows are range-partitioned, sorted and
    numbered per partition, then offset by the conversation's row count in preceding partitions.
    """
    sort_cols = ["conv_id", asc_nulls_last("turn"), "role"]
    # Spark samples the keys to pick range bounds, so use a text prefix to keep the sample small.
    partitioned_df = turns_df.repartitionByRange(
        *sort_cols, substring("text", 1, _RANGE_KEY_CHARS)
    )
    index_cols = {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
    numbered_df = partitioned_df.sortWithinPartitions(*sort_cols, "text").withColumns(
        index_cols
    )
    numbered_df = materialize(numbered_df, "numbered-turns")
    partition_stats_df = numbered_df.groupBy("conv_id", "part").agg(
        count("*").alias("size"), F.max("serial").alias("last")
    )
    running_total = F.sum("size").over(Window.partitionBy("conv_id").orderBy("part"))
    offsets_df = partition_stats_df.select(
        "conv_id", "part", (running_total - 1 - col("last")).alias("shift")
    )
    joined_df = numbered_df.join(
        broadcast_if_small(materialize(offsets_df, "shifts")), ["conv_id", "part"]
    )
    return joined_df.withColumn("place", col("serial") + col("shift"))


@dataclass(frozen=True)
class _WindowFormatter:
    tokenizer: Tokenizer
    max_tokens: int
    history_turns: int
    history_tokens: int

    def format(self, table: pa.Table, offsets: np.ndarray) -> Iterator[list]:
        columns = table.to_pydict()
        headers = list(map(_format_role_line, columns["role"]))
        texts = list(map(escape, columns["text"]))
        bodies = to_string_array(
            [header + text for header, text in zip(headers, texts, strict=True)]
        )
        token_counts = (self.tokenizer.count(bodies) + MARKER_TOKENS).tolist()
        prefix_sums = [0, *accumulate(token_counts)]
        windows = []
        for start, end in pairwise(offsets.tolist()):
            system_turns = (
                [start]
                if columns["may_open"][start] and columns["role"][start] == SYSTEM
                else []
            )
            spans = self._spans(
                prefix_sums,
                system_turns,
                range(start, end),
                sum(columns["repeated"][start:end]),
            )
            for window_idx, (context_turns, new_turns) in enumerate(spans):
                text, loss_spans = "", []
                for turn in [*context_turns, *new_turns]:
                    text += TURN_START + headers[turn]
                    if turn in new_turns and columns["role"][turn] == ASSISTANT:
                        loss_spans.append((len(text), len(texts[turn])))
                    text += texts[turn] + TURN_END
                n_tokens = sum(
                    token_counts[turn] for turn in [*context_turns, *new_turns]
                )
                window_key = (
                    columns["conv_id"][start],
                    columns["section"][start],
                    window_idx,
                )
                windows.append(
                    (*window_key, text, n_tokens, len(context_turns), loss_spans)
                )
        return (
            list(zip(*chunk, strict=True))
            for chunk in batched(windows, _ROW_BATCH_SIZE)
        )

    def _spans(
        self,
        prefix_sums: list[int],
        system_turns: list[int],
        turns: range,
        num_repeated: int,
    ) -> Iterator[tuple]:
        """Yield the indices of the context turns and the new turns of each window.

        ``prefix_sums[i]`` is the total number of tokens before turn ``i``.
        """
        start = turns.start + num_repeated
        while start < turns.stop:
            system_context = [turn for turn in system_turns if turn < start]
            token_budget = self.max_tokens - sum(
                prefix_sums[turn + 1] - prefix_sums[turn] for turn in system_context
            )
            min_history_start = max(
                turns.start,
                start - self.history_turns,
                *(turn + 1 for turn in system_context),
            )
            min_prefix_sum = max(
                prefix_sums[start] - self.history_tokens,
                prefix_sums[start + 1] - token_budget,
            )
            history_start = bisect_left(
                prefix_sums, min_prefix_sum, min_history_start, start
            )
            stop = (
                bisect_right(
                    prefix_sums,
                    prefix_sums[history_start] + token_budget,
                    start + 2,
                    turns.stop + 1,
                )
                - 1
            )
            yield [*system_context, *range(history_start, start)], range(start, stop)
            start = stop


def _format_role_line(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A")) + "\n"


def _digest_conversation(conv_id: int, windows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        for role, text in parse_turns(window["text"])[window["repeated_turns"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(
                window["text"][span["start"] : span["start"] + span["length"]]
            )
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(window["text"])
        n_windows += 1
    window_stats = (formatted_chars, n_windows)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        *window_stats,
    )

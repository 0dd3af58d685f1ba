"""Repair conversation structure by streaming turns in order.

Rows are shuffled once by conversation and sorted within partitions. Each task makes two passes
over a conversation: the first reads only roles and faults to find the minimum-cost edits, and the
second applies those edits to the text. State carries over between Arrow batches, so a conversation
is never fully loaded into memory. For very large conversations, backpointers spill to shared
storage and Spark's own sort spills the text.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlprep.llm.batches import CHUNK_BYTES, ship_package
from crawlprep.llm.turn_alignment import (
    DELETE,
    INSERT,
    REROLE,
    START,
    TurnAligner,
    EditCosts,
    get_expected_role,
    get_next_state,
)
from crawlprep.storage import files
from crawlprep.storage.workspace import Workspace

BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"
# Number of turns whose backpointers (two bytes per turn) are kept in memory.
PAGE_TURNS = 2**20

_WHITE_SPACE = " \t\n\v\f\r"
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_COUNT_COLUMNS = "gaps", *FAULTS, "illegal", "cost"


class _Edit(NamedTuple):
    """An edit operation, its source turn (None for an insert), and the resulting role and text."""

    kind: str
    turn: tuple | None
    role: bytes
    text: bytes
    cost: int


def repair_conversations(
    rows: DataFrame, costs: EditCosts = EditCosts(), page_turns: int = PAGE_TURNS
) -> DataFrame:
    """Compute the edits that make each conversation match ``(system? (user assistant)+)?``.

    ``rows`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    result has one row per edit, with ``conv_id``; ``step``, the zero-based edit index; ``edit``,
    the first letter of Keep, Rerole, Delete or Insert; the original ``turn`` and its ``fault``; and
    the ``role`` and ``text`` after the edit. Filtering out deletions gives the repaired
    conversation. Inserted turns have empty text.

    Roles are matched by their first letter. A turn's fault is the first of these that applies:
    ``blank`` (only whitespace), ``duplicate`` (same role and text as an earlier turn) or
    ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate turns are always
    deleted. Ties between minimum-cost edit sequences are broken lexicographically by edit code.

    Null roles and text are treated as empty, and all null IDs form one conversation. Null turn
    numbers sort first, and equal turn numbers are ordered by role and text, so a repeated row is
    flagged as a duplicate. Text is never truncated. Empty input produces no rows.
    """

    def build_records(conv_id: str | None, edits: Iterator[_Edit]) -> Iterator[tuple]:
        for step, (kind, turn, role, text, _) in enumerate(edits):
            yield conv_id, step, kind, turn and turn.turn, turn and turn.fault, role, text

    schema = (
        "step long, edit string, turn string, fault string, role binary, text binary"
    )
    output_types = {"turn": "long", "role": "string", "text": "string"}
    edits_df = _map_conversation_edits(rows, build_records, schema, costs, page_turns)
    return edits_df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in output_types.items()}
    )


def apply_conversation_repairs(
    rows: DataFrame, costs: EditCosts = EditCosts(), page_turns: int = PAGE_TURNS
) -> DataFrame:
    """Apply the edits from :func:`repair_conversations` and return turns with the input columns.

    ``turn`` is renumbered consecutively from 0, and ``source_turn`` holds the original number.
    ``is_inserted`` and ``is_truncated`` flag turns that should not be used as training targets.
    A conversation whose turns are all deleted produces no rows.
    """

    def build_records(conv_id: str | None, edits: Iterator[_Edit]) -> Iterator[tuple]:
        remaining = (edit for edit in edits if edit.kind != DELETE)
        for turn_index, (_, turn, role, text, _) in enumerate(remaining):
            is_truncated = turn is not None and turn.fault == TRUNCATED
            yield conv_id, turn_index, role, text, turn and turn.turn, turn is None, is_truncated

    schema = """turn long, role binary, text binary, source_turn string,
        is_inserted boolean, is_truncated boolean"""
    output_types = {"role": "string", "text": "string", "source_turn": "long"}
    turns = _map_conversation_edits(rows, build_records, schema, costs, page_turns)
    return turns.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in output_types.items()}
    )


def build_repair_report(
    rows: DataFrame,
    expected: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
    page_turns: int = PAGE_TURNS,
) -> DataFrame:
    """Summarize each conversation's faults and the edits made by :func:`repair_conversations`.

    ``gaps`` counts missing turn numbers between the first and last turn, capped at the maximum
    long value. ``blank``, ``duplicate`` and ``truncated`` count faults, and ``illegal`` counts
    invalid role transitions between adjacent turns. ``audit`` is the sequence of one-letter edit
    codes, and ``cost`` is their total cost. ``repaired_sha256`` is the hash of the repaired turns,
    formatted as ``role:text`` lines.

    A ``conv_id`` that is in ``expected`` but not in ``rows`` gets zero counts, no edits and the
    hash of the empty string.
    """
    count_fields = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    schema = f"{count_fields}, audit string, repaired_sha256 string"
    report = _map_conversation_edits(rows, _summarize_edits, schema, costs, page_turns)
    if expected is None:
        return report
    missing_ids = (
        expected.select("conv_id")
        .distinct()
        .subtract(rows.select("conv_id").distinct())
    )
    zeros = [F.lit(0) for _ in _COUNT_COLUMNS]
    return report.union(
        missing_ids.select("conv_id", *zeros, F.lit(""), F.sha2(F.lit(""), 256))
    )


def _summarize_edits(conv_id: str | None, edits: Iterator[_Edit]) -> Iterator[tuple]:
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    previous, separator = None, b""
    for kind, turn, role, text, cost in edits:
        audit.append(ord(kind))
        counts["cost"] += cost
        if kind != DELETE:
            digest.update(separator + role + b":" + text)
            separator = b"\n"
        if turn is None:
            continue
        counts[turn.fault] += 1
        if previous is not None:
            counts["illegal"] += (
                previous.initial,
                turn.initial,
            ) not in _VALID_ROLE_TRANSITIONS
            if previous.turn is not None:
                counts["gaps"] += max(int(turn.turn) - int(previous.turn) - 1, 0)
        previous = turn
    capped_counts = (min(counts[name], 2**63 - 1) for name in _COUNT_COLUMNS)
    yield conv_id, *capped_counts, audit.decode(), digest.hexdigest()


def _sort_turns_for_two_passes(rows: DataFrame) -> DataFrame:
    """Emit each conversation's sorted turns twice: first without text, then with text."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turn = F.col("turn").cast("long")
    turns = rows.select("conv_id", turn, role.alias("role"), text.alias("text"))

    content_window = Window.partitionBy("conv_id").orderBy("role", "text", "turn")
    same_role, same_text = (
        F.col(n) == F.lag(n).over(content_window) for n in ("role", "text")
    )
    last_char = F.col("last")
    fault = (
        F.when(last_char == "", BLANK)
        .when(same_role & same_text, DUPLICATE)
        .when(~last_char.isin(".", "!", "?"), TRUNCATED)
    )
    flagged_turns = (
        turns.withColumn(
            "last", F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
        )
        .repartition("conv_id")
        .withColumns({"fault": fault, "tie": F.row_number().over(content_window)})
        .withColumn("has_text", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("text", F.when(F.col("has_text"), F.col("text")))
    )
    # Cast IDs and turn numbers to strings: pandas loses precision on long columns with nulls.
    return flagged_turns.sortWithinPartitions(
        "conv_id", "has_text", "turn", "tie"
    ).select(
        F.col("conv_id").cast("string"),
        "has_text",
        F.col("turn").cast("string"),
        F.left("role", F.lit(1)).alias("initial"),
        "fault",
        F.col("role").cast("binary"),
        F.col("text").cast("binary"),
    )


def _compute_edits(
    turns: Iterator[tuple], aligner: TurnAligner, costs: EditCosts
) -> Iterator[_Edit]:
    """Align one conversation on the first pass (no text) and apply the edits on the second."""
    passes = (turns for _, turns in groupby(turns, attrgetter("has_text")))
    for turn in next(passes):
        aligner.add(
            turn.initial, turn.fault in (BLANK, DUPLICATE), turn.fault == TRUNCATED
        )
    turns_with_text, state = next(passes), START
    for kind in aligner.finish():
        turn = None if kind == INSERT else next(turns_with_text)
        role = (
            get_expected_role(state).encode() if kind in (INSERT, REROLE) else turn.role
        )
        cost = costs.of(kind, turn is not None and turn.fault == TRUNCATED)
        yield _Edit(kind, turn, role, turn.text if turn else b"", cost)
        state = get_next_state(state, kind, turn and turn.initial)


def _batch_into_frames(
    records: Iterable[tuple], columns: list[str]
) -> Iterator[pd.DataFrame]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += 256 + sum(
            len(value) for value in record if isinstance(value, (bytes, str))
        )
        if buffered_bytes >= CHUNK_BYTES:
            yield pd.DataFrame(buffer, columns=columns)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pd.DataFrame(buffer, columns=columns)


def _map_conversation_edits(
    rows: DataFrame,
    build_records: Callable[[str | None, Iterator[_Edit]], Iterable[tuple]],
    schema: str,
    costs: EditCosts,
    page_turns: int,
) -> DataFrame:
    """Map each conversation's edits to rows of ``conv_id`` and ``schema`` via ``build_records``."""
    spark = rows.sparkSession
    output_schema = StructType.fromDDL(f"conv_id string, {schema}")
    spill_uri = files.to_arrow_uri(spark, Workspace(spark, "backpointers").root)

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = TurnAligner(costs, spill_uri, page_turns)
        turns = chain.from_iterable(batch.itertuples(index=False) for batch in batches)
        record_groups = (
            build_records(conv_id, _compute_edits(conv_turns, aligner, costs))
            for conv_id, conv_turns in groupby(turns, attrgetter("conv_id"))
        )
        return _batch_into_frames(
            chain.from_iterable(record_groups), output_schema.names
        )

    ship_package(spark)
    result_df = _sort_turns_for_two_passes(rows).mapInPandas(
        process_partition, output_schema
    )
    return result_df.withColumn(
        "conv_id", F.col("conv_id").cast(rows.schema["conv_id"].dataType)
    )

"""Load a delivery into the table and the quarantine with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from crawlprep.operators.screening import RowCounts, ScreeningResult, screen
from crawlprep.operators.validate import Rule
from crawlprep.schema import create_literal_df, build_schema
from crawlprep.storage import files
from crawlprep.storage.appends import append_once
from crawlprep.storage.dated import DatedTable, cluster_by_date
from crawlprep.storage.journal import LOADS, REPLAYS, Journal

_LOG_SCHEMA = build_schema(
    load_id=StringType(), **{field.name: LongType() for field in fields(RowCounts)}
)


def _open_journal(table: DatedTable) -> Journal:
    return Journal(table.spark, table.path, LOADS)


def _get_recorded_counts(table: DatedTable, load_id: str) -> RowCounts | None:
    recorded = _open_journal(table).results(load_id)
    return recorded and RowCounts(
        *(recorded[field.name] for field in fields(RowCounts))
    )


def read_load_log(table: DatedTable) -> DataFrame:
    """Return the table's completed loads with their row counts."""
    journal_dir = _open_journal(table).folder
    if not files.exists(table.spark, journal_dir):
        return create_literal_df(table.spark, _LOG_SCHEMA)
    return (
        table.spark.read.schema(_LOG_SCHEMA)
        .json(journal_dir)
        .filter(F.col("load_id").isNotNull())
    )


def load_delivery(
    fetches: DataFrame,
    table: DatedTable,
    quarantine_path: str,
    load_id: str,
    rules: Sequence[Rule] | None = None,
) -> RowCounts:
    """Append valid rows to their date partitions, however late, and quarantine rejected rows.

    If the delivery is already loaded, its recorded counts are returned without reading it again.
    An interrupted load is resumed.
    """
    if counts := _get_recorded_counts(table, load_id):
        return counts
    with screen(fetches, rules) as screening:
        return load_validated(screening, table, quarantine_path, load_id)


def load_validated(
    screening: ScreeningResult,
    table: DatedTable,
    quarantine_path: str,
    load_id: str,
    add_quarantine_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> RowCounts:
    """Check the row counts, then append idempotently to the table and the quarantine.

    ``add_quarantine_columns`` adds quarantine-only columns to the rejected rows.
    """
    if counts := _get_recorded_counts(table, load_id):
        return counts
    counts = screening.counts().enforce()
    # An interrupted replay overwrites the quarantine when it resumes, which would drop new rows.
    Journal(table.spark, table.path, REPLAYS).require_finished()
    journal = _open_journal(table)
    journal.begin(load_id)
    table.append(cluster_by_date(screening.documents()), load_id)
    append_once(add_quarantine_columns(screening.rejected()), quarantine_path, load_id)
    journal.finish(load_id, load_id=load_id, **asdict(counts))
    return counts

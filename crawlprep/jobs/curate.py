"""The main job: turn raw fetches into a document table, a quarantine and a run summary."""

import itertools
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession

from crawlprep.operators.columns import prepare_input, select_standard_columns
from crawlprep.operators.enrich import filter_successful
from crawlprep.operators.screening import (
    RowCounts,
    ScreeningResult,
    count_columns,
    build_outcomes,
    get_rejected_rows,
)
from crawlprep.operators.validate import ID_RULE, Rule, get_referenced_columns
from crawlprep.settings import override_shuffle_partitions
from crawlprep.sources.fetches import detect_format, read_fetches
from crawlprep.storage import files
from crawlprep.storage.dated import DatedTable, cluster_by_date
from crawlprep.storage.releases import Releases, versions_path
from crawlprep.storage.summaries import RunSummary, default_summary_path, write_summary

MODES = ("baseline", "tuned")


def curate(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    *,
    mode: str = "baseline",
    shuffle_partitions: int | None = None,
    repartition: int | None = None,
    rules: Sequence[Rule] | None = None,
    input_format: str | None = None,
    extra_fields: str | None = None,
    summary_path: str | None = None,
    after_write: Callable[[str], None] | None = None,
) -> RunSummary:
    """Overwrite the table and the quarantine with the result of one input, and log the run.

    Both modes publish the same documents. ``baseline`` does not shuffle documents, and keeps all
    input columns for the rules and the quarantine. For JSON lines, the schema is inferred from all
    records, with type overrides from ``extra_fields``, such as ``"site_id bigint"``; a column that
    a rule references but no record contains is null. ``tuned`` keeps the seven standard columns
    and, if ``repartition`` is set, clusters documents by date to produce fewer files.

    The published folders are unchanged if the input is rejected (``InputRefused``), the row counts
    violate an invariant (``GateFailed``) or a write fails; see :func:`publish`. Only a successful
    run writes a summary to ``summary_path``, which defaults to ``<output_path>_runs``.
    """
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; choose from {MODES}")
    summary_path = summary_path or default_summary_path(output_path)
    require_disjoint_paths(
        spark, [output_path, quarantine_path], kept=[input_path, summary_path]
    )
    repartition = repartition if mode == "tuned" else None

    start_time = time.perf_counter()
    with override_shuffle_partitions(spark, shuffle_partitions):
        if mode == "tuned":
            fetches = select_standard_columns(
                read_fetches(spark, input_path, input_format, infer=False)
            )
        else:
            rule_columns = get_referenced_columns(spark, rules or ())
            fetches = read_fetches(
                spark, input_path, input_format, extra_fields, expected=rule_columns
            )
        counts = publish(
            fetches,
            output_path,
            quarantine_path,
            rules=rules,
            repartition=repartition,
            is_columnar=(input_format or detect_format(input_path)) == "parquet",
            after_write=after_write,
        )
    runtime = time.perf_counter() - start_time

    file_count, size_bytes = files.get_disk_usage(spark, output_path)
    marker_count = files.count_glob_matches(
        spark, files.join(files.escape_glob(output_path), "_*")
    )
    summary = RunSummary(
        mode=mode,
        spark_version=spark.version,
        input_path=input_path,
        output_path=output_path,
        invalid_output_path=quarantine_path,
        input_rows=counts.input_rows,
        output_rows=counts.output_rows,
        invalid_rows=counts.invalid_rows,
        runtime_seconds=round(runtime, 2),
        shuffle_partitions=shuffle_partitions,
        repartition=repartition,
        output_files_count=file_count - marker_count,
        output_size_bytes=size_bytes,
        timestamp_utc=f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}",
    )
    write_summary(spark, summary_path, summary)
    return summary


def publish(
    fetches: DataFrame,
    output_path: str,
    quarantine_path: str | None = None,
    *,
    rules: Sequence[Rule] | None = None,
    repartition: int | None = None,
    is_columnar: bool = True,
    after_write: Callable[[str], None] | None = None,
) -> RowCounts:
    """Write the output to staging, validate the row counts, then swap it into place.

    This is the core of :func:`curate` and accepts any DataFrame of fetches.

    Nothing is cached. Documents are counted as they are written, and the input is read a second
    time only if there are rejected rows to write. With ``is_columnar``, the status filter is
    pushed down to the scan, and input rows are counted separately from the file footers. Other
    input is counted during the write, which avoids another scan.

    The previous version is retained, and :class:`~crawlprep.storage.releases.Releases` can restore
    it. ``after_write`` is called with ``"documents"`` or ``"quarantine"`` after each staged write.
    """
    spark = fetches.sparkSession
    fetches = prepare_input(fetches)
    require_disjoint_paths(spark, [output_path, quarantine_path], kept=[])
    after_write = after_write or (lambda _: None)
    if rules is not None and ID_RULE not in [rule.code for rule in rules]:
        # Without the id rule the quality gate is likely to fail, so check it before writing.
        ScreeningResult(build_outcomes(fetches, rules)).counts().enforce()
    count_overrides = {"input_rows": fetches.count()} if is_columnar else {}
    fetches = filter_successful(fetches) if is_columnar else fetches

    with Releases(spark, output_path).staged(
        [quarantine_path] if quarantine_path else []
    ) as staging_paths:
        observed_counts = _write_documents(
            fetches, staging_paths[output_path], rules, repartition
        )
        counts = RowCounts(**observed_counts | count_overrides).enforce()
        after_write("documents")
        if quarantine_path:
            _write_rejected(
                fetches, staging_paths[quarantine_path], rules, counts.invalid_rows
            )
            after_write("quarantine")
    return counts


def _write_documents(
    fetches: DataFrame, path: str, rules: Sequence[Rule] | None, repartition: int | None
) -> dict[str, int]:
    df, observation = (
        build_outcomes(fetches, rules).select("is_ok", "is_valid", "document"),
        Observation(),
    )
    df = df.withColumns(
        {name: df["document"][name] for name in ("doc_id", "fetch_date")}
    )
    if repartition:
        df = cluster_by_date(df, repartition)
    # Spark counts metrics once for a write task, but again on every retry of a pre-shuffle task.
    # So observe after the shuffle, and only then drop the non-document rows (just two flags each).
    observed_df = df.observe(observation, *count_columns())
    DatedTable(df.sparkSession, path).replace_all(
        ScreeningResult(observed_df).documents()
    )
    return observation.get


def _write_rejected(
    fetches: DataFrame, path: str, rules: Sequence[Rule] | None, invalid_rows: int
) -> None:
    observation = Observation()
    get_rejected_rows(
        fetches if invalid_rows else fetches.limit(0), rules, observation
    ).write.parquet(path)
    if (
        invalid_rows
        and (written_rows := observation.get["invalid_rows"]) != invalid_rows
    ):
        raise RuntimeError(
            f"The input or the rules changed during the run: {invalid_rows} rows were rejected "
            f"at first, and then {written_rows}"
        )


def require_disjoint_paths(
    spark: SparkSession, replaced: Sequence[str | None], kept: Sequence[str]
) -> None:
    """Refuse paths where replacing one folder would destroy another that the run needs."""
    replaced = [files.qualify_path(spark, path) for path in replaced if path]
    kept = [
        *(files.qualify_path(spark, path) for path in kept),
        *map(versions_path, replaced),
    ]
    for folder, other in [
        *itertools.permutations(replaced, 2),
        *itertools.product(replaced, kept),
    ]:
        if files.join(other, "").startswith(files.join(folder, "")):
            raise ValueError(f"Replacing {folder} would destroy {other}")

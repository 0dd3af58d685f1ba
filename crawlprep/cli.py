"""Command-line interface for the batch jobs. Each command prints its result as JSON lines."""

import argparse
import json
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlprep.jobs import maintenance
from crawlprep.jobs.compare import compare_modes
from crawlprep.jobs.curate import MODES, curate
from crawlprep.jobs.export import Export
from crawlprep.jobs.loads import load_delivery
from crawlprep.jobs.redate import MAX_DAYS_OFF, redate
from crawlprep.jobs.repair import repair_table
from crawlprep.jobs.replay import find_codes_without_rule, replay_quarantine
from crawlprep.jobs.sweep import MIN_AGE, find_orphan_files
from crawlprep.operators.columns import InputRefused
from crawlprep.operators.enrich import documents, get_valid_rows
from crawlprep.operators.screening import GateFailed
from crawlprep.operators.validate import Rule, get_referenced_columns, standard_rules
from crawlprep.reports.audit import audit_documents
from crawlprep.reports.inputs import infer_json_schema
from crawlprep.reports.layout import folder_layout
from crawlprep.reports.reconcile import discrepancies_per_date, reconcile
from crawlprep.sources import synthetic
from crawlprep.sources.fetches import FORMATS, read_fetches
from crawlprep.sources.jsonl import read_lines
from crawlprep.storage import files
from crawlprep.storage.dated import DatedTable
from crawlprep.storage.quarantine import read_quarantine
from crawlprep.storage.releases import Releases

CommandResult = Iterable[dict]


def _collect_as_dicts(df: DataFrame) -> CommandResult:
    return [row.asDict() for row in df.collect()]


def _require_existing_table(
    spark: SparkSession, args: argparse.Namespace
) -> DatedTable:
    """Return the table at ``args.table``, or exit if it does not exist.

    A table that was never written reads as empty, which would hide a mistyped path.
    """
    if (
        not files.exists(spark, args.table)
        and not Releases(spark, args.table).is_swapping()
    ):
        raise SystemExit(f"There is no table at {args.table}")
    return DatedTable(spark, args.table)


def _parse_rule_option(option: str) -> tuple[str, str]:
    if not (match := re.fullmatch(r"(?s)\s*(\w+)\s*:\s*([^\s:].*)", option)):
        raise argparse.ArgumentTypeError(
            f"{option!r} is not of the form 'code: SQL condition'"
        )
    return match[1], match[2]


def _build_rules(args: argparse.Namespace) -> list[Rule] | None:
    """Return the standard rules followed by the custom rules, or None without custom rules."""
    custom_rules = [Rule(code, F.expr(condition)) for code, condition in args.rule]
    return [*standard_rules(), *custom_rules] if custom_rules else None


def _read_input_for_rules(
    spark: SparkSession, args: argparse.Namespace, infer: bool = True
) -> DataFrame:
    """Read the input with every column the rules reference, even those missing from all records."""
    options = {
        "infer": infer,
        "expected": get_referenced_columns(spark, _build_rules(args) or ()),
    }
    return read_fetches(spark, args.input, args.format, args.extra_fields, **options)


def _run_curate(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Overwrite a document table and its quarantine with the result of one input."""
    summary = curate(
        spark,
        args.input,
        args.output,
        args.invalid_output,
        mode=args.mode,
        shuffle_partitions=args.shuffle_partitions,
        repartition=args.repartition,
        rules=_build_rules(args),
        input_format=args.format,
        extra_fields=args.extra_fields,
        summary_path=args.summaries,
    )
    return [asdict(summary)]


def _run_schema(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """List the fields of a JSON-lines input, with types inferred from all records."""
    return _collect_as_dicts(infer_json_schema(read_lines(spark, args.input)))


def _versions(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """List a table's runs, with the published run last, and the folders that can be deleted."""
    releases = Releases(spark, args.table)
    return [
        {
            "retired_folders": releases.retired_folders(args.keep),
            "runs": releases.runs(),
        }
    ]


def _run_rollback(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Roll back the published run, restoring the previous table and quarantine."""
    releases = Releases(spark, args.table)
    return [{"undone": releases.roll_back(args.run_id), "runs": releases.runs()}]


def _run_compare(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Run both modes on one input and compare their documents, file counts and runtimes."""
    return _collect_as_dicts(
        compare_modes(
            spark,
            args.input,
            args.output,
            baseline_shuffle_partitions=args.baseline_shuffle_partitions,
            tuned_shuffle_partitions=args.shuffle_partitions,
            repartition=args.repartition,
        )
    )


def _run_generate(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Write a synthetic corpus of HTML fetches as JSON lines."""
    row_count = synthetic.resolve_row_count(
        args.rows, args.target_mb, args.target_gb, args.avg_doc_kb
    )
    hosts = args.hosts or synthetic.generate_hosts(args.domains_count)
    synthetic.write_corpus(spark, args.output, row_count, hosts, args.start, args.seed)
    return [{"generated_rows": row_count, "output_path": args.output}]


def _run_load(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Load one delivery into a table, skipping it if its id has already been loaded."""
    fetches = _read_input_for_rules(spark, args)
    table = DatedTable(spark, args.table)
    return [
        asdict(
            load_delivery(
                fetches, table, args.invalid_output, args.load_id, _build_rules(args)
            )
        )
    ]


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Overwrite a range of date partitions with data from a newer crawl."""
    table = _require_existing_table(spark, args)
    fetches = _read_input_for_rules(spark, args, infer=bool(args.rule))
    maintenance.backfill(
        table, documents(fetches, _build_rules(args)), args.first, args.last
    )
    return [{"replaced_dates": table.keys_between(args.first, args.last)}]


def _run_remove_gone(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Delete documents whose pages no longer exist according to HEAD checks."""
    table = _require_existing_table(spark, args)
    checks_df = spark.read.parquet(args.checks)
    return [{"rewritten_dates": maintenance.remove_gone_pages(table, checks_df)}]


def _run_replay(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Repair quarantined rows and publish those that now pass validation."""
    table = _require_existing_table(spark, args)
    rules = _build_rules(args)
    if codes := find_codes_without_rule(
        read_quarantine(spark, args.invalid_output), rules
    ):
        raise SystemExit(
            f"Rows were rejected as {', '.join(codes)}. Give each of these rules with --rule, "
            f"or lift it, as in --rule '{codes[0]}: false'"
        )
    replayed_df = replay_quarantine(table, args.invalid_output, rules)
    counts = F.count("*").alias("replayed_rows"), F.count_if("is_valid").alias(
        "recovered_rows"
    )
    return _collect_as_dicts(replayed_df.agg(*counts))


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Compact date partitions that have too many small files."""
    maintenance.compact(_require_existing_table(spark, args), args.file_mb * 2**20)
    return _run_layout(spark, args)


def _run_expired(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """List the partition folders dated before a cutoff, for the table's owner to delete."""
    table = _require_existing_table(spark, args)
    return [
        {"folder": table.folder(key)}
        for key in maintenance.find_expired_partitions(table, args.before)
    ]


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """List the date partitions with documents that violate a table invariant."""
    audit_df = audit_documents(_require_existing_table(spark, args).read())
    return _collect_as_dicts(audit_df.filter("NOT is_sound"))


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Repair corrupt documents in place and move unrecoverable ones to a separate folder."""
    return [asdict(repair_table(_require_existing_table(spark, args), args.set_aside))]


def _run_redate(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Move documents with an unknown or implausible date to their input's delivered_at date."""
    fetches = read_fetches(
        spark, args.input, args.format, "delivered_at string", infer=False
    )
    return [
        asdict(
            redate(
                _require_existing_table(spark, args),
                get_valid_rows(fetches),
                args.max_days_off,
            )
        )
    ]


def _run_reconcile(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Count missing, duplicate and unexpected rows per date in a table and its quarantine."""
    stored_dfs = _require_existing_table(spark, args).read(), read_quarantine(
        spark, args.invalid_output
    )
    fetches = _read_input_for_rules(spark, args, infer=bool(args.rule))
    discrepancies_df = reconcile(fetches, *stored_dfs, _build_rules(args))
    if args.output:
        discrepancies_df.write.parquet(args.output)
        discrepancies_df = spark.read.parquet(args.output)
    return _collect_as_dicts(discrepancies_per_date(discrepancies_df))


def _run_export(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Update a JSON-lines export and list the outdated folders that can be deleted."""
    export = Export(spark, args.output)
    actions = export.update(_require_existing_table(spark, args))
    return [{"dates": actions, "outdated_folders": export.outdated_folders()}]


def _run_leftovers(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """List orphan files that failed jobs left in a table's folder, for its owner to delete."""
    orphans_df = find_orphan_files(
        _require_existing_table(spark, args), timedelta(hours=args.min_age_hours)
    )
    return (row.asDict() for row in orphans_df.toLocalIterator())


def _run_layout(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Count the partition folders, data files and bytes of a table."""
    return _collect_as_dicts(folder_layout(spark, args.table))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crawlprep", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *required: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    def add_format_option(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--format", choices=FORMATS, help="default: by the input's name"
        )

    def add_rule_option(subparser: argparse.ArgumentParser) -> None:
        help_text = (
            "reject rows under a code if an SQL condition holds: 'retried: attempt > 2'"
        )
        subparser.add_argument(
            "--rule",
            type=_parse_rule_option,
            action="append",
            default=[],
            help=help_text,
        )

    def add_input_options(subparser: argparse.ArgumentParser) -> None:
        add_format_option(subparser)
        add_rule_option(subparser)
        subparser.add_argument(
            "--extra_fields", help="fixed types of JSON keys: 'site_id bigint'"
        )

    subparser = add_command("curate", _run_curate, "input", "output")
    add_input_options(subparser)
    subparser.add_argument(
        "--invalid_output", help="quarantine folder; without it none is written"
    )
    subparser.add_argument(
        "--summaries", help="folder of run summaries; default: <output>_runs"
    )
    subparser.add_argument("--mode", choices=MODES, default=MODES[0])
    subparser.add_argument("--shuffle_partitions", type=int)
    subparser.add_argument(
        "--repartition", type=int, help="tuned mode: cluster rows by date"
    )

    add_command("schema", _run_schema, "input")
    subparser = add_command("versions", _versions, "table")
    subparser.add_argument(
        "--keep", type=int, default=1, help="runs that must stay undoable"
    )
    add_command("roll-back", _run_rollback, "table", "run_id")

    subparser = add_command("compare", _run_compare, "input", "output")
    subparser.add_argument("--baseline_shuffle_partitions", type=int, default=200)
    subparser.add_argument("--shuffle_partitions", type=int, default=48)
    subparser.add_argument("--repartition", type=int, default=48)

    subparser = add_command("generate", _run_generate, "output")
    subparser.add_argument("--rows", type=int, default=synthetic.DEFAULT_ROWS)
    subparser.add_argument(
        "--target_mb", type=float, help="takes precedence over --rows"
    )
    subparser.add_argument(
        "--target_gb", type=float, help="takes precedence over --target_mb"
    )
    subparser.add_argument("--avg_doc_kb", type=float, default=2)
    subparser.add_argument(
        "--domains_count", type=int, default=synthetic.DEFAULT_HOST_COUNT
    )
    subparser.add_argument(
        "--hosts", nargs="+", help="takes precedence over --domains_count"
    )
    subparser.add_argument("--start", type=datetime.fromisoformat, help="default: now")
    subparser.add_argument("--seed", type=int, default=synthetic.DEFAULT_SEED)

    add_input_options(
        add_command("load", _run_load, "input", "table", "invalid_output", "load_id")
    )

    subparser = add_command("backfill", _run_backfill, "input", "table")
    add_input_options(subparser)
    subparser.add_argument("--first", type=date.fromisoformat, required=True)
    subparser.add_argument("--last", type=date.fromisoformat, required=True)

    add_command("remove-gone", _run_remove_gone, "table", "checks")
    add_rule_option(add_command("replay", _run_replay, "table", "invalid_output"))
    add_command("compact", _run_compact, "table").add_argument(
        "--file_mb", type=int, default=128
    )
    subparser = add_command("expired", _run_expired, "table")
    subparser.add_argument("--before", type=date.fromisoformat, required=True)
    add_command("audit", _run_audit, "table")
    add_command("repair", _run_repair, "table", "set_aside")

    subparser = add_command("redate", _run_redate, "input", "table")
    add_format_option(subparser)
    subparser.add_argument("--max_days_off", type=int, default=MAX_DAYS_OFF)

    subparser = add_command(
        "reconcile", _run_reconcile, "input", "table", "invalid_output"
    )
    add_input_options(subparser)
    subparser.add_argument("--output", help="new folder for the differing rows")

    add_command("export", _run_export, "table", "output")
    subparser = add_command("leftovers", _run_leftovers, "table")
    subparser.add_argument(
        "--min_age_hours", type=float, default=MIN_AGE / timedelta(hours=1)
    )
    add_command("layout", _run_layout, "table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("crawlprep").getOrCreate()
    try:
        result = args.run(spark, args)
    except (InputRefused, GateFailed) as error:
        raise SystemExit(str(error)) from None
    for record in result:
        print(json.dumps(record, default=str))

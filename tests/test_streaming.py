"""Test streaming recovery from mid-batch failures and handling of out-of-order data."""

import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from crawlprep import DatedTable, Rule, read_quarantine, standard_rules
from crawlprep.jobs.loads import read_load_log
from crawlprep.jobs.replay import replay_quarantine
from crawlprep.schema import FETCH_SCHEMA
from crawlprep.storage import files
from crawlprep.storage.journal import Journal
from crawlprep.storage.keyed import KeyedTable
from crawlprep.streaming import curation, gone_alerts, monitors
from crawlprep.streaming.sources import stream_fetches, stream_lines
from tests.helpers import (
    Stop,
    collect_multiset,
    make_fetch,
    create_fetches_df,
    inject_failure_once,
)


class Inbox:
    """An input directory for synthetic fetches and the stream that reads it."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self.spark, self.path = spark, str(folder)
        self.stream = stream_fetches(spark, self.path, FETCH_SCHEMA)

    def deliver(self, *rows):
        create_fetches_df(self.spark, *rows).write.mode("append").parquet(self.path)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def at(tmp_path):
    return lambda name: str(tmp_path / name)


def crash_and_resume(start_query):
    with pytest.raises(StreamingQueryException, match="Stop"):
        start_query().awaitTermination()
    start_query().awaitTermination()


def inject_failure_after_upsert(monkeypatch):
    """Fail once after a batch is upserted but before it is committed to the checkpoint."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        monkeypatch.setattr(KeyedTable, "upsert", original_upsert)
        original_upsert(*args)
        raise Stop

    monkeypatch.setattr(KeyedTable, "upsert", upsert_then_fail)


@pytest.mark.parametrize("step", [1, 2, 3], ids=["documents", "quarantine", "counts"])
def test_curation_recovers_from_failure_after_each_write(
    spark, inbox, at, monkeypatch, step
):
    table = DatedTable(spark, at("documents"))

    def start_query():
        return curation.curate_stream(
            inbox.stream, table, at("quarantine"), at("checkpoint")
        )

    inbox.deliver(
        make_fetch("a"), make_fetch("a"), make_fetch(None), make_fetch(status=404)
    )
    inject_failure_once(monkeypatch, Journal, "finish", on_call=step)
    crash_and_resume(start_query)
    assert collect_multiset(table.read(), "doc_id") == {"a": 2}
    assert spark.read.parquet(at("quarantine")).count() == 1
    assert collect_multiset(
        read_load_log(table), "input_rows", "output_rows", "invalid_rows"
    ) == {(4, 2, 1): 1}


def test_batch_ids_do_not_collide_across_checkpoints(spark, inbox, at, tmp_path):
    table = DatedTable(spark, at("documents"))
    other_inbox = Inbox(spark, tmp_path / "other")
    for name, source in (("a", inbox), ("b", other_inbox)):
        source.deliver(make_fetch(name))
        curation.curate_stream(
            source.stream, table, at("quarantine"), at(name)
        ).awaitTermination()
    assert collect_multiset(table.read(), "doc_id") == {"a": 1, "b": 1}


def test_ingest_audits_every_line_after_restart(spark, at, tmp_path, monkeypatch):
    (tmp_path / "drops").mkdir()
    # Synthetic test data: a truncated record with surrounding spaces.
    malformed_line = ' {"doc_id": "cu '
    lines = [json.dumps(make_fetch(doc_id)) for doc_id in ("a", "")] + [
        malformed_line,
        malformed_line,
        "{}",
        "",
        " ",
    ]
    (tmp_path / "drops" / "one.jsonl").write_text("\n".join(lines) + "\n")
    table = DatedTable(spark, at("documents"))
    paths = [at(name) for name in ("quarantine", "broken", "accounts", "checkpoint")]
    assert curation.read_file_audits(spark, at("accounts")).count() == 0

    inject_failure_once(monkeypatch, curation, "append_once", on_call=2)
    crash_and_resume(
        lambda: curation.ingest_jsonl(stream_lines(spark, at("drops")), table, *paths)
    )
    audits_df = curation.read_file_audits(spark, at("accounts"))
    assert collect_multiset(audits_df) == {("one.jsonl", 7, 2, 2, 1, 1, 1): 1}
    assert collect_multiset(spark.read.parquet(at("broken"))) == {
        ("one.jsonl", malformed_line): 2
    }
    assert collect_multiset(table.read(), "doc_id") == {"a": 1}
    assert collect_multiset(spark.read.parquet(at("quarantine")), "file_name") == {
        "one.jsonl": 1
    }


def test_ingest_validates_declared_fields_and_preserves_undeclared_fields(
    spark, at, tmp_path, monkeypatch
):
    (tmp_path / "drops").mkdir()
    table = DatedTable(spark, at("documents"))
    lines_stream = stream_lines(spark, at("drops"))
    paths = [at(name) for name in ("quarantine", "broken", "accounts", "checkpoint")]
    rules = [*standard_rules(), Rule("retried", F.col("attempt") > 2)]

    def write_jsonl(name: str, *rows: dict) -> None:
        (tmp_path / "drops" / name).write_text("\n".join(map(json.dumps, rows)))

    def start_query():
        return curation.ingest_jsonl(
            lines_stream, table, *paths, rules=rules, extra_fields="attempt int"
        )

    conflicting_fields = {"file_name": "theirs", "is_broken": True, "Attempt": 0}
    write_jsonl(
        "one",
        make_fetch("a", attempt=3, note=1, **conflicting_fields),
        make_fetch("b", attempt="many", unseen=1),
    )
    inject_failure_once(monkeypatch, curation, "append_once")
    crash_and_resume(start_query)
    write_jsonl(
        "two", make_fetch(None, note=[2], headers={"vary": ["x"]}), make_fetch("c")
    )
    start_query().awaitTermination()

    assert collect_multiset(table.read(), "doc_id") == {"b": 1, "c": 1}
    quarantine_df = read_quarantine(spark, at("quarantine"))
    assert collect_multiset(
        quarantine_df,
        "file_name",
        "attempt",
        "note",
        "headers.vary",
        "validation_errors",
    ) == {
        ("one", 3, "1", None, ("retried",)): 1,
        ("two", None, "[2]", ("x",), ("doc_id_missing",)): 1,
    }
    renamed_columns = [f"{key}_2" for key in conflicting_fields]
    assert collect_multiset(quarantine_df, *renamed_columns) == {
        ("theirs", True, 0): 1,
        (None, None, None): 1,
    }
    assert "unseen" not in quarantine_df.columns


@pytest.mark.parametrize("condition", ["attempt > 2", "headers.age > 2"])
def test_ingest_rejects_rule_on_undeclared_field(spark, at, tmp_path, condition):
    (tmp_path / "drops").mkdir()
    table = DatedTable(spark, at("documents"))
    lines_stream = stream_lines(spark, at("drops"))
    paths = [at(name) for name in ("quarantine", "broken", "accounts", "checkpoint")]
    rules = [Rule("own", F.expr(condition))]
    extra_fields = "headers struct<etag string>"
    with pytest.raises(ValueError, match="extra_fields"):
        curation.ingest_jsonl(
            lines_stream, table, *paths, rules=rules, extra_fields=extra_fields
        )
    assert not (tmp_path / "checkpoint").exists()


def test_ingest_resumed_after_replay_does_not_duplicate_quarantined_rows(
    spark, at, tmp_path, monkeypatch
):
    (tmp_path / "drops").mkdir()
    (tmp_path / "drops" / "one.jsonl").write_text(json.dumps(make_fetch("")) + "\n")
    table = DatedTable(spark, at("documents"))
    lines_stream = stream_lines(spark, at("drops"))
    paths = [at(name) for name in ("quarantine", "broken", "accounts", "checkpoint")]

    inject_failure_once(monkeypatch, curation, "append_once")
    with pytest.raises(StreamingQueryException, match="Stop"):
        curation.ingest_jsonl(lines_stream, table, *paths).awaitTermination()
    replay_quarantine(table, at("quarantine"))
    curation.ingest_jsonl(lines_stream, table, *paths).awaitTermination()
    assert spark.read.parquet(at("quarantine")).count() == 1


def test_redeliveries_are_deduplicated_across_batches_and_restarts(
    spark, inbox, at, monkeypatch
):
    table = curation.record_table(spark, at("records"))

    def start_query():
        return curation.publish_each_record_once(inbox.stream, table, at("checkpoint"))

    inbox.deliver(make_fetch("a"), make_fetch("a"), make_fetch("undated", None))
    inject_failure_once(monkeypatch, Journal, "finish")
    crash_and_resume(start_query)
    changed_html_fetch = make_fetch("a", raw_html="<b>hello</b>")
    empty_text_fetch = make_fetch("a", raw_text="")
    inbox.deliver(
        make_fetch("a"),
        make_fetch("undated", None),
        changed_html_fetch,
        empty_text_fetch,
    )
    start_query().awaitTermination()
    assert collect_multiset(table.read(), "doc_id") == {"a": 3, "undated": 1}


def test_url_status_counts_retried_batch_once(spark, inbox, at, monkeypatch):
    table = monitors.url_table(spark, at("urls"))

    def start_query():
        return monitors.track_url_status(inbox.stream, table, at("checkpoint"))

    inbox.deliver(
        make_fetch("a", "2025-03-02", status=None),
        make_fetch("a", "2025-03-02", status=404),
    )
    start_query().awaitTermination()
    inbox.deliver(make_fetch("a", "2025-03-01"))
    inject_failure_after_upsert(monkeypatch)
    crash_and_resume(start_query)
    assert collect_multiset(
        table.read(), "attempts", "last_fetched_at", "last_status", "last_valid_at"
    ) == {(3, datetime(2025, 3, 2), 404, datetime(2025, 3, 1)): 1}


def test_hourly_counts_recover_from_failure_before_commit(
    spark, inbox, at, monkeypatch
):
    table = monitors.hourly_table(spark, at("hours"))
    delivered_stream = inbox.stream.withColumn(
        "delivered_at", F.lit("2025-03-02 12:00").cast("timestamp")
    )

    def start_query():
        return monitors.track_hourly_quality(delivered_stream, table, at("checkpoint"))

    inbox.deliver(
        make_fetch(time="2025-03-01T12:00:00"), make_fetch(time="2025-03-01T11:59:59")
    )
    start_query().awaitTermination()
    inbox.deliver(make_fetch(time="2025-03-01T12:30:00"), make_fetch(None, None))
    inject_failure_once(monkeypatch, files, "write_record")
    crash_and_resume(start_query)
    assert collect_multiset(table.read()) == {
        (datetime(2025, 3, 1, 11), 0, 0, 0, 1): 1,
        (datetime(2025, 3, 1, 12), 2, 0, 0, 0): 1,
        (None, 0, 1, 0, 0): 1,
    }


def test_late_fetch_merges_two_visits(spark, inbox, at):
    table = monitors.visit_table(spark, at("visits"))
    visit_snapshots = []
    for batch_times in (["10:00:00", "11:00:00", "11:30:00.000001"], ["10:30:00"]):
        inbox.deliver(*(make_fetch(time=f"2025-03-01T{time}") for time in batch_times))
        single_site_stream = inbox.stream.withColumn("site_id", F.lit(1))
        monitors.track_visits(
            single_site_stream, table, at("checkpoint")
        ).awaitTermination()
        visit_snapshots.append(
            collect_multiset(table.read(), F.hour("started_at"), "attempts")
        )
    assert visit_snapshots == [{(10, 1): 1, (11, 1): 2}, {(10, 3): 1, (11, 1): 1}]


def test_gone_page_check_matches_late_arriving_fetches(
    spark, inbox, at, tmp_path, monkeypatch
):
    checks_inbox = Inbox(spark, tmp_path / "checks")
    alert_table = gone_alerts.open_alert_table(spark, at("alerts"))

    def start_query():
        paths = at("timeline"), at("checkpoint")
        return gone_alerts.monitor_gone_pages(
            inbox.stream, checks_inbox.stream, alert_table, *paths
        )

    checks_inbox.deliver(
        *(make_fetch(page, "2025-03-20", status=410) for page in ("a", "old", "same"))
    )
    start_query().awaitTermination()
    inbox.deliver(make_fetch("a", "2025-03-06"))
    inbox.deliver(
        make_fetch("old", "2025-03-05T23:59"), make_fetch("same", "2025-03-20")
    )
    inject_failure_after_upsert(monkeypatch)
    crash_and_resume(start_query)
    assert collect_multiset(alert_table.read(), "last_valid_at") == {
        datetime(2025, 3, 6): 1
    }
    inbox.deliver(make_fetch("a", "2025-03-10"))
    start_query().awaitTermination()
    assert collect_multiset(alert_table.read()) == {
        ("https://a.example/a", datetime(2025, 3, 20), datetime(2025, 3, 10)): 1
    }

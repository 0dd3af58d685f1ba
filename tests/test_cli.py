import json

import pytest

from crawlprep.cli import main
from tests.helpers import collect_multiset, make_fetch, create_fetches_df


@pytest.fixture
def cli(spark, capsys, tmp_path):
    def run_command(command: str) -> list[dict]:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_generate_curate_and_compare(cli):
    [generate_result] = cli(
        "generate --output @corpus --rows 60 --domains_count 2 --start 2025-03-01T23:58"
    )
    [curate_result] = cli(
        "curate --input @corpus --output @out --mode tuned --repartition 4"
    )
    assert (
        generate_result["generated_rows"],
        curate_result["input_rows"],
        curate_result["invalid_rows"],
    ) == (60, 60, 0)
    assert cli("layout --table @out") == [
        {
            "partition_dirs": 2,
            "part_files": 2,
            "size_bytes": curate_result["output_size_bytes"],
        }
    ]
    mode_results = cli("compare --input @corpus --output @modes")
    assert [(m["output_rows"], m["unmatched_rows"]) for m in mode_results] == [
        (curate_result["output_rows"], 0)
    ] * 2


def test_table_lifecycle(spark, cli, tmp_path):
    repairable_fetch = make_fetch("b", raw_html="<br>", raw_text="text")
    create_fetches_df(spark, make_fetch("a"), repairable_fetch).write.parquet(
        f"{tmp_path}/first.parquet"
    )
    create_fetches_df(spark, make_fetch("c", "2025-03-02")).write.parquet(
        f"{tmp_path}/newer"
    )
    create_fetches_df(spark, make_fetch("a", "2025-03-09", status=404)).write.parquet(
        f"{tmp_path}/checks"
    )

    [load_result] = cli(
        "load --input @first.parquet --table @t --invalid_output @q --load_id one"
    )
    assert (load_result["output_rows"], load_result["invalid_rows"]) == (1, 1)
    [replay_result] = cli("replay --table @t --invalid_output @q")
    assert replay_result == {"replayed_rows": 1, "recovered_rows": 1}
    assert cli("compact --table @t")[0]["part_files"] == 1
    assert cli(
        "backfill --input @newer --format parquet --table @t --first 2025-03-02 --last 2025-03-03"
    ) == [{"replaced_dates": ["2025-03-02"]}]
    assert cli("remove-gone --table @t --checks @checks") == [
        {"rewritten_dates": ["2025-03-01"]}
    ]
    assert cli("audit --table @t") == []
    assert cli("expired --table @t --before 2025-03-02") == [
        {"folder": f"{tmp_path}/t/fetch_date=2025-03-01"}
    ]


@pytest.mark.filterwarnings("ignore:No line has")
def test_rule_on_extra_field_is_enforced_across_table_lifecycle(spark, cli, tmp_path):
    records = make_fetch("a", attempt=1), make_fetch("b", attempt=3)
    (tmp_path / "first").write_text("\n".join(map(json.dumps, records)))
    (tmp_path / "second").write_text(json.dumps(make_fetch("c", "2025-03-02")))
    rule_args = "--rule retried:attempt>2"
    table_args = "--table @t --invalid_output @q"

    [curate_result] = cli(
        f"curate --input @first --output @t --invalid_output @q {rule_args}"
    )
    assert (curate_result["output_rows"], curate_result["invalid_rows"]) == (1, 1)
    assert cli(f"reconcile --input @first {table_args} {rule_args}") == []
    assert (
        cli(f"load --input @second {table_args} --load_id second {rule_args}")[0][
            "output_rows"
        ]
        == 1
    )
    cli(
        f"backfill --input @first --table @t --first 2025-03-01 --last 2025-03-01 {rule_args}"
    )
    with pytest.raises(SystemExit, match="rejected as retried"):
        cli(f"replay {table_args}")
    assert cli(f"replay {table_args} {rule_args}")[0]["recovered_rows"] == 0
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/t"), "doc_id") == {
        "a": 1,
        "c": 1,
    }
    assert cli(f"replay {table_args} --rule retried:false")[0]["recovered_rows"] == 1


@pytest.mark.parametrize("rule", ["attempt>2", "retried:", "attempt::int>2"])
def test_rule_requires_code_and_condition(cli, capsys, rule):
    with pytest.raises(SystemExit):
        cli(f"curate --input @in --output @out --rule {rule}")
    assert "code: SQL condition" in capsys.readouterr().err


def test_invalid_input_exits_with_error_message(cli, tmp_path):
    (tmp_path / "in.jsonl").write_text('{"doc_id": "d"}\n')
    with pytest.raises(SystemExit, match="Missing required columns: url"):
        cli("curate --input @in.jsonl --output @out")


def test_missing_table_is_not_treated_as_empty(cli):
    with pytest.raises(SystemExit, match="There is no table"):
        cli("audit --table @missing")


def test_reconcile_redate_export_and_roll_back(cli, tmp_path):
    for name, fetch_time in (("old", "2025-03-01"), ("new", "soon")):
        record = make_fetch(name, fetch_time, delivered_at="2025-03-05T23:30:00")
        (tmp_path / f"{name}.jsonl").write_text(json.dumps(record))
        cli(f"curate --input @{name}.jsonl --output @t --invalid_output @q")
    assert "$.delivered_at" in [
        field["path"] for field in cli("schema --input @new.jsonl")
    ]
    assert cli("reconcile --input @new.jsonl --table @t --invalid_output @q") == []
    mismatches = cli(
        "reconcile --input @old.jsonl --table @t --invalid_output @q --output @rows"
    )
    assert sorted((row["lost_rows"], row["foreign_rows"]) for row in mismatches) == [
        (0, 1),
        (1, 0),
    ]

    assert cli("redate --input @new.jsonl --table @t")[0]["moved_rows"] == 1
    assert cli("repair --table @t --set_aside @lost")[0]["rewritten_dates"] == []
    assert cli("export --table @t --output @e")[0]["dates"] == {"2025-03-05": "added"}
    assert [row["kind"] for row in cli("leftovers --table @t --min_age_hours 0")] == [
        "empty_date"
    ]

    first_run_id, second_run_id = cli("versions --table @t")[0]["runs"]
    assert cli(f"roll-back --table @t --run_id {second_run_id}") == [
        {"undone": True, "runs": [first_run_id]}
    ]
    assert cli("reconcile --input @old.jsonl --table @t --invalid_output @q") == []

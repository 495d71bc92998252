"""End-to-end CLI tests, from model training to summary reports."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

import msgledger
from msgledger import schemas
from msgledger.cli import main
from msgledger.plans.ledger import read_ledger
from msgledger.session import create_local_dataframe
from msgledger.sources.csv_files import read_csv, read_representatives
from msgledger.sources.store import Store
from msgledger.sources.stored_tables import SENDER_RECEIPTS
from msgledger.sources.tables import table_path
from tests.building import build_paths, utc
from tests.comparing import collect_sorted_rows


def run(command: str, **options) -> int:
    flags = (
        (f"--{name.replace('_', '-')}", str(value)) for name, value in options.items()
    )
    return main([command, *(arg for flag in flags for arg in flag)])


@pytest.fixture(scope="module")
def exports(odd, tmp_path_factory) -> Path:
    export_dir = tmp_path_factory.mktemp("exports")
    for file_id, body in odd.table("message_files").collect():
        (export_dir / f"export{file_id}.csv").write_bytes(body.encode())
    return export_dir


@pytest.fixture(scope="module")
def trained(exports, tmp_path_factory) -> Path:
    output = tmp_path_factory.mktemp("training") / "output"
    assert (
        run("train", exports=exports, output=output, features="words", clusters=3) == 0
    )
    return output


@pytest.fixture(scope="module")
def scorer(trained, tmp_path_factory) -> dict[str, Path]:
    labelling_dir = tmp_path_factory.mktemp("labelling")
    (labelling_dir / "answers.csv").write_text(
        "cluster,answer\n0,food\n1,rent\n2,q\n2,too late\n"
    )
    paths = {"model": trained / "model", "labels": labelling_dir / "labels"}
    representatives = trained / "representatives"
    assert (
        run(
            "label",
            representatives=representatives,
            answers=labelling_dir / "answers.csv",
            **paths,
        )
        == 0
    )
    return paths


def test_train_writes_all_outputs_and_does_not_overwrite(spark, exports, trained):
    expected_outputs = {
        "model",
        "null_profile",
        "transactions",
        "clustered",
        "representatives",
    }
    assert {path.name for path in trained.iterdir()} == expected_outputs
    members, representatives = (
        collect_sorted_rows(read_representatives(spark, path), "cluster", "content")
        for path in build_paths(trained, "clustered", "representatives")
    )
    assert [cluster for cluster, _ in representatives] == [0, 1, 2] and set(
        representatives
    ) <= set(members)
    assert run("train", exports=exports, output=trained) == 1


def test_categorize_applies_manual_labels_to_exports(spark, exports, scorer, tmp_path):
    assert run("categorize", exports=exports, output=tmp_path / "out", **scorer) == 0
    categories = set(
        collect_sorted_rows(read_csv(spark, str(tmp_path / "out"), None), "category")
    )
    assert categories == {("food",), ("rent",), ("Unknown",)}


def test_ledger_commands_end_to_end(spark, odd_dir, scorer, tmp_path):
    ledger, cursors, progress, report = build_paths(
        tmp_path, "ledger", "cursors", "progress", "report"
    )
    messages = table_path(odd_dir, "inbox_messages")
    spark.read.parquet(messages).write.parquet(str(tmp_path / "landing"))
    sync_options = {"ledger": ledger, "cursors": cursors, **scorer}
    exit_codes = [
        run(
            "import-ledger", table=table_path(odd_dir, "ledger_entries"), ledger=ledger
        ),
        run(
            "import-cursors", table=table_path(odd_dir, "sync_cursors"), cursors=cursors
        ),
        run("sync", messages=messages, **sync_options),
        run(
            "stream-sync",
            messages=tmp_path / "landing",
            progress=progress,
            **sync_options,
        ),
        run("pack", messages=messages, cursors=cursors, output=tmp_path / "envelopes"),
        run(
            "book-uploads",
            uploads=table_path(odd_dir, "sync_uploads"),
            ledger=ledger,
            **scorer,
        ),
        run("book-jobs", jobs=table_path(odd_dir, "scoring_jobs"), ledger=ledger),
        run("rebuild", messages=messages, year=2023, **sync_options),
        run("repair", messages=messages, **sync_options),
        run("compact", ledger=ledger),
        run(
            "summary",
            ledger=ledger,
            timeframe="yearly",
            as_of="2024-03-31",
            output=report,
        ),
    ]
    assert set(exit_codes) == {0}
    response = json.loads(dict(collect_sorted_rows(spark.read.parquet(report)))["busy"])
    assert response["totalSMS"] == response["aggregate"]["totalSMS"] > 0
    assert response["aggregate"]["period"] == "year"
    wrong_path = tmp_path / "mistyped"
    error_exit_codes = [
        run("summary", ledger=ledger, timeframe="day", as_of="2024-03-31"),
        run("summary", ledger=wrong_path, timeframe="year", as_of="2024-03-31"),
        run(
            "rebuild",
            messages=messages,
            year=2023,
            **sync_options | {"cursors": wrong_path},
        ),
        run("sync", messages=table_path(odd_dir, "ledger_entries"), **sync_options),
    ]
    assert set(error_exit_codes) == {1}


def test_streaming_ingestion_writes_ledger_entries_and_upload_receipts(
    spark, scorer, tmp_path
):
    uploads, jobs, ledger, receipts = build_paths(
        tmp_path, "uploads", "jobs", "ledger", "receipts"
    )
    noon = utc(2024, 1, 1, 12)
    body = json.dumps(
        {"userId": "ann", "smsData": [{"timestamp": 5, "content": "Rs 7"}, {}]}
    )
    upload_rows = [
        (1, noon, body),
        (2, noon, '{"userId": "bob", "smsData": 3}'),
        (3, noon, body[:-1]),
    ]
    create_local_dataframe(spark, upload_rows, schemas.SYNC_UPLOADS).write.parquet(
        uploads
    )
    job = (1, "cy", noon, noon, 0, '[{"timestamp": 9, "amount": 2}]')
    create_local_dataframe(spark, [job], schemas.SCORING_JOBS).write.parquet(jobs)
    paths = {"uploads": uploads, "ledger": ledger, "receipts": receipts, **scorer}
    assert run("stream-uploads", progress=tmp_path / "first", **paths) == 0
    assert (
        run("stream-jobs", jobs=jobs, ledger=ledger, progress=tmp_path / "second") == 0
    )
    assert collect_sorted_rows(read_ledger(spark, ledger), "user_id", "amount") == [
        ("ann", 7),
        ("cy", 2),
    ]
    sender_receipts = Store(spark, receipts).read(SENDER_RECEIPTS)
    assert collect_sorted_rows(
        sender_receipts,
        "upload_id",
        "user_id",
        "reason",
        "booked_amount",
        "n_set_aside",
    ) == [
        (1, "ann", None, 7, 1),
        (2, "bob", "sms_data", 0, 0),
        (3, None, "body", 0, 0),
    ]


def test_setup_command_creates_all_outputs(spark, odd_dir, exports, tmp_path, capsys):
    (tmp_path / "labels.csv").write_text("cluster,label\n0,food\n")
    inputs = {"exports": exports, "messages": table_path(odd_dir, "inbox_messages")}
    labels = tmp_path / "labels.csv"
    output = tmp_path / "system"
    assert (
        run("set-up", labels=labels, output=output, as_of="2024-03-31", **inputs) == 0
    )
    expected_outputs = {"training", "releases", "ledger", "cursors", "report"}
    assert {path.name for path in output.iterdir()} == expected_outputs
    users = spark.read.parquet(inputs["messages"]).select("user_id").distinct()
    assert collect_sorted_rows(
        spark.read.parquet(str(output / "report")), "user_id"
    ) == collect_sorted_rows(users)
    assert "category_amounts" in capsys.readouterr().out


def test_runs_predefined_query_by_name(spark, odd_dir, capsys):
    assert run("query", name="null_profile", data=odd_dir) == 0
    assert "n_nulls" in capsys.readouterr().out


def test_failure_returns_nonzero_exit_code(tmp_path):
    missing_path_args = [
        f"--{name}={tmp_path / name}" for name in ("exports", "model", "labels")
    ]
    result = subprocess.run(
        [sys.executable, "-m", "msgledger", "categorize", *missing_path_args],
        cwd=Path(msgledger.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=120,
    )
    assert result.returncode == 1
    assert "holds no saved model" in result.stderr

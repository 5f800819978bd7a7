import pyarrow.parquet as pq
import pytest

from riskloom import cli
from tests.made_up import (
    make_arrow_table,
    with_file_metadata,
    make_request,
    theft,
    transaction,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a function that runs a CLI command, expanding @/ to the temp directory, and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command: str) -> str:
        cli.main([arg.replace("@/", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out.strip()

    return run_command


def test_end_to_end_from_empty_registry(spark, run, tmp_path):
    table = make_arrow_table(
        "training_transactions",
        with_file_metadata([theft(), theft(), transaction(), transaction(step=2)]),
    )
    (tmp_path / "incoming").mkdir()
    pq.write_table(
        table.drop_columns("row_id"), tmp_path / "incoming" / "data_2026_03_08.parquet"
    )
    pq.write_table(
        make_arrow_table(
            "decision_requests", [make_request(1, theft()), make_request(2, {})]
        ),
        tmp_path / "requests",
    )

    train_output = run(
        "train --history @/incoming --registry @/models --runs @/runs --trees 1"
    )
    assert train_output == "produccion now names version 1"
    assert (
        run("promote --registry @/models --alias challenger --version 1")
        == "challenger now names version 1"
    )
    assert run("ingest --incoming @/incoming --lake @/lake") == "2026-03-08 landed"
    assert run("daily --lake @/lake --registry @/models") == "2026-03-08 3 predictions"
    assert run("daily --lake @/lake --registry @/models") == ""
    assert (
        run("daily --lake @/lake --registry @/models --day 2026-03-08")
        == "2026-03-08 3 predictions"
    )
    assert (
        run("rescore --lake @/lake --registry @/models --output @/changes")
        == "0 verdicts changed"
    )
    assert run("reconcile --lake @/lake").splitlines()[1].split()[:6] == [
        "2026-03-08",
        "4",
        "1",
        "3",
        "1",
        "2",
    ]
    assert (
        run("decide --requests @/requests --registry @/models --output @/decisions")
        == "1 verdicts, 1 rejects"
    )

    run("publish --transactions @/incoming --topic-folder @/topic")
    source_args = "--topic-folder @/topic --registry @/models --start earliest"
    run(f"stream alerts {source_args} --checkpoint @/saved --output @/live")
    assert spark.read.parquet(str(tmp_path / "live" / "fraud_alerts")).count() == 2
    assert run("recover --output @/live --registry @/models") == ""


def test_train_accepts_experiment_run_and_model_names(spark, run, odd, tmp_path):
    path_args = f"--history {odd.path('training_transactions')} --registry @/models --runs @/runs"
    name_args = "--experiment trials --run-name quick --alias live@produccion"
    assert (
        run(f"train {path_args} {name_args} --trees 1 --learn-missing")
        == "live@produccion now names version 1"
    )
    run_row = spark.read.parquet(str(tmp_path / "runs")).first()
    assert (run_row.experiment, run_row.run_name, run_row.params["model_name"]) == (
        "trials",
        "quick",
        "live",
    )


@pytest.mark.parametrize("job", [job for job in cli.STREAM_JOBS if job != "alerts"])
def test_stream_job_populates_output_table(spark, run, odd, tmp_path, job):
    source_args = f"--topic-folder {odd.path('topic_messages')} --registry {odd.folder} --start earliest"
    run(f"stream {job} {source_args} --checkpoint @/saved --output @/live")
    assert not spark.read.parquet(str(tmp_path / "live" / job)).isEmpty()


def test_query_prints_or_writes_result(spark, run, odd_dir, tmp_path):
    assert "share_of_actual" in run(f"query confusion_matrix --data {odd_dir}")
    run(f"query confusion_matrix --data {odd_dir} --output @/result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in cli.available_queries().values())

from __future__ import annotations

import json

import pytest

from kerbstone import cli
from kerbstone.sources.tables import Outputs


def test_list_command_prints_all_jobs(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.get_all_jobs()
    )


def test_run_command_writes_job_result(spark, small_dir, output_dir):
    cli.main(["run", "class_weights", "--data", small_dir, "--output", output_dir])
    assert Outputs(spark, output_dir).read("result").count() == 4
    with pytest.raises(SystemExit, match="takes no feed"):
        cli.main(
            [
                "run",
                "class_weights",
                "--data",
                small_dir,
                "--output",
                output_dir,
                "--feed",
                small_dir,
            ]
        )


def test_trains_and_scores_on_csv_input(spark, tmp_path, output_dir):
    csv_path = tmp_path / "trips.csv"
    config_path = tmp_path / "task.json"
    csv_path.write_text(
        "Trip No,Top Speed,Fined\n"
        + "".join(f"{n},{n % 2 * 50 + n % 9},{'ny'[n % 2]}\n" for n in range(2000))
    )
    config_path.write_text(
        json.dumps(
            {
                "method": "weighted",
                "keys": ["Trip_No"],
                "label": {"source": "Fined"},
                "training": {"max_epochs": 4},
            }
        )
    )
    common_args = ["--table", str(csv_path), "--format", "csv", "--output", output_dir]
    cli.main(["classify", "--config", str(config_path), *common_args])
    cli.main(["score", "--model", f"{output_dir}/model", *common_args])
    assert (
        Outputs(spark, output_dir).read("scores").filter("predicted = Fined").count()
        == 2000
    )

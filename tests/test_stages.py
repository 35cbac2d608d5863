"""End-to-end tests from CSV exports to the report: full runs, individual stages and resuming after a failure."""

import csv
import json
import math
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.awkward_bank import make_tables
from tests.support import assert_matches_sql, assert_same_rows, local_timestamp
from transfer_risk import cli
from transfer_risk.catalogue import discover_reports
from transfer_risk.exploration.report import read_summary_table
from transfer_risk.features.table import read_features, write_features
from transfer_risk.plain_sql import load_sql
from transfer_risk.plans import stages
from transfer_risk.plans.run import run_pipeline
from transfer_risk.settings import Periods
from transfer_risk.sources.versions import UnfinishedOutputError

pytestmark = pytest.mark.filterwarnings("ignore:.*validation recall")


def write_export(path, header, rows):
    def format_field(value):
        return "NaN" if isinstance(value, float) and not math.isfinite(value) else value

    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [
                header.split(","),
                *([format_field(value) for value in row] for row in rows),
            ]
        )
    return str(path)


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    tables = make_tables()
    export_dir = tmp_path_factory.mktemp("exports")
    card_header = "UserID,EventTime,CardID,MerchantID,MerchantType,Amount,Currency,Country,TransactionSuccessful"
    transfer_header = ",UserID,EventTime,RecipientID,Amount,Currency,IsFraud"
    return (
        write_export(
            export_dir / "transfers.csv", transfer_header, sorted(tables["transfers"])
        ),
        write_export(export_dir / "cards.csv", card_header, tables["card_txns"]),
    )


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("run"))


@pytest.fixture(scope="module")
def resumed(spark, exports, output):
    def write_partial_output_and_fail(features, path):
        write_features(features.filter("split = 'val'"), path)
        raise InterruptedError

    with patch.object(
        stages, "write_features", write_partial_output_and_fail
    ), pytest.raises(InterruptedError):
        run_pipeline(spark, *exports, output)
    return run_pipeline(spark, *exports, output, resume=True)


def test_resume_reruns_only_incomplete_stages(resumed):
    reused = {stage: result.reused for stage, result in resumed.items()}
    assert reused == {"prepare": True, "eda": True, "features": False, "train": False}


def test_stages_reject_partial_and_missing_inputs(spark, resumed, output):
    (partial_dir,) = Path(output, "features").glob("v000001*")
    with pytest.raises(UnfinishedOutputError):
        stages.train(spark, str(partial_dir), output)
    with pytest.raises(UnfinishedOutputError):
        stages.featurize(spark, f"{output}/nowhere", output)


def test_resume_reruns_stage_when_parameters_change(spark, exports, tmp_path):
    first_run = stages.prepare(spark, *exports, str(tmp_path))
    second_run = stages.prepare(
        spark,
        *exports,
        str(tmp_path),
        Periods(val_end=local_timestamp("03-20 00:00")),
        resume=True,
    )
    assert not second_run.reused
    before, after = (
        stages.read_prepared(spark, result.folder)[0]
        for result in (first_run, second_run)
    )
    assert_same_rows(before.drop("split"), after.drop("split"))
    assert (
        after.filter("split = 'val'").count() > before.filter("split = 'val'").count()
    )


def test_cli_stages_chain_via_printed_output_paths(
    spark, resumed, exports, output, capsys
):
    def run_cli(*args):
        cli.main([*args, "--output", output, "--resume"])
        return capsys.readouterr().out.strip()

    source_args = ["--transfers", exports[0], "--cards", exports[1]]
    prepared_dir = run_cli("prepare", *source_args)
    eda_dir = run_cli("eda", "--prepared", prepared_dir)
    features_dir = run_cli("features", "--prepared", prepared_dir)
    assert (
        run_cli("train", "--features", features_dir, "--eda", eda_dir)
        == run_cli("run", *source_args)
        == resumed["train"].folder
    )

    model_dir = run_cli(
        "train", "--features", features_dir, "--threshold-method", "distance_to_ideal"
    )
    report = json.loads(Path(model_dir, "report.json").read_text())
    assert report["threshold_selection"]["method"] == "distance_to_ideal"

    scores = spark.read.parquet(
        run_cli("score", "--features", features_dir, "--model", model_dir)
    )
    flagged_rate = (
        scores.filter("split = 'test' AND is_fraud IS NOT NULL")
        .selectExpr("avg(flagged)")
        .first()[0]
    )
    assert flagged_rate == pytest.approx(
        report["test_metrics"]["positive_rate_at_threshold"]
    )


def test_cli_lists_and_writes_reports(spark, awkward_bank, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in discover_reports().items()
    )

    cli.main(
        ["report", "split_summary", "--tables", awkward_bank, "--output", str(tmp_path)]
    )
    report_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert_matches_sql(report_df, load_sql("split_summary"), awkward_bank)

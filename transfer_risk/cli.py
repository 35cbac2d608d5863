"""Run the full pipeline, a single stage or a report from the command line, and print the output directory."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import SparkSession

from transfer_risk.catalogue import discover_reports
from transfer_risk.plans import stages
from transfer_risk.plans.run import run_pipeline
from transfer_risk.session import start_session
from transfer_risk.settings import THRESHOLD_METHODS, Periods, TrainingConfig
from transfer_risk.sources.files import store
from transfer_risk.sources.versions import VersionedOutput


def build_parser() -> argparse.ArgumentParser:
    common, exports, prepared, periods, training = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    common.add_argument(
        "--output",
        required=True,
        help="the folder that holds the outputs of all stages",
    )
    common.add_argument(
        "--resume", action="store_true", help="keep what an earlier attempt finished"
    )
    exports.add_argument(
        "--transfers", required=True, help="a CSV file or folder of transfer exports"
    )
    exports.add_argument(
        "--cards", required=True, help="a CSV file or folder of card exports"
    )
    exports.add_argument(
        "--iso-times",
        action="store_true",
        help="also accept times like 2021-02-07T14:50:30Z",
    )
    prepared.add_argument(
        "--prepared", required=True, help="the folder printed by 'prepare'"
    )
    periods.add_argument(
        "--warmup-end", type=datetime.fromisoformat, default=Periods.warmup_end
    )
    periods.add_argument(
        "--train-end", type=datetime.fromisoformat, default=Periods.train_end
    )
    periods.add_argument(
        "--val-end", type=datetime.fromisoformat, default=Periods.val_end
    )
    periods.add_argument(
        "--zone",
        default=Periods.zone,
        help="the time zone of hours, weekdays and dates",
    )
    training.add_argument(
        "--threshold-method",
        choices=THRESHOLD_METHODS,
        default=TrainingConfig.threshold_method,
    )
    training.add_argument("--min-recall", type=float, default=TrainingConfig.min_recall)
    training.add_argument(
        "--c",
        type=float,
        default=TrainingConfig.c,
        help="the inverse strength of the penalty",
    )

    parser = argparse.ArgumentParser(prog="transfer-risk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "run", parents=[exports, common, periods, training], help="all four stages"
    )
    subparsers.add_parser(
        "prepare", parents=[exports, common, periods], help="parse and store both logs"
    )
    subparsers.add_parser(
        "eda",
        parents=[prepared, common, periods],
        help="store the summary and chart tables",
    )
    subparsers.add_parser(
        "features", parents=[prepared, common, periods], help="store the feature table"
    )
    train_parser = subparsers.add_parser(
        "train", parents=[common, training], help="store the model and the run report"
    )
    train_parser.add_argument(
        "--features", required=True, help="the folder printed by 'features'"
    )
    train_parser.add_argument(
        "--eda",
        help="the folder printed by 'eda', to include its summary in the report",
    )
    score_parser = subparsers.add_parser(
        "score", parents=[common], help="apply a trained model to a feature table"
    )
    score_parser.add_argument(
        "--features", required=True, help="the folder printed by 'features'"
    )
    score_parser.add_argument(
        "--model", required=True, help="the folder printed by 'train' or 'run'"
    )
    report_parser = subparsers.add_parser(
        "report",
        help="store one of the ready-made reports",
        epilog="reports:\n"
        + "\n".join(
            f"  {name}\n      {query.__doc__}"
            for name, query in discover_reports().items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report_parser.add_argument("name", choices=discover_reports(), metavar="NAME")
    report_parser.add_argument(
        "--tables", required=True, help="the folder that holds the Parquet tables"
    )
    report_parser.add_argument(
        "--output", required=True, help="the folder that holds the stored reports"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    periods, training_config = (
        config_cls(
            **{
                field.name: getattr(args, field.name)
                for field in fields(config_cls)
                if field.name in args
            }
        )
        for config_cls in (Periods, TrainingConfig)
    )
    print(_run_command(start_session(), args, periods, training_config))


def _run_command(
    spark: SparkSession,
    args: argparse.Namespace,
    periods: Periods,
    training_config: TrainingConfig,
) -> str:
    match args.command:
        case "run":
            paths = args.transfers, args.cards, args.output
            return run_pipeline(
                spark, *paths, periods, training_config, args.resume, args.iso_times
            )["train"].folder
        case "prepare":
            paths = args.transfers, args.cards, args.output
            return stages.prepare(
                spark, *paths, periods, args.resume, args.iso_times
            ).folder
        case "eda":
            return stages.explore(
                spark, args.prepared, args.output, periods, args.resume
            ).folder
        case "features":
            return stages.featurize(
                spark, args.prepared, args.output, periods, args.resume
            ).folder
        case "train":
            return stages.train(
                spark,
                args.features,
                args.output,
                args.eda,
                training_config,
                args.resume,
            ).folder
        case "score":
            return stages.score(
                spark, args.features, args.model, args.output, args.resume
            ).folder
        case _:
            with VersionedOutput(
                spark, f"{args.output}/{args.name}"
            ).writing() as version:
                store(discover_reports()[args.name](spark, args.tables), version.path)
            return version.path

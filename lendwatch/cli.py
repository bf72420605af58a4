"""Run the loan default jobs from the command line."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from lendwatch.plans import (
    approval,
    dashboard,
    export,
    incremental_scoring,
    retraining,
    run_approval,
    runs,
    scoring,
)
from lendwatch.plans.silver import silver_training_table
from lendwatch.session import build_session
from lendwatch.sources.datamart import SCRATCH
from lendwatch.sources.tables import InputConfig
from lendwatch.streaming import applications, ledger, scores
from lendwatch.streaming.runner import AVAILABLE_NOW, Pace

STREAMS = {
    "ledger": ledger.stream_ledger_landing,
    "labels": ledger.stream_loan_labels,
    "cohorts": scores.stream_cohort_stats,
    "drift": scores.stream_score_drift,
    "outcomes": scores.stream_score_outcomes,
    "financials": applications.stream_application_financials,
    "scoring": applications.stream_application_scoring,
}

_MAX_DISPLAY_ROWS = 200


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendwatch", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default spark-submit decides",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, reads_data: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if reads_data:
            subparser.add_argument(
                "--data",
                dest="data_dir",
                required=True,
                help="folder of the input tables",
            )
            subparser.add_argument(
                "--source",
                nargs=2,
                action="append",
                default=[],
                metavar=("NAME", "PATH"),
                help="a source that lies elsewhere or under another name; may be repeated",
            )
            subparser.add_argument(
                "--id-type",
                choices=("string", "bigint"),
                help="the type of loan and customer ids",
            )
        subparser.add_argument(
            "--root", required=True, help="folder of the tables, models and reports"
        )
        return subparser

    add_command("run", runs.raw_to_monitoring_run)
    monthly_parser = add_command("monthly", runs.scheduled_monthly_run)
    monthly_parser.add_argument(
        "--allow-fallback", action="store_true", help="go on if monitoring fails"
    )
    update_parser = add_command("update", incremental_scoring.incremental_scoring_run)
    update_parser.add_argument(
        "--since",
        dest="delivery_start",
        type=date.fromisoformat,
        required=True,
        help="arrival day",
    )
    for job_parser in (
        monthly_parser,
        update_parser,
        add_command("retrain", retraining.triggered_retraining),
    ):
        job_parser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now(UTC),
            help="ISO time that names the run, by default now; give the same one again to resume",
        )
    add_command("silver", silver_training_table)
    add_command("score", scoring.application_scoring)
    add_command("approval", approval.model_approval_report)
    verify_parser = add_command("verify", run_approval.approval_evidence)
    verify_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        required=True,
        help="ISO time that names the run",
    )
    add_command("dashboard", dashboard.stored_views, reads_data=False)
    add_command("export", export.export_stored_tables, reads_data=False)
    add_command("rollback", retraining.roll_back, reads_data=False).add_argument(
        "--version", type=int, required=True
    )
    for name, job in STREAMS.items():
        add_command(f"stream-{name}", job).add_argument(
            "--every",
            dest="pace",
            type=Pace,
            default=AVAILABLE_NOW,
            metavar="INTERVAL",
            help="keep running, with a batch per interval such as '1 minute'; by default catch up and stop",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lendwatch").setLevel(logging.INFO)
    job = options.pop("job")
    spark = build_session(options.pop("master"))
    if "data_dir" in options:
        options["data_dir"] = InputConfig(
            options["data_dir"], dict(options.pop("source")), options.pop("id_type")
        )
    if (
        not spark.conf.get("spark.checkpoint.dir", None)
        and not spark.sparkContext.getCheckpointDir()
    ):
        spark.sparkContext.setCheckpointDir(f"{options['root']}/{SCRATCH}")
    _show_result(job(spark, **options))


def _show_result(result: DataFrame | Mapping[str, DataFrame]) -> None:
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
        return
    for title, df in result.items():
        print(title)
        _show_result(df)

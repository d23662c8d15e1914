"""Command-line interface. Each subcommand runs a job, taking its arguments and help from its signature and docstring."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tabrisk.errors import TabriskError
from tabrisk.plans import (
    cleaning,
    evaluation,
    features,
    forms,
    ingest,
    lifecycle,
    portfolio,
    quality,
    reports,
    scoring,
    segments,
    similarity,
    streams,
    training,
)
from tabrisk.runtime import build_session

JOBS: dict[str, Callable[..., DataFrame]] = {
    "acquire": ingest.acquire_files,
    "load": ingest.load_credit_files,
    "validate": ingest.validate_files,
    "export": ingest.export_analytics,
    "risk-report": ingest.report_delivered_risk,
    "quality-report": reports.report_quality,
    "eda-report": reports.report_exploration,
    "dictionary": quality.publish_dictionary,
    "register": portfolio.register_analytics,
    "overview": portfolio.front_page,
    "prepare": features.prepare_features,
    "tune": training.tune_models,
    "train": training.train_model,
    "train-and-assess": lifecycle.train_and_assess,
    "train-and-explain": lifecycle.train_and_explain,
    "log-scores": lifecycle.log_candidate_scores,
    "performance-report": evaluation.report_performance,
    "score": scoring.score_applicants,
    "explain": scoring.report_explanations,
    "check-forms": forms.sort_forms,
    "assess": forms.assess_forms,
    "what-if": forms.rescore_scenarios,
    "clean-bills": cleaning.publish_clean_bills,
    "complete-columns": cleaning.publish_complete_columns,
    "hierarchy": segments.publish_hierarchy,
    "neighbors": similarity.classify_by_neighbors,
    "watch-lines": streams.watch_lines,
    "watch-forms": streams.watch_forms,
    "watch-applications": streams.watch_applications,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser: required job parameters become positional arguments, those with scalar defaults options."""
    parser = argparse.ArgumentParser(
        prog="tabrisk", description="Credit-risk analytics jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif isinstance(default, bool):
                subparser.add_argument(
                    option, action=argparse.BooleanOptionalAction, default=default
                )
            elif isinstance(default, str | int | float):
                subparser.add_argument(
                    option,
                    type=type(default),
                    default=default,
                    help="default: %(default)r",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show the first rows of its result. On ``TabriskError``, print the message and return 1."""
    arguments = vars(build_parser().parse_args(argv))
    job = JOBS[arguments.pop("command")]
    try:
        job(build_session(), **arguments).show()
    except TabriskError as error:
        print(f"tabrisk: {error}", file=sys.stderr)
        return 1
    return 0

"""Predict the stars that users would give businesses."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from starcast.functions.scores import BLEND_ALPHA
from starcast.jobs import ingest, predict, publish
from starcast.jobs.ingest import FileNames
from starcast.operators.neighborhood import DEFAULT_NUM_NEIGHBORS
from starcast.session import build_session

_PATH_HELP = {
    "folder": "folder with the ratings file and the two profile files",
    "ratings_file": "CSV of user_id,business_id,stars",
    "pairs_file": "CSV of the user_id,business_id pairs to predict",
    "validation_file": "CSV of pairs with their true stars",
    "predictions": "one predictor's output, or a folder of several",
    "model_path": "folder of a saved tree model",
    "output": "folder to write, replacing the output of an earlier run",
}

# Jobs that return a short report to print to stdout.
_REPORT_JOBS = (ingest.load_dataset, publish.evaluate_files)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Argument names match the job's parameter names."""
    parser = argparse.ArgumentParser(prog="starcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Callable, *path_args: str, strict: bool = True
    ) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_HELP[path_arg])
        if "folder" in path_args:
            for dataset, default in asdict(FileNames()).items():
                subparser.add_argument(
                    f"--{dataset}-name", default=default, help=f"default: {default}"
                )
        if strict:
            subparser.add_argument(
                "--strict", action="store_true", help="fail on a rejected line"
            )
        return subparser

    item_cf = add_command(
        "item-cf", predict.run_item_cf, "ratings_file", "pairs_file", "output"
    )
    item_cf.add_argument(
        "-k", type=int, default=DEFAULT_NUM_NEIGHBORS, help="neighbours per prediction"
    )
    add_command("model", predict.run_model, "folder", "pairs_file", "output")
    hybrid = add_command("hybrid", predict.run_hybrid, "folder", "pairs_file", "output")
    hybrid.add_argument(
        "--alpha", type=float, default=BLEND_ALPHA, help="the neighbourhood's share"
    )
    add_command("train", predict.train_model, "folder", "model_path")
    add_command(
        "score", predict.run_saved_model, "model_path", "folder", "pairs_file", "output"
    )
    add_command(
        "evaluate",
        publish.evaluate_files,
        "predictions",
        "validation_file",
        strict=False,
    )
    add_command("load", ingest.load_dataset, "folder", "output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job: Callable[..., DataFrame] = options.pop("job")
    if "folder" in options:
        options["names"] = FileNames(
            *(options.pop(f"{dataset}_name") for dataset in asdict(FileNames()))
        )
    result = job(build_session(), **options)
    if job in _REPORT_JOBS:
        result.show(1000, truncate=False)

"""Command-line interface: ``python -m leasecast <job> --data-dir ...``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from leasecast.plans import (
    descriptions,
    evaluation,
    examples,
    exchange,
    experiments,
    features,
    ingest,
    neighborhoods,
    profiling,
    release,
    scoring,
    stages,
    tags,
    track_records,
    training,
)
from leasecast.session import build_session
from leasecast.streaming import centers, labels, listings

_JOB_MODULES = (
    stages,
    ingest,
    features,
    tags,
    descriptions,
    track_records,
    neighborhoods,
    examples,
    training,
    release,
    experiments,
    scoring,
    evaluation,
    profiling,
    exchange,
    listings,
    labels,
    centers,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}

_OPTION_HELP = {
    "data_dir": "the folder of the input tables or column files",
    "out_dir": "where the job keeps its output (default: a new folder in spark.checkpoint.dir)",
    "model_dir": "a training job's out-dir, or one run in it (default: the saved_* tables)",
    "trees": "the number of trees in the forest (default: %(default)s)",
    "depth": "the greatest depth of a tree (default: %(default)s)",
}


def _build_parser(program: str, jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one of these Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=int if parameter.annotation is int else str,
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=_OPTION_HELP.get(parameter.name),
            )
        subparser.add_argument(
            "--save-as", help="write the result to this new Parquet folder"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    program: str = "leasecast",
    jobs: Mapping[str, Job] = JOBS,
) -> None:
    """Run the job named in ``argv``, and save its result or show the first rows."""
    options = vars(_build_parser(program, jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_as = options.pop("save_as")
    result = job(build_session(), **options)
    if save_as:
        result.write.parquet(save_as)
    else:
        result.show()

"""Cluster a food catalogue by nutrition and monitor the pipeline's jobs."""

import argparse
import inspect
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from larder.config import Config
from larder.plans import (
    capacity,
    clustering,
    dashboard,
    evaluation,
    features,
    ingest,
    reports,
    upkeep,
    workflow,
)
from larder.plans.runs import audit_latest_run, run_workflow
from larder.plans.steps import STEPS, run_step
from larder.session import start_session
from larder.sources.tables import save_table
from larder.streaming import metrics, products

_JOB_MODULES = (
    workflow,
    ingest,
    features,
    clustering,
    evaluation,
    reports,
    dashboard,
    capacity,
    upkeep,
    products,
    metrics,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. The process exits with a non-zero code on failure."""
    options = _build_parser().parse_args(argv)
    options.action(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run)
    step = add_command("step", _step)
    audit = add_command("audit", _audit)
    run.add_argument("--resume", action="store_true", help="continue the latest run")
    step.add_argument("name", choices=STEPS)
    for command in (run, step, audit):
        command.add_argument(
            "--config", type=_config, default="larder.toml", metavar="FILE"
        )

    add_command("jobs", _list_jobs)
    job = add_command("job", _job)
    job.add_argument(
        "name", choices=discover_jobs(), metavar="NAME", help="see the command 'jobs'"
    )
    job.add_argument("--data", required=True, help="folder of the input tables")
    job.add_argument("--out", help="folder for the job's tables and for its result")
    job.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further argument of the job, written as in TOML",
    )
    return parser


def _config(path: str) -> Config:
    try:
        return Config.from_toml(Path(path).read_text())
    except (OSError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _run(options: argparse.Namespace) -> None:
    """Run seed, extract, model and load."""
    run_workflow(start_session("workflow"), options.config, options.resume)


def _step(options: argparse.Namespace) -> None:
    """Run a single step."""
    run_step(start_session(options.name), options.config, options.name)


def _audit(options: argparse.Namespace) -> None:
    """Show the progress of the latest run and whether its tables are consistent."""
    audit_latest_run(start_session("audit"), options.config).show()


def _list_jobs(options: argparse.Namespace) -> None:
    """List the available jobs and their descriptions."""
    for name, job in discover_jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _job(options: argparse.Namespace) -> None:
    """Run a job on a directory of input tables and show the first rows of its result."""
    job = discover_jobs()[options.name]
    job_kwargs = tomllib.loads("\n".join(options.set))
    if "out_dir" in inspect.signature(job).parameters:
        job_kwargs["out_dir"] = options.out
    result = job(start_session(options.name), options.data, **job_kwargs)
    if options.out:
        result = save_table(result, f"{options.out}/results/{options.name}")
    result.show()

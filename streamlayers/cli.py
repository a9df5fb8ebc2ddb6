"""Command-line interface with one subcommand per job and the job's parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from typing import Any, get_args

from streamlayers.jobs import JOBS
from streamlayers.session import build_session
from streamlayers.sinks.tables import publish
from streamlayers.streaming.settings import StreamSettings


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    annotation: Any,
    default: Any,
    description: str = "",
) -> None:
    # For unions such as ``int | None``, parse the value as the first type.
    arg_type = (*get_args(annotation), annotation)[0]
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": arg_type}
    )
    help_text = (
        description if default is None else f"{description} (default: {default})"
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("--source", required=True, help="folder of the input tables")
    parameters = inspect.signature(job).parameters
    if "settings" in parameters:
        for field in fields(StreamSettings):
            _add_option(
                parser, field.name, field.type, field.default, field.metadata["help"]
            )
    else:
        parser.add_argument(
            "--output", help="folder for all outputs; default: show the first rows"
        )
    for name, parameter in parameters.items():
        if name not in ("spark", "source", "settings", "output"):
            _add_option(parser, name, parameter.annotation, parameter.default)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="streamlayers", description="Run a job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_job_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    output = options["output"]
    parameters = inspect.signature(jobs[name]).parameters
    if "settings" in parameters:
        stream_options = {
            field.name: options[field.name] for field in fields(StreamSettings)
        }
        options["settings"] = StreamSettings(**stream_options)

    logging.basicConfig()
    logging.getLogger("streamlayers").setLevel(logging.INFO)
    job_kwargs = {key: value for key, value in options.items() if key in parameters}
    result = jobs[name](build_session(name), **job_kwargs)

    job_writes_output = "output" in parameters or "settings" in parameters
    if output is None:
        result.show()
    elif not job_writes_output:
        publish(result, output, name)

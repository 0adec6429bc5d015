"""Run any plan, job or stream by name: ``python -m scorewright NAME --data DIR --output DIR``."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from scorewright import jobs, launch, plans, streaming
from scorewright.run import Run
from scorewright.sources.catalog import FILES_PER_BATCH


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Find public plan, job and stream functions whose parameters start ``(spark, data_dir)``."""
    modules = [
        import_module(module_info.name)
        for package in (jobs, plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main() -> None:
    """Parse the command line and run one command."""
    commands = discover_commands()
    parser = argparse.ArgumentParser(prog="scorewright")
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in commands.items():
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.add_argument(
            "--data", required=True, help="folder that holds the input tables"
        )
        launch.add_output_option(subparser)
        if "files_per_batch" in inspect.signature(function).parameters:
            subparser.add_argument(
                "--files-per-batch", type=int, default=FILES_PER_BATCH
            )
    args = parser.parse_args()

    function = commands[args.name]
    arg_values = {"output_dir": args.output, **vars(args)}
    kwargs = {
        name: arg_values[name]
        for name in list(inspect.signature(function).parameters)[2:]
    }
    with launch.application(args.name) as spark:
        result = function(spark, args.data, **kwargs)
        launch.deliver(Run(spark, args.name, args.output), result)


if __name__ == "__main__":
    main()

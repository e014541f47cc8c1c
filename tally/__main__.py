"""Command line: ``python -m tally <job> <args...>``; ``python -m tally`` lists the jobs."""

from __future__ import annotations

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from tally.jobs import JOBS


def _convert(value: str, annotation) -> object:
    if annotation in (int, "int"):
        return int(value)
    if annotation in (bool, "bool"):
        return {"true": True, "false": False}[value.lower()]
    return value


def arguments(job: Callable, argv: list[str]) -> tuple[list, dict]:
    """The positional arguments and ``--name=value`` options for ``job``; ``--name`` means true."""
    params = inspect.signature(job).parameters
    placed = [p for p in params.values() if p.kind is not p.KEYWORD_ONLY][1:]
    options = {}
    for option in (a for a in argv if a.startswith("--")):
        name, _, value = option[2:].partition("=")
        if name not in params:
            raise SystemExit(f"unknown option --{name}")
        options[name] = _convert(value or "true", params[name].annotation)
    values = [a for a in argv if not a.startswith("--")]
    if len(values) > len(placed):
        raise SystemExit(f"too many arguments: {' '.join(values[len(placed):])}")
    return [_convert(v, p.annotation) for v, p in zip(values, placed)], options


def main(argv: list[str]) -> int:
    if not argv or argv[0] not in JOBS:
        for name, (_, usage) in JOBS.items():
            print(f"{name} {usage}")
        return 2
    job, _ = JOBS[argv[0]]
    args, options = arguments(job, argv[1:])
    spark = SparkSession.builder.appName(f"tally {argv[0]}").getOrCreate()
    try:
        job(spark, *args, **options)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))

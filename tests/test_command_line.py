"""Options of the command line reach the jobs."""

import os

import pytest

from tally.__main__ import arguments
from tally.jobs import JOBS
from tests.test_files import read_parts, write_text


def flight(day, clock, late, source, target, carrier="AA", year=2007):
    """A made-up flight record, scheduled to land at ``clock``."""
    hour, minute = divmod(clock // 100 * 60 + clock % 100 + late, 60)
    times = [clock - 100, clock - 100, hour * 100 + minute, clock]
    return ",".join(map(str, [
        year, 1, day, 1, *times, carrier, 10, "N1", 60, 60, 50, late, 0, source, target, 300, 5, 5, 0, "", 0, late, 0, 0, 0, 0,
    ]))


FLIGHTS = [flight(1, 1030, 15, "AAA", "BBB"), flight(2, 1030, 20, "BBB", "AAA"), flight(9, 1055, 16, "AAA", "CCC")]
# Clock values of the last flight, 1111 and 1055, differ by 56, but it is 16 minutes late.


def run(spark, folder, name, lines, *argv):
    source = write_text(folder, "in.txt", lines)
    outputs = []
    for i, options in enumerate(([], argv)):
        job, usage = JOBS[name]
        places = ["1"] if usage.startswith("num_files") else []
        args, named = arguments(job, [*places, source, os.path.join(folder, f"out{i}"), *options])
        job(spark, *args, **named)
        outputs.append(sorted(line for part in read_parts(os.path.join(folder, f"out{i}")) for line in part))
    return outputs


@pytest.mark.parametrize("option, rows", [
    ("--granularity=year", 1), ("--granularity=week", 2), ("--granularity=day", 3), ("--granularity=hour", 3),
])
def test_delay_fraction_periods(spark, tmp_out, option, rows):
    plain, got = run(spark, tmp_out, "delay_fraction", FLIGHTS, option)
    assert len(plain) == 1 and len(got) == rows


@pytest.mark.parametrize("name, lines, options", [
    ("delay_fraction", FLIGHTS, ["--strict"]),
    ("delay_fraction", FLIGHTS, ["30", "--delay=adelay"]),
    ("carrier_delay_fraction", FLIGHTS, ["--strict"]),
    ("busiest_airports", FLIGHTS, ["--all_airports"]),
    ("carrier_volume", [*FLIGHTS, *(flight(1, 1030, 0, "AAA", "BBB", year=y) for y in (2005, 2006))], ["--statistic=median"]),
    ("route_frequency", FLIGHTS, ["--directed=false"]),
    ("cooccurrence_pairs", [" a b"], ["--drop_empty"]),
    ("cooccurrence_stripes", [" a b"], ["--drop_empty"]),
    ("relative_frequency", ["a b a"], ["--normalize"]),
    ("relative_frequency", ["a b, c"], ["--words_only"]),
    ("relative_frequency", [" a b"], ["--drop_empty"]),
])
def test_option_changes_the_output(spark, tmp_out, name, lines, options):
    plain, got = run(spark, tmp_out, name, lines, *options)
    assert got and got != plain


def test_unknown_option_is_refused():
    with pytest.raises(SystemExit):
        arguments(JOBS["word_count"][0], ["1", "in", "out", "--strict"])

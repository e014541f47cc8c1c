"""Round trips through the text readers and writers, and the file-to-file jobs."""

import glob
import json
import os

import pytest
from pyspark.errors import AnalysisException

from tally import jobs
from tally.plans import flights, graph, text
from tally.sources.records import parse_flight_lines, read_edges, read_flights, read_flows
from tally.sources.schemas import FLIGHT_COLUMNS, FLOW_COLUMNS
from tally.sources.sinks import write_delimited
from tally.sources.text import read_first_field, read_lines, read_word_list
from tests.conftest import lines_df, rows


def write_text(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(l + "\n" for l in lines))
    return path


def read_parts(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return [open(p, encoding="utf-8").read().splitlines() for p in parts]


def test_word_count_job_sorted_files_and_refuses_existing(spark, tmp_out):
    src = write_text(tmp_out, "in.txt", ["b a c", "a\tb", "", "zz y"])
    out = os.path.join(tmp_out, "out")
    jobs.word_count_job(spark, 3, src, out)
    files = [f for f in read_parts(out) if f]
    assert len(files) <= 3
    seen = {}
    for lines in files:
        keys = [l.split("\t")[0] for l in lines]
        assert keys == sorted(keys)
        for l in lines:
            w, c = l.split("\t")
            seen[w] = int(c)
    assert seen == {"a": 2, "b": 2, "c": 1, "zz": 1, "y": 1}
    with pytest.raises(AnalysisException):
        jobs.word_count_job(spark, 3, src, out)


def test_pair_job_keeps_a_word_in_one_file(spark, tmp_out):
    src = write_text(tmp_out, "in.txt", ["a b a", " a c ", "x y z x"])
    out = os.path.join(tmp_out, "out")
    jobs.cooccurrence_pairs_job(spark, 4, src, out)
    owner = {}
    for i, lines in enumerate(read_parts(out)):
        keys = [tuple(l.split("\t")[0][1:-1].split(", ")) for l in lines]
        assert keys == sorted(keys)
        for w, _ in keys:
            assert owner.setdefault(w, i) == i
    flat = [l for f in read_parts(out) for l in f]
    assert "(, a)\t1" in flat and "(a, b)\t2" in flat


def test_stripes_job_writes_json(spark, tmp_out):
    src = write_text(tmp_out, "in.txt", ["a b a", "d d"])
    out = os.path.join(tmp_out, "out")
    jobs.cooccurrence_stripes_job(spark, 2, src, out)
    got = dict(l.split("\t") for f in read_parts(out) for l in f)
    assert json.loads(got["a"]) == {"b": 2} and json.loads(got["d"]) == {}


def test_excluding_job_reads_side_file(spark, tmp_out):
    src = write_text(tmp_out, "in.txt", ["The the of, of"])
    side = write_text(tmp_out, "skip.txt", ["the\tof,", "", "the"])
    out = os.path.join(tmp_out, "out")
    jobs.word_count_excluding_job(spark, 1, src, side, out)
    assert sorted(l for f in read_parts(out) for l in f) == ["The\t1", "of\t1"]
    assert rows(read_word_list(spark, side)) == [("of,",), ("the",)]


def test_first_field_reader(spark, tmp_out):
    src = write_text(tmp_out, "in.txt", ["a b\tc", "\tx", "plain"])
    assert sorted(r[0] for r in read_first_field(spark, src).collect()) == ["", "a b", "plain"]


def test_edges_round_trip_with_nulls(spark, tmp_out):
    df = spark.createDataFrame([(1, 2), (None, 3), (4, None), (5, 5)], "id bigint, fr bigint")
    out = os.path.join(tmp_out, "edges")
    write_delimited(df, out)
    back = read_edges(spark, out)
    assert rows(back) == rows(df)
    bad = write_text(tmp_out, "bad.txt", ["x\t1", "2\t 3", "7\t8\t9", "10"])
    assert rows(read_edges(spark, bad)) == [(None, 1), (2, None), (7, 8), (10, None)]


def test_follower_jobs_from_files(spark, tmp_out):
    src = write_text(tmp_out, "tw.txt", ["1\t2", "1\t2", "1\t3", "2\t1", "\t4"])
    out = os.path.join(tmp_out, "out")
    jobs.follower_counts_job(spark, src, out)
    assert sorted(l for f in read_parts(out) for l in f) == ["\t1", "1\t3", "2\t1"]
    paths = write_text(tmp_out, "pairs.txt", ["1 2 2 3", "2\t4 9"])
    out2 = os.path.join(tmp_out, "paths")
    jobs.two_hop_paths_job(spark, 2, paths, out2)
    assert sorted(l for f in read_parts(out2) for l in f) == ["1\t3", "1\t4"]


FLIGHT_OK = "2008,1,3,4,2003,1955,2211,2225,WN,335,N712SW,128,150,116,-14,8,IAD,TPA,810,4,8,0,,0,NA,NA,NA,NA,NA"


def test_flight_reader_handles_dirty_lines(spark, tmp_out):
    header = ",".join(FLIGHT_COLUMNS)
    # Made-up dirty records: a quote, a decimal, a padded number, a short and a long row.
    quoted = FLIGHT_OK.replace("N712SW", 'N7"2SW')
    decimal = FLIGHT_OK.replace(",335,", ",3.5,")
    padded = FLIGHT_OK.replace(",810,", ", 810,")
    short = "2008,1,3"
    long_row = FLIGHT_OK + ",extra,9"
    df = lines_df(spark, [header, FLIGHT_OK, quoted, decimal, padded, short, long_row, ""], with_ids=True)
    got = {r["line_id"]: r for r in parse_flight_lines(df).collect()}
    assert 7 not in got
    assert got[0]["year"] is None and got[0]["carrier"] == "carrier"
    assert got[1]["adelay"] == -14 and got[1]["cancelcode"] is None and got[1]["cdelay"] is None
    assert got[2]["tn"] == 'N7"2SW'
    assert got[3]["fn"] is None and got[4]["dist"] is None
    assert got[5]["day"] == 3 and got[5]["carrier"] is None
    assert got[6]["latedelay"] is None and got[6]["dcode"] == "TPA"
    checks = {r["line_id"]: r["reason"] for r in flights.validate_flight_records(df).collect()}
    assert checks == {0: "bad_number", 1: None, 2: None, 3: "bad_number", 4: "bad_number",
                      5: "field_count", 6: "field_count"}


def test_flights_file_round_trip(spark, tmp_out):
    src = write_text(tmp_out, "f.csv", [FLIGHT_OK, FLIGHT_OK.replace("IAD", "NA")])
    df = read_flights(spark, src)
    assert df.count() == 2 and set(r["scode"] for r in df.collect()) == {"IAD", "NA"}
    out = os.path.join(tmp_out, "out")
    jobs.route_frequency_job(spark, src, out)
    assert sorted(l for f in read_parts(out) for l in f) == ["IAD\tTPA\t1", "NA\tTPA\t1"]


def test_validate_job_splits_outputs(spark, tmp_out):
    src = write_text(tmp_out, "f.csv", [",".join(FLIGHT_COLUMNS), FLIGHT_OK, "1,2"])
    valid, quarantine = os.path.join(tmp_out, "valid"), os.path.join(tmp_out, "q")
    jobs.validate_flight_records_job(spark, src, valid, quarantine)
    assert spark.read.parquet(valid).count() == 1
    q = sorted(l for f in read_parts(quarantine) for l in f)
    assert q == ["1,2\tfield_count", ",".join(FLIGHT_COLUMNS) + "\tbad_number"]


def test_flow_reader(spark, tmp_out):
    fields = ["x"] * len(FLOW_COLUMNS)
    fields[0], fields[6], fields[44], fields[50] = "10.0.0.1", "100", "10.0.0.2", "-"
    fields[97], fields[111], fields[112] = "1607920581978.733", "abcd", "www.google.it"
    short = "10.0.0.3 1"
    src = write_text(tmp_out, "flows.txt", [" ".join(fields), short, ""])
    df = read_flows(spark, src)
    got = {r["ip_c"]: r for r in df.collect()}
    assert got["10.0.0.1"]["unique_bytes_c"] == 100 and got["10.0.0.1"]["unique_bytes_s"] is None
    assert got["10.0.0.1"]["dropbox_id"] == bytes.fromhex("abcd")
    assert got["10.0.0.1"]["first_time_abs"] == pytest.approx(1607920581978.733)
    assert got["10.0.0.3"]["port_c"] == 1 and got["10.0.0.3"]["fqdn"] is None
    out = os.path.join(tmp_out, "out")
    jobs.connections_per_client_job(spark, src, out)
    assert sorted(l for f in read_parts(out) for l in f) == ["10.0.0.1\t1", "10.0.0.3\t1"]


def test_read_lines_directory(spark, tmp_out):
    write_text(tmp_out, "a.txt", ["x y"])
    write_text(tmp_out, "b.txt", ["y"])
    assert dict(rows(text.word_count(read_lines(spark, tmp_out)))) == {"x": 1, "y": 2}


def test_follower_outliers_job_threshold(spark, tmp_out):
    src = write_text(tmp_out, "tw.txt", ["1\t2", "1\t3", "1\t4", "5\t6"])
    out = os.path.join(tmp_out, "out")
    jobs.follower_outliers_job(spark, src, out, 2)
    assert [l for f in read_parts(out) for l in f] == ["1\t3"]
    assert rows(graph.follower_outliers(read_edges(spark, src), 3)) == []

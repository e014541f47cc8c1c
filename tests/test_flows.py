import datetime as dt

import pytest

from tally.plans import flows
from tests.conftest import rows

SCHEMA = (
    "ip_c string, ip_s string, unique_bytes_c bigint, unique_bytes_s bigint, "
    "first_time_abs double, fqdn string"
)


def ms(y, m, d, h=0, mi=0):
    return dt.datetime(y, m, d, h, mi, tzinfo=dt.timezone.utc).timestamp() * 1000


# Made-up flows: an address in both roles, a flow to itself, NULL host names and bytes,
# a client that never reports upload bytes, and times across a week spanning two months.
FLOWS = [
    ("10.0.0.1", "10.0.0.2", 100, 5, ms(2021, 1, 31, 23, 30) + 0.7, "www.google.it"),
    ("10.0.0.1", "10.0.0.1", 50, None, ms(2021, 2, 1, 0, 10), "www.google-it.test"),
    ("10.0.0.2", "10.0.0.3", None, 7, ms(2021, 1, 1, 5), "www.GOOGLE-IT.test"),
    ("10.0.0.2", "10.0.0.3", None, 3, None, None),
    ("10.0.0.3", "10.0.0.9", 10, 10, ms(2020, 12, 31, 23, 59), "-"),
]


@pytest.fixture
def df(spark):
    return spark.createDataFrame(FLOWS, SCHEMA)


def test_connections_per_ip_counts_self_flow_twice(df):
    got = dict(rows(flows.connections_per_ip(df)))
    assert got == {"10.0.0.1": 3, "10.0.0.2": 3, "10.0.0.3": 3, "10.0.0.9": 1}
    assert sum(got.values()) == 2 * sum(dict(rows(flows.connections_per_client(df))).values())


def test_bytes_total_is_null_when_a_side_never_reports(df):
    got = {r[0]: r[1:] for r in rows(flows.bytes_per_client(df))}
    assert got["10.0.0.1"] == (150, 5, 155)
    assert got["10.0.0.2"] == (None, 10, None)


def test_domain_pattern_is_a_full_case_sensitive_match(df):
    assert rows(flows.connections_to_domain(df)) == [("10.0.0.1", 2)]
    assert rows(flows.connections_to_domain(df, r"www\.google\.it")) == [("10.0.0.1", 1)]


def test_top_uploaders_put_null_totals_last(df):
    got = rows(flows.top_uploaders(df, n=3))
    assert [r[0] for r in flows.top_uploaders(df, n=3).collect()] == ["10.0.0.1", "10.0.0.3", "10.0.0.2"]
    assert ("10.0.0.2", None) in got


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_rollup_is_zone_free_and_nests_week_under_month(spark, df, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = rows(flows.connections_time_rollup(df))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    c1 = [r for r in got if r[0] == "10.0.0.1"]
    # Week 4 of 2021 runs from Jan 25 to Jan 31, week 5 starts Feb 1, so the flows sit under two months.
    assert ("10.0.0.1", 2021, 1, 4, 31, 23, 1) in c1
    assert ("10.0.0.1", 2021, 2, 5, 1, 0, 1) in c1
    assert ("10.0.0.1", 2021, -1, -1, -1, -1, 2) in c1
    assert ("10.0.0.1", -1, -1, -1, -1, -1, 2) in c1
    # 2021-01-01 falls in ISO week 53 of the previous week-year.
    assert ("10.0.0.2", 2021, 1, 53, 1, 5, 1) in got
    assert ("10.0.0.3", 2020, 12, 53, 31, 23, 1) in got
    # The flow without a time is left out at every level.
    assert ("10.0.0.2", -1, -1, -1, -1, -1, 1) in got
    for ip in ("10.0.0.1", "10.0.0.2", "10.0.0.3"):
        mine = [r for r in got if r[0] == ip]
        for level in range(6):
            total = sum(r[6] for r in mine if sum(v == -1 for v in r[1:6]) == level)
            assert total == {"10.0.0.1": 2, "10.0.0.2": 1, "10.0.0.3": 1}[ip]


def test_hourly_traffic_floors_to_the_hour(df):
    got = dict((r[0], r[1]) for r in rows(flows.hourly_traffic(df)))
    assert got[int(ms(2021, 1, 31, 23))] == 1 and got[int(ms(2021, 2, 1, 0))] == 1


def test_dedup_removes_exact_copies_only(spark):
    base = FLOWS[0]
    df = spark.createDataFrame([base, base, base[:4] + (None, base[5]), base[:4] + (None, base[5])], SCHEMA)
    assert rows(flows.dedup_bytes_per_client(df)) == [("10.0.0.1", 2, 200, 10)]


def test_top_domains_skip_unknown_names(df):
    got = rows(flows.top_domains(df))
    assert all(r[1] not in (None, "-") for r in got) and len(got) == 3


def test_non_finite_times_count_as_missing(spark):
    data = [("10.0.0.1", "10.0.0.2", 1, 1, float("nan"), None),
            ("10.0.0.1", "10.0.0.2", 1, 1, float("inf"), None),
            ("10.0.0.1", "10.0.0.2", 1, 1, ms(2021, 1, 2), None)]
    df = spark.createDataFrame(data, SCHEMA)
    assert ("10.0.0.1", -1, -1, -1, -1, -1, 1) in rows(flows.connections_time_rollup(df))
    assert [r[1] for r in rows(flows.hourly_traffic(df))] == [1]


def test_rollup_survives_a_time_without_a_date(spark):
    times = [1_610_000_000_000.0, 1.6e18, -1e17, 1_610_000_000_000.0]
    df = spark.createDataFrame([("a", t) for t in times], "ip_c string, first_time_abs double")
    total = flows.connections_time_rollup(df).where("year = -1").first()
    assert total.connections == 2


def test_weeks_across_the_new_year_are_whole(spark):
    # Made-up flows on 31 December 2020, 1 January 2021, 4 January 2021, and without a date.
    times = [1609372800000.0, 1609459200000.0, 1609718400000.0, None, float("nan"), 1e18]
    df = spark.createDataFrame([("a", t) for t in times], "ip_c string, first_time_abs double")
    assert rows(flows.connections_per_client_weekly(df)) == [("a", 2020, 53, 2), ("a", 2021, 1, 1)]


def test_top_downloaders_break_ties_by_address(df):
    got = [tuple(r) for r in flows.top_downloaders(df, n=2).collect()]
    assert got == [(1, "10.0.0.2", 10), (2, "10.0.0.3", 10)]


def test_bytes_per_domain_keeps_case_and_unnamed_hosts(df):
    assert {tuple(r) for r in flows.bytes_per_domain(df).collect()} == {
        ("www.google.it", 1, 100, 5), ("www.google-it.test", 1, 50, None), ("www.GOOGLE-IT.test", 1, None, 7),
        (None, 1, None, 3), ("-", 1, 10, 10),
    }


def test_domain_bytes_per_client(df):
    assert rows(flows.domain_bytes_per_client(df)) == [("10.0.0.1", 2, 150, 5, 155)]


def test_bytes_per_server_and_pairs(df):
    assert {tuple(r) for r in flows.bytes_per_server(df).collect()} == {
        ("10.0.0.1", 1, 50, None), ("10.0.0.2", 1, 100, 5), ("10.0.0.3", 2, None, 10), ("10.0.0.9", 1, 10, 10),
    }
    assert rows(flows.client_server_pairs(df)) == [
        ("10.0.0.1", "10.0.0.1", 1), ("10.0.0.1", "10.0.0.2", 1), ("10.0.0.2", "10.0.0.3", 2), ("10.0.0.3", "10.0.0.9", 1),
    ]


def test_a_session_ends_after_more_than_thirty_minutes(spark):
    # Made-up flows: the second starts 30 minutes after the first, the third a millisecond later than that.
    made = [("a", "s", 1, 2, 0.0), ("a", "s", None, 3, 1_800_000.9), ("a", "t", 5, None, 3_600_001.0), ("a", "t", 1, 1, None)]
    made += [("b", "s", 1, 1, -0.5), ("b", "t", 1, 1, float("nan")), ("b", "t", 1, 1, 1.6e18)]
    df = spark.createDataFrame(made, "ip_c string, ip_s string, unique_bytes_c bigint, unique_bytes_s bigint, first_time_abs double")
    assert {tuple(r) for r in flows.client_sessions(df).collect()} == {
        ("a", 0, 1_800_000, 2, 1, 1, 5), ("a", 3_600_001, 3_600_001, 1, 1, 5, None), ("b", -1, -1, 1, 1, 1, 1),
    }


def test_peak_counts_both_ends_and_connections_open_since_an_earlier_hour(spark):
    # Made-up flows; the fourth is still open in the next hour, where the peak is.
    made = [("s", 0.0, 10.0), ("s", 10.0, 0.0), ("s", 10.5, 5.0), ("s", 3_599_999.0, 6.0), ("s", 3_600_005.0, 1.0), ("s", 3_600_005.0, 0.0)]
    made += [("t", 0.5, 1.0), ("t", 5.0, 1e300), ("t", 9.0, -1.0), ("t", 9.0, None), ("t", None, 1.0), ("t", 1.6e18, 1.0)]
    made += [("u", 0.0, 10.0), ("u", 10.0, 0.0)]
    df = spark.createDataFrame(made, "ip_s string, first_time_abs double, completion_time double")
    assert rows(flows.peak_server_connections(df)) == [("s", 6, 3, 3_600_005), ("t", 2, 1, 0), ("u", 2, 2, 10)]


def test_daily_usage_by_hand(spark, tmp_out):
    """Made-up lines: unknown and huge byte counts, a short line, a bad start."""

    def line(client, up, down, start, fields=113):
        parts = ["0"] * fields
        parts[0], parts[6], parts[50], parts[97] = client, up, down, start
        return " ".join(parts)

    most = str((1 << 63) - 1)
    used = [line("a", "5", "-", "86399999.9"), line("a", "7", "-", "0"), line("a", "1", "2", "86400000"), line("b", most, most, "1"), line("b", most, "-", "1")]
    bad = [line("a", "1", "1", "1", 112), line("-", "1", "1", "1"), line("a", "x", "1", "1"), line("a", "1", "1", "-"), line("a", "9" + most, "1", "1")]
    lines = spark.createDataFrame([(i, l) for i, l in enumerate([*used, *bad, ""])], "line_id bigint, line string")
    got = flows.flow_log_daily_usage(lines, tmp_out + "/rejected", tmp_out + "/usage").collect()
    assert sorted((r.ip_c, str(r.day), *r[2:4], r.total_download) for r in got) == [
        ("a", "1970-01-01", 2, 12, None), ("a", "1970-01-02", 1, 1, 2), ("b", "1970-01-01", 2, int(most), int(most)),
    ]
    assert sorted(r.line for r in spark.read.parquet(tmp_out + "/rejected").collect()) == sorted(bad)

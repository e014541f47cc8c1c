"""Property tests over small generated inputs."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tally.plans import flows, text
from tests.conftest import lines_df, rows
from tests.test_text import brute_pairs

SETTINGS = settings(
    max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)
line = st.text(alphabet="ab c\t\x0b", max_size=12)
corpus = st.lists(st.one_of(line, st.none()), min_size=1, max_size=8)


@SETTINGS
@given(corpus)
def test_pairs_are_symmetric_and_match_brute_force(spark, lines):
    got = {(w, u): c for w, u, c in rows(text.cooccurrence_pairs(lines_df(spark, lines)))}
    assert got == brute_pairs(lines)
    assert all(got[(u, w)] == c and w != u for (w, u), c in got.items())


@SETTINGS
@given(corpus)
def test_stripes_unnest_to_pairs(spark, lines):
    df = lines_df(spark, lines)
    flat = {(w, u): c for w, s in rows(text.cooccurrence_stripes(df)) for u, c in s.items()}
    assert flat == {(w, u): c for w, u, c in rows(text.cooccurrence_pairs(df))}


@SETTINGS
@given(corpus)
def test_normalized_frequencies_sum_to_one(spark, lines):
    sums = defaultdict(float)
    for w, _, f in rows(text.relative_frequency(lines_df(spark, lines), normalize=True)):
        assert 0 < f <= 1
        sums[w] += f
    assert all(abs(s - 1) < 1e-9 for s in sums.values())


@SETTINGS
@given(corpus, st.integers(min_value=1, max_value=5))
def test_results_do_not_depend_on_partitioning(spark, lines, parts):
    df = lines_df(spark, lines)
    split = df.repartition(parts)
    assert rows(text.word_count(split)) == rows(text.word_count(df))
    assert rows(text.relative_frequency(split)) == rows(text.relative_frequency(df))


@SETTINGS
@given(corpus)
def test_excluding_an_empty_list_is_word_count(spark, lines):
    df = lines_df(spark, lines)
    empty = spark.createDataFrame([], "word string")
    assert rows(text.word_count_excluding(df, empty)) == rows(text.word_count(df))


address = st.sampled_from(["10.0.0.1", "10.0.0.2", "10.0.0.3"])
flow = st.tuples(address, address, st.one_of(st.none(), st.floats(1.6e12, 1.7e12)))


@SETTINGS
@given(st.lists(flow, min_size=1, max_size=12))
def test_flow_totals(spark, data):
    df = spark.createDataFrame(data, "ip_c string, ip_s string, first_time_abs double")
    per_client = dict(rows(flows.connections_per_client(df)))
    per_ip = dict(rows(flows.connections_per_ip(df)))
    assert sum(per_ip.values()) == 2 * sum(per_client.values())
    timed = defaultdict(int)
    for c, _, t in data:
        if t is not None:
            timed[c] += 1
    roll = rows(flows.connections_time_rollup(df))
    for level in range(6):
        got = defaultdict(int)
        for r in roll:
            if sum(v == -1 for v in r[1:6]) == level:
                got[r[0]] += r[6]
        assert dict(got) == dict(timed)

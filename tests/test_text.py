
import pytest
from pyspark.sql import functions as F

from tally.plans import text
from tally.sources.text import first_fields, word_set
from tests.conftest import lines_df, rows

COOC_LINES = ["a b a", "a c", "b", "d d", " a c ", ""]


def test_word_count_keeps_case_and_punctuation(spark):
    df = lines_df(spark, ["The cat, the cat", None, "", "   ", "x\x0by\tz"])
    got = dict(rows(text.word_count(df)))
    assert got == {"The": 1, "cat,": 1, "the": 1, "cat": 1, "x\x0by": 1, "z": 1}


def test_word_count_clean_drops_impure_tokens(spark):
    df = lines_df(spark, ['The cat, the "cat" (dog)*2 dog. café a_b\tx y z', "x y\tz", None])
    got = dict(rows(text.word_count_clean(df)))
    assert got == {"cat": 2, "The": 1, "the": 1, "dog": 1, "2": 1, "a_b": 1, "x": 1, "y": 1}


def test_word_count_excluding_is_exact_and_case_sensitive(spark):
    corpus = lines_df(spark, ["The the of, of a", "of, x", None])
    words = word_set(lines_df(spark, ["the  of,", "", "the", "  ", "\tq\x0br"]))
    got = dict(rows(text.word_count_excluding(corpus, words)))
    assert got == {"The": 1, "of": 1, "a": 1, "x": 1}
    hits = dict(rows(text.skip_word_hits(corpus, words)))
    assert hits == {"the": 1, "of,": 2}
    plain = dict(rows(text.word_count(corpus)))
    assert {**got, **hits} == plain


def test_excluding_empty_list_equals_word_count(spark):
    corpus = lines_df(spark, ["a b a", "c"])
    empty = spark.createDataFrame([], "word string")
    assert rows(text.word_count_excluding(corpus, empty)) == rows(text.word_count(corpus))


def test_word_list_is_a_set(spark):
    got = rows(word_set(lines_df(spark, ["b a", "a\tb", "", "  The the ", "x\x0by", "a"])))
    assert got == [("The",), ("a",), ("b",), ("the",), ("x",), ("y",)]


def test_excluding_shuffles_counts_and_not_tokens(spark):
    corpus = lines_df(spark, ["a b"])
    words = word_set(lines_df(spark, ["a"]))
    plan = text.word_count_excluding(corpus, words)._jdf.queryExecution().executedPlan().toString()
    tokens = plan.split("regexp_extract_all")[0]
    assert "LeftAnti" in tokens and "partial_count" in tokens.split("LeftAnti")[1]


def test_cooccurrence_pairs_small_case(spark):
    got = dict(((w, u), c) for w, u, c in rows(text.cooccurrence_pairs(lines_df(spark, COOC_LINES))))
    assert got == {
        ("", "a"): 1, ("", "c"): 1, ("a", ""): 1, ("a", "b"): 2,
        ("a", "c"): 2, ("b", "a"): 2, ("c", ""): 1, ("c", "a"): 2,
    }


def test_cooccurrence_no_empty(spark):
    got = rows(text.cooccurrence_pairs(lines_df(spark, [" a c ", "a b a", None]), drop_empty=True))
    assert got == [("a", "b", 2), ("a", "c", 1), ("b", "a", 2), ("c", "a", 1)]


def brute_pairs(lines):
    import re
    out = {}
    for line in lines:
        if line is None:
            continue
        toks = re.split(r"[ \t\n\x0b\f\r]+", re.sub(r"[ \t\n\x0b\f\r]+\Z", "", line))
        if len(toks) < 2:
            continue
        for i, a in enumerate(toks):
            for j, b in enumerate(toks):
                if i != j and a != b:
                    out[(a, b)] = out.get((a, b), 0) + 1
    return out


def test_cooccurrence_matches_brute_force_on_odd_lines(spark):
    # Made-up lines mixing blanks, vertical tabs, repeats and a NULL.
    odd = ["x y x y", "\tx\x0by x", "q", None, "  ", "y y y z", "z\fz x\r", "a" * 3 + " b"]
    got = {(w, u): c for w, u, c in rows(text.cooccurrence_pairs(lines_df(spark, odd)))}
    assert got == brute_pairs(odd)


def test_stripes_match_pairs(spark):
    df = lines_df(spark, COOC_LINES)
    stripes = {w: dict(s) for w, s in rows(text.cooccurrence_stripes(df))}
    assert stripes["d"] == {}
    assert "b" in stripes and stripes["b"] == {"a": 2}
    flat = {(w, u): c for w, s in stripes.items() for u, c in s.items()}
    pairs = {(w, u): c for w, u, c in rows(text.cooccurrence_pairs(df))}
    assert flat == pairs
    assert set(stripes) == {"", "a", "b", "c", "d"}


def test_relative_frequency_small_case(spark):
    df = lines_df(spark, ["a b a", "a c", " a c "])
    got = {(w, u): f for w, u, f in rows(text.relative_frequency(df))}
    assert got[("a", "b")] == pytest.approx(2 / 11)
    assert got[("a", "")] == pytest.approx(1 / 11)
    assert got[("", "a")] == pytest.approx(1 / 3)
    norm = {(w, u): f for w, u, f in rows(text.relative_frequency(df, normalize=True))}
    assert norm[("a", "b")] == pytest.approx(2 / 5)
    assert norm[("a", "")] == pytest.approx(1 / 5)
    assert norm[("b", "a")] == pytest.approx(1.0)


def test_relative_frequency_blanks_before_bracket(spark):
    df = lines_df(spark, ["a, b.] c [d]"])
    got = {(w, u) for w, u, _ in rows(text.relative_frequency(df))}
    toks = {"a,", "b", "c", "[d]"}
    assert got == {(x, y) for x in toks for y in toks if x != y}


def test_relative_frequency_words_only(spark):
    df = lines_df(spark, ["a, b.] a", "(a c)"])
    got = {(w, u): f for w, u, f in rows(text.relative_frequency(df, words_only=True))}
    assert got[("a", "b")] == pytest.approx(2 / 8)
    assert got[("a", "c")] == pytest.approx(1 / 8)


def test_top_words_ranks_and_ties(spark):
    df = lines_df(spark, ["b a c", "a b", "d"])
    got = rows(text.top_words(df, n=3))
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_word_file_frequency(spark):
    df = spark.createDataFrame(
        [(1, "f1", "a a b"), (2, "f1", "a"), (3, "f2", "a b"), (4, "f2", None)],
        "line_id bigint, file_name string, line string",
    )
    assert rows(text.word_file_frequency(df)) == [("a", 2, 3), ("b", 2, 2)]


def test_first_fields_keep_empty(spark):
    df = lines_df(spark, ["a\tb\tc", "\tx", "", " sp ", None], with_ids=True)
    assert rows(first_fields(df)) == [(0, "a"), (1, ""), (2, ""), (3, " sp ")]


def test_key_value_lines(spark):
    got = rows(text.cooccurrence_key_value_lines(lines_df(spark, [" a b"])))
    assert ("(, a)\t1",) in got and ("(a, b)\t1",) in got


def test_approx_top_words_bounds(spark):
    import random
    rnd = random.Random(7)
    vocab = [f"w{i}" for i in range(3000)]
    lines = [" ".join(rnd.choices(vocab, weights=[1 / (i + 1) for i in range(3000)], k=40)) for _ in range(500)]
    df = lines_df(spark, lines).repartition(4)
    exact = dict(rows(text.word_count(df)))
    n_total = sum(exact.values())
    got = dict(rows(text.approx_top_words(df, n=20, capacity=200)))
    slack = n_total / 201
    assert len(got) == 20
    for w, est in got.items():
        assert exact[w] <= est <= exact[w] + slack
    kth = sorted(exact.values(), reverse=True)[19]
    for w, c in exact.items():
        if c > kth + slack:
            assert w in got


def test_approx_distinct_words(spark):
    df = spark.createDataFrame(
        [(1, "f1", "a b a"), (2, "f2", "   "), (3, "f1", "c")],
        "line_id bigint, file_name string, line string",
    )
    got = dict(rows(text.approx_distinct_words(df)))
    assert got == {None: 3.0, "f1": 3.0, "f2": 0.0}


def test_stripes_of_odd_lines(spark):
    """Missing and repeated lines, empty tokens and words that neighbor only themselves; neighbors come in order."""
    df = lines_df(spark, [None, "", "  ", " x", " x", "y", "d d", "d d", "é b a b", "b c,d"])
    entries = text.cooccurrence_stripes(df).select("word", F.map_entries("stripe"))
    assert {w: [tuple(e) for e in s] for w, s in entries.collect()} == {
        "": [("x", 2)],
        "x": [("", 2)],
        "d": [],
        "a": [("b", 2), ("é", 1)],
        "b": [("a", 2), ("c,d", 1), ("é", 2)],
        "c,d": [("b", 1)],
        "é": [("a", 1), ("b", 2)],
    }


def test_drop_empty_applies_to_stripes_and_frequencies(spark):
    df = lines_df(spark, [" a c ", "a b a"])
    stripes = dict(rows(text.cooccurrence_stripes(df, drop_empty=True)))
    assert "" not in stripes and stripes["c"] == {"a": 1}
    freq = {(w, u) for w, u, _ in rows(text.relative_frequency(df, drop_empty=True))}
    assert all("" not in p for p in freq)


def test_approx_top_words_when_every_token_is_distinct(spark):
    lines = [" ".join(f"t{i}_{j}" for j in range(30)) for i in range(40)]
    df = lines_df(spark, lines).repartition(3)
    got = dict(rows(text.approx_top_words(df, n=10, capacity=50)))
    assert len(got) == 10
    slack = 1200 / 51
    assert all(1 <= est <= 1 + slack for est in got.values())


def test_excluding_words_in_any_case(spark):
    corpus = lines_df(spark, ["The the of, OF cat Cat cat É ss", None])
    words = word_set(lines_df(spark, ["THE of", "é ß"]))
    assert rows(text.word_count_excluding_any_case(corpus, words)) == [("Cat", 1), ("cat", 2), ("of,", 1), ("ss", 1)]

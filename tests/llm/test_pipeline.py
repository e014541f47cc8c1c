"""The corpus pipeline from end to end on the smallest tables."""

import os

import corpus_pipeline
from tally.llm import decontaminate, mixing, simhash
from tally.sources.tables import load


def test_stages_keep_columns_and_run_to_the_end(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = load(spark, root, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut(stage(spark, docs, root))
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0
    assert corpus_pipeline.run(spark, root).count() == sizes[4]


def test_odd_rows_and_clashing_names(spark):
    """Null and empty texts, repeated rows and columns named like the operators' own pass the stages after the classifier."""
    names = "doc_id bigint, text string, source string, lang string, hits string, _hits int, more int, plan string, copy int, _copy int"
    texts = [None, "", "a short text", "a short text", "long " * 50_000, "what is the tallest mountain that stands on dry land today"]
    rows = [(i if i else None, t, None if i % 2 else "web", "en", "h", 1, 2, "p", 3, 4) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[2]], names)
    benchmark = spark.createDataFrame([("q1", texts[-1]), ("q2", None), (None, "")], "item_id string, text string")
    clean = decontaminate.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(map(str, clean.collect())) == sorted(map(str, docs.where("doc_id IS NULL OR doc_id <> 5").collect()))
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns and {str(r) for r in mix.collect()} <= {str(r) for r in docs.collect()}
    kept = simhash.first_of_each(docs)
    assert kept.columns == docs.columns and kept.where("text = 'a short text'").count() == 1
    for stage in (mixing.mixed, simhash.first_of_each, lambda d: decontaminate.without_benchmark(d, benchmark)):
        assert stage(docs.limit(0)).count() == 0

"""How the places of words are dealt to tasks before phrases are formed."""

from pyspark.sql import functions as F

from tally.plans.phrases import known_places


def test_places_of_a_frequent_word_reach_all_tasks_and_lines_stay_whole(spark):
    places = [(word, line, at) for line in range(400) for at, word in enumerate(["a", "a", "b", "c"])]
    index = spark.createDataFrame(places, "word string, line_id bigint, position int")
    words = spark.createDataFrame([("a",), ("b",)], "word string")
    known = known_places(index, words).select("*", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.word, r.line_id, r.position) for r in known) == sorted(p for p in places if p[0] != "c")
    assert len({r.task for r in known}) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len({(r.line_id, r.task) for r in known}) == 400

"""File-to-file jobs: read raw text inputs, run a job, write its text output.

Each function takes paths (and, for the keyed text jobs, the number of output
files) and writes a new output folder, refusing one that already exists. Run
them from the command line with ``python -m tally <job> <args...>``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tally.plans import flights, flows, graph, learn, text
from tally.sources.edges import read_token_pairs
from tally.sources.records import (
    flight_line_checks,
    parse_edge_lines,
    parse_flight_lines,
    parse_flow_lines,
    read_edges,
    read_flights,
    read_flows,
)
from tally.sources.sinks import (
    delimited_lines,
    write_delimited,
    write_key_value,
    write_lines,
)
from tally.sources.text import read_first_field, read_lines, read_word_list
from tally.streaming import jobs as streaming

# ---------------------------------------------------------------- text


def word_count_job(spark: SparkSession, num_files: int, input_path: str, output_path: str) -> None:
    """``word<TAB>count`` lines, sorted by word within each of ``num_files`` files."""
    counts = text.word_count(read_lines(spark, input_path))
    write_key_value(counts, output_path, ["word"], "count", num_files)


def word_count_clean_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    counts = text.word_count_clean(read_first_field(spark, input_path))
    write_delimited(counts, output_path)


def word_count_excluding_job(
    spark: SparkSession, num_files: int, input_path: str, word_list_path: str, output_path: str
) -> None:
    """Word counts without the words of a side file shipped to every task."""
    words = read_word_list(spark, word_list_path)
    counts = text.word_count_excluding(read_lines(spark, input_path), words)
    write_key_value(counts, output_path, ["word"], "count", num_files)


def cooccurrence_pairs_job(
    spark: SparkSession, num_files: int, input_path: str, output_path: str, *, drop_empty: bool = False
) -> None:
    """``(word, neighbor)<TAB>count``; all rows of a word in one file, sorted."""
    pairs = text.cooccurrence_pairs(read_lines(spark, input_path), drop_empty)
    write_key_value(pairs, output_path, ["word", "neighbor"], "count", num_files)


def cooccurrence_stripes_job(
    spark: SparkSession, num_files: int, input_path: str, output_path: str, *, drop_empty: bool = False
) -> None:
    """``word<TAB>{"neighbor":count,...}`` with the stripe as JSON."""
    stripes = text.cooccurrence_stripes(read_lines(spark, input_path), drop_empty)
    write_key_value(stripes, output_path, ["word"], "stripe", num_files, value_json=True)


def relative_frequency_job(
    spark: SparkSession, num_files: int, input_path: str, output_path: str, *,
    normalize: bool = False, words_only: bool = False, drop_empty: bool = False,
) -> None:
    freq = text.relative_frequency(read_lines(spark, input_path), normalize, words_only, drop_empty)
    write_key_value(freq, output_path, ["word", "neighbor"], "freq", num_files)


# ---------------------------------------------------------------- graph


def follower_counts_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    write_delimited(graph.follower_counts(read_edges(spark, input_path)), output_path)


def following_counts_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    write_delimited(graph.following_counts(read_edges(spark, input_path)), output_path)


def follower_outliers_job(
    spark: SparkSession, input_path: str, output_path: str, threshold: int = 3
) -> None:
    write_delimited(graph.follower_outliers(read_edges(spark, input_path), threshold), output_path)


def two_hop_paths_job(
    spark: SparkSession, num_files: int, input_path: str, output_path: str
) -> None:
    """``src<TAB>dst`` for every two-step path over whitespace-separated id pairs."""
    paths = graph.two_hop_paths(read_token_pairs(spark, input_path))
    write_delimited(paths.repartition(num_files), output_path)


def two_hop_reach_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    write_delimited(graph.two_hop_reach(read_edges(spark, input_path)), output_path)


# ---------------------------------------------------------------- flows


def connections_per_client_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    write_delimited(flows.connections_per_client(read_flows(spark, input_path)), output_path)


def connections_per_ip_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    write_delimited(flows.connections_per_ip(read_flows(spark, input_path)), output_path)


def connections_time_rollup_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    write_delimited(flows.connections_time_rollup(read_flows(spark, input_path)), output_path)


def connections_to_domain_job(
    spark: SparkSession, input_path: str, output_path: str, pattern: str = flows.GOOGLE_IT
) -> None:
    write_delimited(flows.connections_to_domain(read_flows(spark, input_path), pattern), output_path)


def bytes_per_client_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    write_delimited(flows.bytes_per_client(read_flows(spark, input_path)), output_path)


def top_uploaders_job(spark: SparkSession, input_path: str, output_path: str, n: int = 10) -> None:
    top = flows.top_uploaders(read_flows(spark, input_path), n)
    order = [F.col("total_upload").desc_nulls_last(), F.col("ip_c")]
    write_delimited(top.coalesce(1), output_path, sort=order)


# ---------------------------------------------------------------- flights


def busiest_airports_job(
    spark: SparkSession, input_path: str, output_path: str, n: int = 20, *, all_airports: bool = False
) -> None:
    top = flights.busiest_airports(read_flights(spark, input_path), n, all_airports)
    write_delimited(top, output_path, sort=[F.col("total").desc(), F.col("code")])


def carrier_volume_job(spark: SparkSession, input_path: str, output_path: str, *, statistic: str = "mean") -> None:
    vol = flights.carrier_volume(read_flights(spark, input_path), statistic)
    write_delimited(vol, output_path, sort=[F.col("log_volume").desc(), F.col("carrier")])


def delay_fraction_job(
    spark: SparkSession, input_path: str, output_path: str, threshold: int = 15, *,
    granularity: str = "month", delay: str = "clock", strict: bool = False,
) -> None:
    shares = flights.delay_fraction(read_flights(spark, input_path), threshold, granularity, delay, strict)
    write_delimited(shares, output_path)


def carrier_delay_fraction_job(
    spark: SparkSession, input_path: str, output_path: str, threshold: int = 15, *, strict: bool = False
) -> None:
    per = flights.carrier_delay_fraction(read_flights(spark, input_path), threshold, strict)
    write_delimited(per, output_path, sort=["year", "month", "fraction", "carrier"])


def route_frequency_job(spark: SparkSession, input_path: str, output_path: str, *, directed: bool = True) -> None:
    write_delimited(flights.route_frequency(read_flights(spark, input_path), directed), output_path)


def flight_record_dedup_job(
    spark: SparkSession, input_path: str, records_path: str, report_path: str
) -> None:
    """Write the distinct records as a Parquet table and the monthly report as text."""
    records = read_flights(spark, input_path).drop("line_id")
    records.distinct().write.mode("errorifexists").parquet(records_path)
    write_delimited(flights.flight_record_dedup(records), report_path)


def validate_flight_records_job(
    spark: SparkSession, input_path: str, valid_path: str, quarantine_path: str
) -> None:
    """Typed valid records to a Parquet table; rejected lines, unchanged, with reasons."""
    lines = read_lines(spark, input_path).withColumn("line_id", F.monotonically_increasing_id())
    checked = flight_line_checks(lines)
    valid = parse_flight_lines(checked.where("valid").select("line_id", "line"))
    valid.write.mode("errorifexists").parquet(valid_path)
    rejected = checked.where(~F.col("valid")).select("line", "reason")
    write_lines(delimited_lines(rejected), quarantine_path)


def fit_delay_model_job(spark: SparkSession, input_path: str, model_path: str) -> None:
    """Fit the delay classifier on the training years and save it."""
    learn.fit_delay_model(read_flights(spark, input_path)).write().save(model_path)


def score_delays_job(spark: SparkSession, model_path: str, input_path: str, output_path: str) -> None:
    """Score flights with a saved model, without refitting."""
    from pyspark.ml import PipelineModel

    scored = learn.score_flights(PipelineModel.load(model_path), read_flights(spark, input_path))
    scored.write.mode("errorifexists").parquet(output_path)


# ---------------------------------------------------------------- streaming


def streaming_word_count_job(
    spark: SparkSession, input_dir: str, output_path: str, checkpoint_path: str
) -> None:
    """Fold every text file now in ``input_dir`` into the running word counts.

    Re-running with the same output and checkpoint resumes where the last run
    stopped: files already counted are never counted again.
    """
    lines = spark.readStream.text(input_dir).withColumnRenamed("value", "line")
    paths = streaming.StreamPaths(output_path, checkpoint_path)
    streaming.run_job(streaming.word_count_stream(lines), paths, keys=["word"])


def _text_stream(spark: SparkSession, input_dir: str):
    return spark.readStream.text(input_dir).withColumnRenamed("value", "line")


def streaming_follower_counts_job(
    spark: SparkSession, input_dir: str, output_path: str, checkpoint_path: str
) -> None:
    """Fold new tab-delimited edge files into running follower counts."""
    edges = parse_edge_lines(_text_stream(spark, input_dir))
    paths = streaming.StreamPaths(output_path, checkpoint_path)
    streaming.run_job(streaming.follower_count_stream(edges), paths, keys=["id"])


def streaming_connections_per_client_job(
    spark: SparkSession, input_dir: str, output_path: str, checkpoint_path: str
) -> None:
    """Fold new flow-log files into running per-client connection counts."""
    flows_in = parse_flow_lines(_text_stream(spark, input_dir))
    paths = streaming.StreamPaths(output_path, checkpoint_path)
    streaming.run_job(streaming.connections_per_client_stream(flows_in), paths, keys=["ip_c"])


def streaming_hourly_connections_job(
    spark: SparkSession, input_dir: str, output_path: str, checkpoint_path: str
) -> None:
    """Per-client hourly connection counts over new flow-log files, late rows included."""
    flows_in = parse_flow_lines(_text_stream(spark, input_dir))
    paths = streaming.StreamPaths(output_path, checkpoint_path)
    streaming.run_job(streaming.hourly_connections_stream(flows_in), paths, keys=["window_start_ms", "ip_c"])


def streaming_flow_dedup_job(
    spark: SparkSession, input_dir: str, output_path: str, checkpoint_path: str
) -> None:
    """Write each first-seen flow record of new flow-log files once."""
    flows_in = parse_flow_lines(_text_stream(spark, input_dir))
    paths = streaming.StreamPaths(output_path, checkpoint_path)
    streaming.run_job(streaming.flow_dedup_stream(flows_in), paths, mode="append")


def streaming_delay_fraction_job(
    spark: SparkSession, input_dir: str, output_path: str, checkpoint_path: str
) -> None:
    """Monthly delayed-flight shares over new flight files, late reports included."""
    flights_in = parse_flight_lines(_text_stream(spark, input_dir))
    paths = streaming.StreamPaths(output_path, checkpoint_path)
    streaming.run_job(streaming.delay_fraction_stream(flights_in), paths, keys=["year", "month"])


def streaming_client_sessions_job(
    spark: SparkSession, input_dir: str, output_path: str, checkpoint_path: str
) -> None:
    """Write the client sessions that new flow-log files finish."""
    flows_in = parse_flow_lines(_text_stream(spark, input_dir))
    paths = streaming.StreamPaths(output_path, checkpoint_path)
    streaming.run_job(streaming.client_session_stream(flows_in), paths, mode="append")


def streaming_missed_connections_job(
    spark: SparkSession, input_dir: str, output_path: str, checkpoint_path: str
) -> None:
    """Count planned changes of plane, and the missed ones, over new flight files."""
    flights_in = parse_flight_lines(_text_stream(spark, input_dir))
    paths = streaming.StreamPaths(output_path, checkpoint_path)
    stream = streaming.connection_stream(flights_in)
    streaming.run_job(stream, paths, mode="append", shape=streaming.connection_counts)


STREAMING_RESULTS = {
    "streaming_word_count": streaming.word_counts,
    "streaming_follower_counts": streaming.follower_counts,
    "streaming_connections_per_client": streaming.client_connections,
    "streaming_hourly_connections": streaming.hourly_connections,
    "streaming_delay_fraction": streaming.monthly_delay_fractions,
    "streaming_client_sessions": streaming.finished_client_sessions,
    "streaming_missed_connections": streaming.missed_connection_fractions,
}


def streaming_result_job(spark: SparkSession, job: str, table_path: str, output_path: str) -> None:
    """Write what the streaming ``job`` has counted so far, one row per key, as text."""
    result = STREAMING_RESULTS[job](spark, streaming.StreamPaths(table_path, ""))
    write_delimited(result, output_path)


JOBS = {
    "word_count": (word_count_job, "num_files input output"),
    "word_count_clean": (word_count_clean_job, "input output"),
    "word_count_excluding": (word_count_excluding_job, "num_files input word_list output"),
    "cooccurrence_pairs": (cooccurrence_pairs_job, "num_files input output [--drop_empty]"),
    "cooccurrence_stripes": (cooccurrence_stripes_job, "num_files input output [--drop_empty]"),
    "relative_frequency": (relative_frequency_job, "num_files input output [--normalize] [--words_only] [--drop_empty]"),
    "follower_counts": (follower_counts_job, "input output"),
    "following_counts": (following_counts_job, "input output"),
    "follower_outliers": (follower_outliers_job, "input output [threshold]"),
    "two_hop_paths": (two_hop_paths_job, "num_files input output"),
    "two_hop_reach": (two_hop_reach_job, "input output"),
    "connections_per_client": (connections_per_client_job, "input output"),
    "connections_per_ip": (connections_per_ip_job, "input output"),
    "connections_time_rollup": (connections_time_rollup_job, "input output"),
    "connections_to_domain": (connections_to_domain_job, "input output [pattern]"),
    "bytes_per_client": (bytes_per_client_job, "input output"),
    "top_uploaders": (top_uploaders_job, "input output [n]"),
    "busiest_airports": (busiest_airports_job, "input output [n] [--all_airports]"),
    "carrier_volume": (carrier_volume_job, "input output [--statistic=mean|median]"),
    "delay_fraction": (delay_fraction_job, "input output [threshold] [--granularity=hour|day|week|month|year] [--delay=clock|adelay] [--strict]"),
    "carrier_delay_fraction": (carrier_delay_fraction_job, "input output [threshold] [--strict]"),
    "route_frequency": (route_frequency_job, "input output [--directed=false]"),
    "flight_record_dedup": (flight_record_dedup_job, "input records report"),
    "validate_flight_records": (validate_flight_records_job, "input valid quarantine"),
    "fit_delay_model": (fit_delay_model_job, "input model"),
    "score_delays": (score_delays_job, "model input output"),
    "streaming_word_count": (streaming_word_count_job, "input_dir output checkpoint"),
    "streaming_follower_counts": (streaming_follower_counts_job, "input_dir output checkpoint"),
    "streaming_connections_per_client": (
        streaming_connections_per_client_job,
        "input_dir output checkpoint",
    ),
    "streaming_hourly_connections": (streaming_hourly_connections_job, "input_dir output checkpoint"),
    "streaming_flow_dedup": (streaming_flow_dedup_job, "input_dir output checkpoint"),
    "streaming_delay_fraction": (streaming_delay_fraction_job, "input_dir output checkpoint"),
    "streaming_client_sessions": (streaming_client_sessions_job, "input_dir output checkpoint"),
    "streaming_missed_connections": (streaming_missed_connections_job, "input_dir output checkpoint"),
    "streaming_result": (streaming_result_job, "streaming_job its_output output"),
}

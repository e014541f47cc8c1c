"""Network-flow jobs over TCP connection records (one row per connection).

Suffix ``_c`` is the client side and ``_s`` the server side; ``unique_bytes_c``
is what the client uploaded and ``unique_bytes_s`` what it downloaded.
``first_time_abs`` is the connection start in epoch milliseconds (UTC); every
calendar field is derived with integer arithmetic, so the session time zone
never matters. All jobs are single aggregations with map-side partial
aggregation, so a hot client (a gateway holding a large share of flows) is
reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.timefields import MS_PER_HOUR, calendar_millis, floor_millis, hour_start, utc_date, utc_hour
from tally.functions.tokens import full_match
from tally.operators.lineage import scratch_path
from tally.operators.ranking import top_n
from tally.sources.records import parse_flow_lines
from tally.sources.tables import load

# Default host-name pattern of the domain jobs: google, any one character, then it.
GOOGLE_IT = ".*google.it.*"


def connections_per_client(flows: DataFrame) -> DataFrame:
    """``(ip_c, connections)``: flows opened by each client address."""
    return (
        flows.where(F.col("ip_c").isNotNull())
        .groupBy("ip_c")
        .agg(F.count(F.lit(1)).alias("connections"))
    )


def connections_per_ip(flows: DataFrame) -> DataFrame:
    """``(ip, connections)``: appearances of an address as client or server.

    Both roles come from one scan (each row yields its two addresses), so a flow
    to itself counts twice.
    """
    ips = flows.select(F.explode(F.array("ip_c", "ip_s")).alias("ip"))
    return (
        ips.where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("connections"))
    )


def connections_per_client_weekly(flows: DataFrame) -> DataFrame:
    """``(ip_c, week_year, week, connections)`` per client and ISO week of the UTC start.

    A week that spans two months or years is one row. Flows without a time that
    has a date are left out.
    """
    ms = calendar_millis(F.col("first_time_abs"))
    day = utc_date(ms)
    timed = flows.where(ms.isNotNull()).select(
        "ip_c", F.date_part(F.lit("YEAROFWEEK"), day).alias("week_year"), F.weekofyear(day).alias("week")
    )
    return timed.groupBy("ip_c", "week_year", "week").agg(F.count(F.lit(1)).alias("connections"))


ROLLUP_FIELDS = ["year", "month", "week", "day_of_month", "hour"]


def connections_time_rollup(flows: DataFrame) -> DataFrame:
    """``(ip_c, year, month, week, day_of_month, hour, connections)`` per client at
    six levels: hour, day, ISO week within month, month, year and all time.

    Rolled-up fields read ``-1``. Week sits under month, so a week spanning two
    months gives a row under each. Flows without a time that has a date are
    left out. One Expand plus one aggregation computes all levels; there is no total across
    clients.
    """
    ms = calendar_millis(F.col("first_time_abs"))
    d = utc_date(ms)
    timed = flows.where(F.col("ip_c").isNotNull() & ms.isNotNull()).select(
        "ip_c",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day_of_month"),
        utc_hour(ms).alias("hour"),
    )
    sets = [["ip_c", *ROLLUP_FIELDS[:k]] for k in range(len(ROLLUP_FIELDS), -1, -1)]
    rolled = timed.groupingSets(sets, "ip_c", *ROLLUP_FIELDS).agg(
        F.count(F.lit(1)).alias("connections"),
        *[F.grouping(c).alias(f"g_{c}") for c in ROLLUP_FIELDS],
    )
    return rolled.select(
        "ip_c",
        *[
            F.when(F.col(f"g_{c}") == 1, F.lit(-1)).otherwise(F.col(c)).cast("int").alias(c)
            for c in ROLLUP_FIELDS
        ],
        "connections",
    )


def connections_to_domain(flows: DataFrame, pattern: str = GOOGLE_IT) -> DataFrame:
    """``(ip_c, connections)`` over flows whose ``fqdn`` fully matches ``pattern``."""
    return connections_per_client(flows.where(full_match("fqdn", pattern)))


def _byte_totals() -> list[Column]:
    """Upload and download sums; ``sum`` skips NULLs and is NULL when all are NULL."""
    return [
        F.sum("unique_bytes_c").alias("total_upload"),
        F.sum("unique_bytes_s").alias("total_download"),
    ]


def bytes_per_client(flows: DataFrame) -> DataFrame:
    """``(ip_c, total_upload, total_download, total)``.

    ``total`` adds the two totals, so it is NULL when either side never reported.
    """
    sums = flows.where(F.col("ip_c").isNotNull()).groupBy("ip_c").agg(*_byte_totals())
    return sums.withColumn("total", F.col("total_upload") + F.col("total_download"))


def top_uploaders(flows: DataFrame, n: int = 10) -> DataFrame:
    """``(ip_c, total_upload)``: the ``n`` largest uploaders, NULL totals last."""
    sums = (
        flows.where(F.col("ip_c").isNotNull())
        .groupBy("ip_c")
        .agg(F.sum("unique_bytes_c").alias("total_upload"))
    )
    return top_n(sums, n, [F.col("total_upload").desc_nulls_last(), F.col("ip_c").asc()])


def top_downloaders(flows: DataFrame, n: int = 10) -> DataFrame:
    """``(rank, ip_c, total_download)``: the ``n`` largest downloaders, NULL totals last."""
    sums = (
        flows.where(F.col("ip_c").isNotNull())
        .groupBy("ip_c")
        .agg(F.sum("unique_bytes_s").alias("total_download"))
    )
    order = [F.col("total_download").desc_nulls_last(), F.col("ip_c").asc()]
    return top_n(sums, n, order, "rank").select("rank", "ip_c", "total_download")


def bytes_per_domain(flows: DataFrame) -> DataFrame:
    """``(fqdn, connections, total_upload, total_download)``; NULL names form one row."""
    return flows.groupBy("fqdn").agg(F.count(F.lit(1)).alias("connections"), *_byte_totals())


def top_domains(flows: DataFrame, n: int = 20) -> DataFrame:
    """``(rank, fqdn, connections)``: the most connected-to host names, ``-`` excluded."""
    named = flows.where(F.col("fqdn").isNotNull() & (F.col("fqdn") != "-"))
    counts = named.groupBy("fqdn").agg(F.count(F.lit(1)).alias("connections"))
    order = [F.col("connections").desc(), F.col("fqdn").asc()]
    return top_n(counts, n, order, "rank").select("rank", "fqdn", "connections")


def hourly_traffic(flows: DataFrame) -> DataFrame:
    """``(hour_start_ms, connections, total_upload, total_download)`` per UTC hour."""
    ms = floor_millis(F.col("first_time_abs"))
    timed = flows.where(ms.isNotNull()).withColumn("hour_start_ms", hour_start(ms))
    return timed.groupBy("hour_start_ms").agg(
        F.count(F.lit(1)).alias("connections"), *_byte_totals()
    )


def domain_bytes_per_client(flows: DataFrame, pattern: str = GOOGLE_IT) -> DataFrame:
    """``(ip_c, connections, total_upload, total_download, total)`` over flows whose
    ``fqdn`` fully matches ``pattern``."""
    kept = flows.where(full_match("fqdn", pattern) & F.col("ip_c").isNotNull())
    sums = kept.groupBy("ip_c").agg(F.count(F.lit(1)).alias("connections"), *_byte_totals())
    return sums.withColumn("total", F.col("total_upload") + F.col("total_download"))


def bytes_per_server(flows: DataFrame) -> DataFrame:
    """``(ip_s, connections, total_received, total_sent)`` per server address."""
    return (
        flows.where(F.col("ip_s").isNotNull())
        .groupBy("ip_s")
        .agg(
            F.count(F.lit(1)).alias("connections"),
            F.sum("unique_bytes_c").alias("total_received"),
            F.sum("unique_bytes_s").alias("total_sent"),
        )
    )


def client_server_pairs(flows: DataFrame) -> DataFrame:
    """``(ip_c, ip_s, connections)`` per directed address pair."""
    return (
        flows.where(F.col("ip_c").isNotNull() & F.col("ip_s").isNotNull())
        .groupBy("ip_c", "ip_s")
        .agg(F.count(F.lit(1)).alias("connections"))
    )


def dedup_bytes_per_client(flows: DataFrame) -> DataFrame:
    """``(ip_c, connections, total_upload, total_download)`` after dropping exact
    duplicate records (all columns equal, NULL equal to NULL).

    The de-duplication shuffles on every column, which spreads a hot client
    evenly; the per-client totals are then partially aggregated in each task.
    """
    distinct = flows.distinct()
    return (
        distinct.where(F.col("ip_c").isNotNull())
        .groupBy("ip_c")
        .agg(F.count(F.lit(1)).alias("connections"), *_byte_totals())
    )


def approx_distinct_clients_per_domain(flows: DataFrame, lg_k: int = 14) -> DataFrame:
    """``(fqdn, clients)``: estimated distinct clients per host name (HyperLogLog)."""
    named = flows.where(F.col("fqdn").isNotNull() & F.col("ip_c").isNotNull())
    return named.groupBy("fqdn").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ip_c", lg_k)).cast("double").alias("clients")
    )


def approx_upload_percentiles(flows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(ip_c, p50, p95)`` of bytes uploaded per connection, from a bounded
    quantile summary per client (rank error at most ``n / accuracy``)."""
    q = F.percentile_approx("unique_bytes_c", [0.5, 0.95], accuracy)
    sums = (
        flows.where(F.col("ip_c").isNotNull() & F.col("unique_bytes_c").isNotNull())
        .groupBy("ip_c")
        .agg(q.alias("q"))
    )
    return sums.select(
        "ip_c", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95")
    )


def client_features(flows: DataFrame, pattern: str = GOOGLE_IT) -> DataFrame:
    """Per-client behaviour features: volume, bytes, host mix and server spread."""
    return (
        flows.where(F.col("ip_c").isNotNull())
        .groupBy("ip_c")
        .agg(
            F.count(F.lit(1)).alias("connections"),
            F.coalesce(F.sum("unique_bytes_c"), F.lit(0)).alias("upload"),
            F.coalesce(F.sum("unique_bytes_s"), F.lit(0)).alias("download"),
            F.avg(full_match("fqdn", pattern).cast("double")).alias("pattern_share"),
            F.avg((F.col("fqdn").isNull() | (F.col("fqdn") == "-")).cast("double")).alias(
                "unnamed_share"
            ),
            F.approx_count_distinct("ip_s").alias("servers"),
        )
    )


def client_traffic_clusters(flows: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """``(ip_c, cluster, connections, upload, download, pattern_share, unnamed_share,
    servers)``: k-means clusters of clients over log-scaled, standardised features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = client_features(flows)
    logged = feats.select(
        "*",
        F.log1p("connections").alias("l_conn"),
        F.log1p("upload").alias("l_up"),
        F.log1p("download").alias("l_down"),
        F.log1p("servers").alias("l_srv"),
    )
    inputs = ["l_conn", "l_up", "l_down", "l_srv", "pattern_share", "unnamed_share"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(logged)
    return model.transform(logged).select(
        "ip_c",
        F.col("cluster").cast("int"),
        "connections",
        "upload",
        "download",
        "pattern_share",
        "unnamed_share",
        "servers",
    )


SESSION_GAP_MS = 1_800_000
LAST_MS = 253_402_300_799_999  # end of the year 9999
MAX_LONG = (1 << 63) - 1


def start_millis() -> Column:
    """The start rounded down to whole milliseconds; NULL outside the years 1 to 9999."""
    ms = floor_millis(F.col("first_time_abs"))
    return F.when(ms.between(-62_135_596_800_000, LAST_MS), ms)


def client_sessions(flows: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """``(ip_c, session_start_ms, session_end_ms, connections, servers, total_upload,
    total_download)``: a client's connections, cut wherever the next one starts more
    than ``gap_ms`` later.

    Connections within one slot of ``gap_ms`` always share a session, so flows are
    summed by client, slot and server first. Only a client's slots are then put in
    order, however many connections a busy client has.
    """
    ms = F.col("ms")
    timed = flows.withColumn("ms", start_millis()).where(ms.isNotNull() & F.col("ip_c").isNotNull())
    by_server = timed.groupBy("ip_c", (ms - F.pmod(ms, F.lit(gap_ms))).alias("slot"), "ip_s").agg(
        F.min("ms").alias("first"), F.max("ms").alias("last"), F.count(F.lit(1)).alias("n"), *_byte_totals()
    )
    slots = by_server.groupBy("ip_c", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("ip_c").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_ms, F.lit(True))
    sessions = slots.withColumn("opens", F.when(opens, F.col("first"))).select(
        "ip_c", "slot", F.last("opens", ignorenulls=True).over(in_order).alias("session_start_ms")
    )
    return (
        by_server.join(sessions, ["ip_c", "slot"])
        .groupBy("ip_c", "session_start_ms", "ip_s")
        .agg(
            F.max("last").alias("last"), F.sum("n").alias("n"),
            F.sum("total_upload").alias("up"), F.sum("total_download").alias("down"),
        )
        .groupBy("ip_c", "session_start_ms")
        .agg(
            F.max("last").alias("session_end_ms"),
            F.sum("n").alias("connections"),
            F.count("ip_s").alias("servers"),
            F.sum("up").alias("total_upload"),
            F.sum("down").alias("total_download"),
        )
    )


def peak_server_connections(flows: DataFrame) -> DataFrame:
    """``(ip_s, connections, peak, peak_at_ms)``: the most connections a server had open
    at once, and when it first had them.

    A connection is open from its start to its end, both included. Openings and
    closings are summed by moment. The number open at the start of each hour comes
    from the hours' totals, so each hour of a busy server is counted through on its own.
    """
    start, end = F.col("first_time_abs"), F.col("first_time_abs") + F.col("completion_time")
    length = F.col("completion_time")
    used = flows.where(
        F.col("ip_s").isNotNull() & start_millis().isNotNull() & (length >= 0) & (length < float("inf"))
    )
    moment = F.explode(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(end.alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    ))
    moments = (
        used.select("ip_s", moment.alias("m"))
        .groupBy("ip_s", F.col("m.at").alias("at"))
        .agg(F.sum("m.opened").alias("opened"), F.sum("m.closed").alias("closed"))
        .withColumn("hour", F.floor(F.least("at", F.lit(float(LAST_MS))) / MS_PER_HOUR))
    )
    hours = moments.groupBy("ip_s", "hour").agg(F.sum(F.col("opened") - F.col("closed")).alias("change"))
    earlier = Window.partitionBy("ip_s").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("ip_s", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    upto = Window.partitionBy("ip_s", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # What closes at this very moment is still open.
    change = F.sum(F.col("opened") - F.col("closed")).over(upto) + F.col("closed")
    counted = moments.withColumn("change", change).join(before, ["ip_s", "hour"])
    top = F.max(F.struct((F.col("before") + F.col("change")).alias("peak"), (-F.col("at")).alias("at")))
    return counted.groupBy("ip_s").agg(F.sum("opened").alias("connections"), top.alias("top")).select(
        "ip_s", "connections", "top.peak", F.floor(-F.col("top.at")).alias("peak_at_ms")
    )


def flow_log_daily_usage(lines: DataFrame, rejected_path: str, usage_path: str) -> DataFrame:
    """``(ip_c, day, connections, total_upload, total_download)`` from raw flow lines.

    Writes lines that can't be used, unchanged, as a table at ``rejected_path`` and
    the report at ``usage_path``, and returns the report as read from there. A line is
    used if it has 113 fields, a client address, a start that has a UTC date, and byte
    counts that are whole numbers or ``-`` (unknown). Empty lines are skipped. A total
    too large for 64 bits is given as the largest 64-bit number.
    """
    fields = F.split("line", " ", -1)
    client, start = F.get(fields, F.lit(0)), F.get(fields, F.lit(97))
    ms = F.when(full_match(start, r"[0-9]+(\.[0-9]+)?"), F.substring_index(start, ".", 1).try_cast("bigint"))
    read = lines.where(F.length("line") > 0).withColumn("ms", ms)
    good = (F.size(fields) == 113) & ~client.isin("", "-") & F.coalesce(F.col("ms") <= LAST_MS, F.lit(False))
    totals = []
    for name, place in (("total_upload", 6), ("total_download", 50)):
        text = F.get(fields, F.lit(place))
        number = F.when(full_match(text, "[0-9]+"), text.try_cast("bigint"))
        good &= F.coalesce((text == "-") | number.isNotNull(), F.lit(False))
        total = F.sum(number.cast("decimal(19,0)"))
        totals.append(F.when(total > MAX_LONG, MAX_LONG).otherwise(total).cast("bigint").alias(name))
    read.where(~good).select(*lines.columns).write.parquet(rejected_path)
    usage = read.where(good).groupBy(client.alias("ip_c"), utc_date(F.col("ms")).alias("day"))
    usage.agg(F.count(F.lit(1)).alias("connections"), *totals).write.parquet(usage_path)
    return lines.sparkSession.read.parquet(usage_path)


# ---------------------------------------------------------------- table entry points


def _flows(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "tcp_flows")


def load_flow_records_from(spark, root):
    return parse_flow_lines(load(spark, root, "flow_lines").select("line_id", "line"))


def connections_per_client_from(spark, root):
    return connections_per_client(_flows(spark, root))


def connections_per_ip_from(spark, root):
    return connections_per_ip(_flows(spark, root))


def connections_time_rollup_from(spark, root):
    return connections_time_rollup(_flows(spark, root))


def connections_per_client_weekly_from(spark, root):
    return connections_per_client_weekly(_flows(spark, root))


def connections_to_domain_from(spark, root):
    return connections_to_domain(_flows(spark, root))


def bytes_per_client_from(spark, root):
    return bytes_per_client(_flows(spark, root))


def top_uploaders_from(spark, root):
    return top_uploaders(_flows(spark, root))


def top_downloaders_from(spark, root):
    return top_downloaders(_flows(spark, root))


def bytes_per_domain_from(spark, root):
    return bytes_per_domain(_flows(spark, root))


def top_domains_from(spark, root):
    return top_domains(_flows(spark, root))


def hourly_traffic_from(spark, root):
    return hourly_traffic(_flows(spark, root))


def domain_bytes_per_client_from(spark, root):
    return domain_bytes_per_client(_flows(spark, root))


def bytes_per_server_from(spark, root):
    return bytes_per_server(_flows(spark, root))


def client_server_pairs_from(spark, root):
    return client_server_pairs(_flows(spark, root))


def dedup_bytes_per_client_from(spark, root):
    return dedup_bytes_per_client(_flows(spark, root))


def approx_distinct_clients_per_domain_from(spark, root):
    return approx_distinct_clients_per_domain(_flows(spark, root))


def approx_upload_percentiles_from(spark, root):
    return approx_upload_percentiles(_flows(spark, root))


def client_traffic_clusters_from(spark, root):
    return client_traffic_clusters(_flows(spark, root))


def client_sessions_from(spark, root):
    return client_sessions(_flows(spark, root))


def peak_server_connections_from(spark, root):
    return peak_server_connections(_flows(spark, root))


def flow_log_daily_usage_from(spark, root):
    lines = load(spark, root, "flow_lines").select("line_id", "line")
    return flow_log_daily_usage(lines, scratch_path(spark, "rejected-lines"), scratch_path(spark, "daily-usage"))

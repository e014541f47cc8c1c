"""Declared schemas of the raw formats. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

EDGE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("fr", T.LongType())]
)

# The 29 comma-separated fields of a flight record, in file order.
FLIGHT_FIELDS: list[tuple[str, str]] = [
    ("year", "int"), ("month", "int"), ("day", "int"), ("dow", "int"),
    ("dtime", "int"), ("sdtime", "int"), ("arrtime", "int"), ("satime", "int"),
    ("carrier", "string"), ("fn", "int"), ("tn", "string"),
    ("etime", "int"), ("setime", "int"), ("airtime", "int"),
    ("adelay", "int"), ("ddelay", "int"),
    ("scode", "string"), ("dcode", "string"),
    ("dist", "int"), ("tintime", "int"), ("touttime", "int"),
    ("cancel", "string"), ("cancelcode", "string"), ("diverted", "int"),
    ("cdelay", "int"), ("wdelay", "int"), ("ndelay", "int"), ("sdelay", "int"),
    ("latedelay", "int"),
]
FLIGHT_COLUMNS = [name for name, _ in FLIGHT_FIELDS]

# One side of a TCP flow record; the client block carries suffix _c, the server block _s.
_FLOW_SIDE: list[tuple[str, str]] = (
    [("ip", "string")]
    + [(n, "int") for n in ("port", "packets", "rst", "ack", "purack")]
    + [("unique_bytes", "bigint"), ("data_pkts", "int"), ("data_bytes", "bigint"),
       ("rexmit_pkts", "int"), ("rexmit_bytes", "bigint")]
    + [(n, "int") for n in (
        "out_seq_pkts", "syn", "fin", "ws", "ts", "window_scale", "sack_req",
        "sack_sent", "mss", "max_seg_size", "min_seg_size", "win_max", "win_min",
        "win_zero")]
    + [(n, "bigint") for n in ("cwin_max", "cwin_min", "initial_cwin")]
    + [(n, "double") for n in ("average_rtt", "rtt_min", "rtt_max", "stdev_rtt")]
    + [(n, "int") for n in (
        "rtt_count", "ttl_min", "ttl_max", "rtx_RTO", "rtx_FR", "reordering",
        "net_dup", "unknown_segments", "flow_control", "unnece_rtx_rto",
        "unnece_rtx_fr", "different_syn_seqno")]
)

# The 113 space-separated fields of a flow record, in file order.
FLOW_FIELDS: list[tuple[str, str]] = (
    [(f"{n}_c", t) for n, t in _FLOW_SIDE]
    + [(f"{n}_s", t) for n, t in _FLOW_SIDE]
    + [(n, "double") for n in (
        "completion_time", "first_time", "last_time", "C_first_payload",
        "S_first_payload", "C_last_payload", "S_last_payload", "C_first_ack",
        "S_first_ack", "first_time_abs")]
    + [(n, "int") for n in (
        "c_internal", "s_internal", "connection_type", "p2p_type", "p2p_subtype",
        "ed2k_data", "ed2k_signaling", "ed2k_c2s", "ed2k_c2c", "ed2k_chat",
        "http_type")]
    + [("ssl_client_hello", "string"), ("ssl_server_hello", "string"),
       ("dropbox_id", "binary"), ("fqdn", "string")]
)
FLOW_COLUMNS = [name for name, _ in FLOW_FIELDS]
assert len(FLIGHT_FIELDS) == 29 and len(FLOW_FIELDS) == 113


def ddl(fields: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in fields)

"""Mapping of each flow family onto the 32-feature harmonized schema.

Each mapping is one projection of built-in expressions. Indicator features compare raw values;
absent inputs are literals, which constant folding removes; a null or NaN result becomes 0."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.functions.columns import clip01
from flowguard.schema import HARMONIZED_FEATURES


def _ind(c, *values):
    return F.when(F.col(c).isin(*values), F.lit(1.0)).otherwise(F.lit(0.0))


def _num(c):
    return F.col(c).cast("double")


def _finish(base: dict, proto: str, service: str, state_est, state_rej, svc_values, host=True) -> dict:
    f = dict(base)
    f["f_total_bytes"] = f["f_src_bytes"] + f["f_dst_bytes"]
    f["f_bytes_per_pkt"] = f["f_total_bytes"] / (f["f_src_pkts"] + f["f_dst_pkts"] + F.lit(1e-9))
    f["f_proto_tcp"] = _ind(proto, "tcp")
    f["f_proto_udp"] = _ind(proto, "udp")
    f["f_proto_icmp"] = _ind(proto, "icmp")
    f["f_proto_other"] = 1 - clip01(f["f_proto_tcp"] + f["f_proto_udp"] + f["f_proto_icmp"])
    http, ftp, smtp, dns, ssh, none = svc_values
    f["f_svc_http"] = _ind(service, http)
    f["f_svc_ftp"] = _ind(service, ftp)
    f["f_svc_smtp"] = _ind(service, smtp)
    f["f_svc_dns"] = _ind(service, dns)
    f["f_svc_ssh"] = _ind(service, ssh)
    f["f_svc_none"] = _ind(service, none)
    f["f_svc_other"] = 1 - clip01(f["f_svc_http"] + f["f_svc_ftp"] + f["f_svc_smtp"] + f["f_svc_dns"]
                                  + f["f_svc_ssh"] + f["f_svc_none"])
    f["f_state_established"] = state_est
    f["f_state_rejected"] = state_rej
    f["f_state_other"] = 1 - clip01(state_est + state_rej)
    for h in ["iat_variance", "burstiness", "service_sparsity", "fan_out", "fan_in"]:
        f[f"f_iot_{h}"] = _num(f"iot_{h}") if host else F.lit(0.0)
    return f


def _project(df: DataFrame, feats: dict, keep) -> DataFrame:
    cols = [F.coalesce(F.nanvl(feats[n].cast("double"), F.lit(0.0)), F.lit(0.0)).alias(n)
            for n in HARMONIZED_FEATURES]
    return df.select(*keep, *cols)


def harmonize_kdd(df: DataFrame, keep=()) -> DataFrame:
    """KDD'99 / NSL-KDD columns to the harmonized schema (no host features: all 0)."""
    base = {
        "f_duration": _num("duration"), "f_src_bytes": _num("src_bytes"), "f_dst_bytes": _num("dst_bytes"),
        "f_src_pkts": _num("count"), "f_dst_pkts": _num("srv_count"),
        "f_src_load": _num("src_bytes"), "f_dst_load": _num("dst_bytes"),
        "f_serror_rate": _num("serror_rate"), "f_rerror_rate": _num("rerror_rate"),
        "f_same_srv_rate": _num("same_srv_rate"), "f_diff_srv_rate": _num("diff_srv_rate"),
    }
    feats = _finish(base, "protocol_type", "service", _ind("flag", "SF"), _ind("flag", "REJ"),
                    ("http", "ftp", "smtp", "domain", "ssh", "private"), host=False)
    return _project(df, feats, keep)


def harmonize_unsw(df: DataFrame, keep=()) -> DataFrame:
    """UNSW-NB15 columns (cleaned, with ``iot_*`` host features) to the harmonized schema."""
    base = {
        "f_duration": _num("dur"), "f_src_bytes": _num("sbytes"), "f_dst_bytes": _num("dbytes"),
        "f_src_pkts": _num("Spkts"), "f_dst_pkts": _num("Dpkts"),
        "f_src_load": _num("Sload"), "f_dst_load": _num("Dload"),
        "f_serror_rate": _num("ct_srv_src"), "f_rerror_rate": _num("ct_srv_dst"),
        "f_same_srv_rate": _num("ct_dst_ltm"), "f_diff_srv_rate": _num("ct_src_ltm"),
    }
    feats = _finish(base, "proto", "service", _ind("state", "FIN", "CON"), _ind("state", "RST", "REQ"),
                    ("http", "ftp", "smtp", "dns", "ssh", "-"))
    return _project(df, feats, keep)


def harmonize_ton(df: DataFrame, keep=()) -> DataFrame:
    """ToN-IoT columns (filled, with ``iot_*`` host features) to the harmonized schema."""
    base = {
        "f_duration": _num("duration"), "f_src_bytes": _num("src_bytes"), "f_dst_bytes": _num("dst_bytes"),
        "f_src_pkts": _num("src_pkts"), "f_dst_pkts": _num("dst_pkts"),
        "f_src_load": _num("src_bytes"), "f_dst_load": _num("dst_bytes"),
        "f_serror_rate": _num("src_ip_bytes"), "f_rerror_rate": _num("dst_ip_bytes"),
        "f_same_srv_rate": _num("missed_bytes"), "f_diff_srv_rate": _num("src_port"),
    }
    feats = _finish(base, "proto", "service", _ind("conn_state", "SF"), _ind("conn_state", "REJ"),
                    ("http", "ftp", "smtp", "dns", "ssh", "-"))
    return _project(df, feats, keep)

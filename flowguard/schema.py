"""Column roles and the 32-feature harmonized schema shared by every flow family."""

# The harmonized feature names in schema order; positions define the feature groups.
HARMONIZED_FEATURES = [
    "f_duration", "f_src_bytes", "f_dst_bytes", "f_src_pkts", "f_dst_pkts", "f_total_bytes",
    "f_bytes_per_pkt", "f_src_load", "f_dst_load", "f_serror_rate", "f_rerror_rate",
    "f_same_srv_rate", "f_diff_srv_rate", "f_proto_tcp", "f_proto_udp", "f_proto_icmp",
    "f_proto_other", "f_svc_http", "f_svc_ftp", "f_svc_smtp", "f_svc_dns", "f_svc_ssh",
    "f_svc_other", "f_svc_none", "f_state_established", "f_state_rejected", "f_state_other",
    "f_iot_iat_variance", "f_iot_burstiness", "f_iot_service_sparsity", "f_iot_fan_out",
    "f_iot_fan_in",
]

# Feature groups by position: G0 0-5, G1 6-11, G2 12-17, G3 18-23, G4 24-31.
FEATURE_GROUPS = [(0, 6), (6, 12), (12, 18), (18, 24), (24, 32)]

# Host-behaviour feature names, as attached to flows before harmonization.
HOST_FEATURES = ["iot_iat_variance", "iot_burstiness", "iot_service_sparsity", "iot_fan_out", "iot_fan_in"]

# The carried detector configuration: boosted trees, 210 trees of depth 6, groups G0 and G1,
# alert threshold 0.515; group weights as found by the search.
CARRIED_TREES = 210
CARRIED_DEPTH = 6
CARRIED_THRESHOLD = 0.515
CARRIED_GROUP_WEIGHTS = (0.6, 0.7, 0.2, 0.1, 0.4)

# The 41 KDD'99 / NSL-KDD feature columns in source order.
KDD_FEATURES = [
    "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "land",
    "wrong_fragment", "urgent", "hot", "num_failed_logins", "logged_in", "num_compromised",
    "root_shell", "su_attempted", "num_root", "num_file_creations", "num_shells",
    "num_access_files", "num_outbound_cmds", "is_host_login", "is_guest_login", "count",
    "srv_count", "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate",
    "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate", "dst_host_count",
    "dst_host_srv_count", "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate", "dst_host_serror_rate",
    "dst_host_srv_serror_rate", "dst_host_rerror_rate", "dst_host_srv_rerror_rate",
]
KDD_STRING_FEATURES = ["protocol_type", "service", "flag"]

# The 49 UNSW-NB15 source columns in source order with declared types.
UNSW_COLUMNS = [
    ("srcip", "string"), ("sport", "string"), ("dstip", "string"), ("dsport", "string"),
    ("proto", "string"), ("state", "string"), ("dur", "double"), ("sbytes", "string"),
    ("dbytes", "bigint"), ("sttl", "bigint"), ("dttl", "bigint"), ("sloss", "bigint"),
    ("dloss", "bigint"), ("service", "string"), ("Sload", "double"), ("Dload", "double"),
    ("Spkts", "bigint"), ("Dpkts", "bigint"), ("swin", "bigint"), ("dwin", "bigint"),
    ("stcpb", "bigint"), ("dtcpb", "bigint"), ("smeansz", "bigint"), ("dmeansz", "bigint"),
    ("trans_depth", "bigint"), ("res_bdy_len", "bigint"), ("Sjit", "double"), ("Djit", "double"),
    ("Stime", "bigint"), ("Ltime", "bigint"), ("Sintpkt", "double"), ("Dintpkt", "double"),
    ("tcprtt", "double"), ("synack", "double"), ("ackdat", "double"),
    ("is_sm_ips_ports", "bigint"), ("ct_state_ttl", "bigint"), ("ct_flw_http_mthd", "double"),
    ("is_ftp_login", "double"), ("ct_ftp_cmd", "string"), ("ct_srv_src", "bigint"),
    ("ct_srv_dst", "bigint"), ("ct_dst_ltm", "bigint"), ("ct_src_ltm", "bigint"),
    ("ct_src_dport_ltm", "bigint"), ("ct_dst_sport_ltm", "bigint"), ("ct_dst_src_ltm", "bigint"),
    ("attack_cat", "string"), ("Label", "string"),
]

# Identifier columns removed before modelling, per family.
IDENTIFIER_COLUMNS = {
    "unsw": ["srcip", "sport", "dstip", "dsport", "Stime", "Ltime"],
    "ton": ["src_ip", "dst_ip", "dns_query", "ssl_subject", "ssl_issuer", "http_uri",
            "http_user_agent", "http_orig_mime_types", "http_resp_mime_types", "weird_name",
            "weird_addl", "ssl_cipher", "conn_state"],
    "nsl": ["difficulty"],
    "kdd": [],
}

# Free-text ToN columns that never reach a model.
TON_TEXT_COLUMNS = ["dns_query", "ssl_subject", "ssl_issuer", "ssl_cipher", "http_uri",
                    "http_user_agent", "http_orig_mime_types", "http_resp_mime_types",
                    "weird_name", "weird_addl"]

# ToN attack types seen in training and held out for testing in the unseen-attack experiment.
TON_TRAIN_TYPES = ["backdoor", "ddos", "dos", "injection", "password"]
TON_TEST_TYPES = ["ransomware", "scanning", "xss", "mitm"]

# Candidate names of a table's label column, in order of preference.
LABEL_COLUMN_CANDIDATES = ["label", "Label", "class", "Class", "attack", "attack_cat", "type", "Type"]

# The four flow tables and the other stage inputs.
FLOW_TABLES = ["unsw_records", "ton_records", "kdd_records", "nsl_records"]
STAGE_TABLES = FLOW_TABLES + ["flow_scores", "search_trials", "flow_attributions", "attack_names"]


def group_features(weights, threshold=0.5):
    """Feature names of the groups whose weight reaches the threshold; all 32 when none does."""
    kept = [HARMONIZED_FEATURES[a:b] for (a, b), w in zip(FEATURE_GROUPS, weights) if w >= threshold]
    if not kept:
        return list(HARMONIZED_FEATURES)
    return [f for group in kept for f in group]

# ToN-IoT columns as logged, after row_id, in table order.
TON_COLUMNS = ["ts", "src_ip", "src_port", "dst_ip", "dst_port", "proto", "service", "duration",
               "src_bytes", "dst_bytes", "conn_state", "missed_bytes", "src_pkts", "src_ip_bytes",
               "dst_pkts", "dst_ip_bytes", "dns_query", "dns_qclass", "dns_qtype", "dns_rcode",
               "ssl_version", "ssl_cipher", "ssl_subject", "ssl_issuer", "http_method", "http_uri",
               "http_status_code", "http_user_agent", "http_orig_mime_types", "http_resp_mime_types",
               "weird_name", "weird_addl", "label", "type"]

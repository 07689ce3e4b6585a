import pytest

from tripwire.plans import flows as P
from tripwire.plans import flows_sql as S
from tests.oracle import assert_same, duck

CASES = [
    ("flow_text_parse", S.FLOW_TEXT_PARSE_SQL, ["source_file", "line_no"]),
    ("flow_log_normalise", S.FLOW_LOG_NORMALISE_SQL, ["flow_id"]),
    ("non_background_flows", S.NON_BACKGROUND_SQL, ["flow_id"]),
    ("host_peer_frequencies", S.HOST_PEER_FREQUENCIES_SQL, ["host", "peer"]),
    ("top_peers", S.TOP_PEERS_SQL, ["host", "rank"]),
    ("flow_windows", S.FLOW_WINDOWS_SQL, ["window_start", "src_addr"]),
    ("host_rollup", S.HOST_ROLLUP_SQL, ["src_addr"]),
    ("flow_discretization", S.FLOW_DISCRETIZATION_SQL, ["flow_id"]),
    ("sliding_sequences", S.SLIDING_SEQUENCES_SQL, ["host", "position"]),
    ("cohort_flow_stats", S.COHORT_FLOW_STATS_SQL, ["cohort", "feature"]),
    ("protocol_shares", S.PROTOCOL_SHARES_SQL, ["cohort", "protocol"]),
    ("perturb_flows", S.PERTURB_FLOWS_SQL, ["feature_set", "step", "flow_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql, key):
    root = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, root), duck(root, sql), key)

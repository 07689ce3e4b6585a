"""Control servers and the hosts in contact with them."""

import pytest

from tests.oracle import assert_same, duck
from tripwire.plans import control as C
from tripwire.plans import flows_sql as S


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql,key", [
    ("control_servers", S.CONTROL_SERVERS_SQL, ["addr"]),
    ("control_server_sweep", S.CONTROL_SERVER_SWEEP_SQL, ["source_file", "host"]),
])
def test_matches_sql(spark, request, which, name, sql, key):
    root = request.getfixturevalue(which)
    assert_same(getattr(C, name)(spark, root), duck(root, sql), key)


def test_contacts_leave_out_flows_between_servers(spark):
    # Made-up flows: s1 and s2 are servers, h is a host, and one line appears twice.
    rows = [("f", "h", "s1", 5), ("f", "h", "s1", 5), ("f", "s2", "h", 7), ("f", "s1", "s2", 9), ("f", "s1", "s1", 9),
            ("g", "h", "x", 1)]
    flows = spark.createDataFrame(rows, "source_file string, src_ip string, dst_ip string, bytes long").selectExpr(
        "*", "timestamp'2026-03-02' AS start_time")
    servers = spark.createDataFrame([("s1",), ("s2",)], "addr string")
    found = C.contacts_of(flows, servers).drop("first_contact").collect()
    assert [tuple(r) for r in found] == [("f", "h", 2, 3, 17)]

"""Botnet control servers: who they are, judged by their peers, and which hosts of
other captures have been in contact with one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.session import written
from tripwire.sources.flows import parse_flow_lines
from tripwire.sources.tables import read_table


def both_ends(flows: DataFrame, source: str = "src_addr", target: str = "dst_addr") -> DataFrame:
    """Each flow once from either end, as ``addr`` with the other end as ``peer``, and the
    flow's other columns. Flows of an address with itself are left out."""
    ends = F.array(*[F.struct(F.col(a).alias("addr"), F.col(b).alias("peer"))
                     for a, b in ((source, target), (target, source))])
    rest = [c for c in flows.columns if c not in (source, target)]
    return flows.filter(F.col(source) != F.col(target)).select(*rest, F.inline(ends))


def control_servers(spark: SparkSession, root: str, least_hosts: int = 2, least_reach: float = 0.5,
                    least_exclusivity: float = 0.5) -> DataFrame:
    """Every unknown address that infected hosts talk to, with the share of them that does
    (``reach``) and their share of all its peers (``exclusivity``). Addresses that meet
    all three limits are control servers.

    Only flows with an infected host are de-duplicated by id, as re-sent records change
    counts of flows but not who talks to whom.
    """
    roles = read_table(spark, root, "host_roles")
    infected = roles.filter("role = 'infected'").select(F.col("host_addr").alias("peer"))
    ends = both_ends(read_table(spark, root, "netflows").select("flow_id", "start_time", "src_addr", "dst_addr"))

    met = ends.join(infected, "peer").dropDuplicates(["flow_id", "addr"]).groupBy("addr", "peer").agg(
        F.count(F.lit(1)).alias("flows"), F.min("start_time").alias("first_seen"), F.max("start_time").alias("last_seen"))
    met = written(spark, met, "infected-contacts")
    others = ends.select("addr", "peer").join(infected, "peer", "left_anti").distinct().groupBy("addr").agg(
        F.count(F.lit(1)).alias("other_hosts"))
    servers = met.groupBy("addr").agg(
        F.count(F.lit(1)).alias("infected_hosts"), F.sum("flows").alias("flows"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    servers = servers.join(roles, F.col("addr") == F.col("host_addr"), "left_anti").join(others, "addr", "left")

    active = met.agg(F.count_distinct("peer")).scalar()
    hosts, rest = F.col("infected_hosts"), F.coalesce("other_hosts", F.lit(0).cast("long"))
    limits = (hosts >= least_hosts) & (F.col("reach") >= least_reach) & (F.col("exclusivity") >= least_exclusivity)
    return servers.select("addr", "infected_hosts", rest.alias("other_hosts"), "flows", "first_seen", "last_seen",
                          (hosts / active).alias("reach"), (hosts / (hosts + rest)).alias("exclusivity")).withColumn(
        "is_control", limits.cast("int"))


def contacts_of(flows: DataFrame, servers: DataFrame) -> DataFrame:
    """Per capture file and host: its flows with any of ``servers(addr)``. Flows between two
    servers count for neither."""
    met = both_ends(flows, "src_ip", "dst_ip").join(servers, "addr")
    met = met.join(servers.select(F.col("addr").alias("peer")), "peer", "left_anti")
    return met.groupBy("source_file", F.col("peer").alias("host")).agg(
        F.count_distinct("addr").alias("servers"), F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"),
        F.min("start_time").alias("first_contact"))


def control_server_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Hosts in raw capture files that were in contact with a control server learned from
    the labelled flows, with their role where it is known."""
    servers = written(spark, control_servers(spark, root).filter("is_control = 1").select("addr"), "control-servers")
    flows = parse_flow_lines(read_table(spark, root, "flow_text"))[0]
    found = contacts_of(flows.select("source_file", "src_ip", "dst_ip", "bytes", "start_time"), servers)
    roles = read_table(spark, root, "host_roles").select(F.col("host_addr").alias("host"), "role")
    return found.join(roles, "host", "left").select("source_file", "host", "role", "servers", "flows", "bytes", "first_contact")

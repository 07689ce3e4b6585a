"""Flow records: parse raw capture lines, and load the de-duplicated flow table.

Raw capture files hold one whitespace-separated record per line, with repeated
headers, blank and truncated lines. Parsing keeps valid records, skips headers
and blanks, and sets every other line aside with its file and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators.position import number_rows
from tripwire.session import work_path
from tripwire.sources.tables import read_table

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# An IPv4 address, optionally followed by ':' and a port written as it was captured.
ENDPOINT_PATTERN = rf"^({_OCTET}(?:\.{_OCTET}){{3}})(?::(.+))?$"
FLOW_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
FLOW_FIELDS = 13


def parse_flow_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(flows, rejected)`` from ``(source_file, line_no, line)`` rows.

    ``rejected`` holds malformed lines with a reason; header lines (first token
    'Date') and blank lines are in neither.
    """
    tokens = F.split(F.regexp_replace(F.col("line"), r"^\s+|\s+$", ""), r"\s+")
    t = lines.select("source_file", "line_no", "line", tokens.alias("_tok"))

    def tok(i: int) -> F.Column:
        return F.get(F.col("_tok"), i)

    blank = F.regexp_replace(F.col("line"), r"\s+", "") == ""
    header = tok(0) == "Date"
    src, dst = tok(4), tok(6)
    parsed = t.select(
        "source_file", "line_no", "line", "_tok",
        blank.alias("_blank"), header.alias("_header"),
        F.size("_tok").alias("_n"),
        F.try_to_timestamp(F.concat_ws(" ", tok(0), tok(1)), F.lit(FLOW_TIME_FORMAT)).alias("start_time"),
        tok(2).try_cast("double").alias("duration"),
        tok(3).alias("protocol"),
        F.regexp_extract(src, ENDPOINT_PATTERN, 1).alias("src_ip"),
        F.regexp_extract(src, ENDPOINT_PATTERN, 2).alias("_sp"),
        tok(5).alias("direction"),
        F.regexp_extract(dst, ENDPOINT_PATTERN, 1).alias("dst_ip"),
        F.regexp_extract(dst, ENDPOINT_PATTERN, 2).alias("_dp"),
        tok(7).alias("flags"),
        tok(8).try_cast("int").alias("tos"),
        tok(9).try_cast("long").alias("packets"),
        tok(10).try_cast("long").alias("bytes"),
        tok(11).try_cast("long").alias("flows"),
        tok(12).alias("label"),
    )
    reason = F.concat_ws(
        ",",
        F.when(F.col("_n") != FLOW_FIELDS, F.lit("field_count")),
        F.when(F.col("start_time").isNull(), F.lit("time")),
        F.when(F.col("duration").isNull(), F.lit("duration")),
        F.when(F.col("src_ip") == "", F.lit("source")),
        F.when(F.col("dst_ip") == "", F.lit("destination")),
        F.when(F.col("tos").isNull() | F.col("packets").isNull() | F.col("bytes").isNull()
               | F.col("flows").isNull(), F.lit("number")),
    )
    checked = parsed.filter(~F.col("_blank") & ~F.col("_header")).withColumn("reason", reason)
    flows = checked.filter(F.col("reason") == "").select(
        "source_file", "line_no", "start_time", "duration", "protocol", "src_ip",
        F.when(F.col("_sp") == "", F.lit("na")).otherwise(F.col("_sp")).alias("src_port"),
        "direction", "dst_ip",
        F.when(F.col("_dp") == "", F.lit("na")).otherwise(F.col("_dp")).alias("dst_port"),
        "flags", "tos", "packets", "bytes", "flows", "label",
    )
    rejected = checked.filter(F.col("reason") != "").select("source_file", "line_no", "line", "reason")
    return flows, rejected


def write_parsed_flows(spark: SparkSession, root: str, out: str | None = None) -> tuple[str, str]:
    """Parse the ``flow_text`` table and write parsed flows and rejected lines."""
    out = out or work_path(spark, "flow_text_parse")
    flows, rejected = parse_flow_lines(read_table(spark, root, "flow_text"))
    flows.write.mode("errorifexists").parquet(f"{out}/flows")
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected")
    return f"{out}/flows", f"{out}/rejected"


def distinct_flows(spark: SparkSession, root: str, columns: list[str] | None = None,
                   where: str | None = None) -> DataFrame:
    """Flow records once each, those that meet the SQL condition ``where`` if given.
    Re-sent copies are identical, so rows are filtered and columns pruned before
    the shuffle that de-duplicates them."""
    df = read_table(spark, root, "netflows")
    if where is not None:
        df = df.filter(where)
    if columns is not None:
        df = df.select(*dict.fromkeys(["flow_id", *columns]))
    return df.dropDuplicates(["flow_id"])


def with_sequence(flows: DataFrame) -> DataFrame:
    """Add ``seq``: 0-based position of each flow in (start_time, flow_id) order
    within its capture."""
    return number_rows(flows, ["capture"], ["start_time", "flow_id"], "seq")


NORMALISED_COLUMNS = ["flow_id", "capture", "seq", "start_time", "duration", "protocol", "src_addr",
                      "src_port", "dst_addr", "dst_port", "flags", "tos", "packets", "bytes", "flows", "label"]


def write_normalised_flows(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Write the de-duplicated, sequenced flow table partitioned by capture."""
    out = out or work_path(spark, "flow_log_normalise")
    flows = with_sequence(distinct_flows(spark, root)).select(*NORMALISED_COLUMNS)
    # range partitioning keeps files balanced even when one capture dominates
    flows.repartitionByRange("capture", "seq").sortWithinPartitions("capture", "seq").write.mode("errorifexists").partitionBy(
        "capture").parquet(out)
    return out

"""Traffic reports over the landed located records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.draws import uniform_draw
from logtide.operators import flow, heavy, reports, sessions
from logtide.operators.landed import landed_with_ids
from logtide.plans.common import landed, landed_deliveries, table, use_utc


def traffic_by_country_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.traffic_by_country_hourly(landed(spark, tables_dir, "datetime", "countryCode", "bytes", "host"))


def status_by_continent_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.status_by_continent_daily(landed(spark, tables_dir, "datetime", "continentCode", "status"))


def top_urls(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return reports.top_urls(landed(spark, tables_dir, "req_url", "host"), k)


def top_client_hosts(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return reports.top_client_hosts(landed(spark, tables_dir, "host", "bytes", "status", "req_url"), k)


def referrer_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.referrer_domains(landed(spark, tables_dir, "referrer", "host"))


def method_status_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.method_status_matrix(landed(spark, tables_dir, "req_method", "status", "bytes"))


def user_agent_top(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return reports.user_agent_top(landed(spark, tables_dir, "user_agent", "host"), k)


def unique_clients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unique_clients_daily(landed(spark, tables_dir, "datetime", "host", "countryCode"))


def new_vs_returning_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.new_vs_returning_clients(landed(spark, tables_dir, "host", "datetime"))


def client_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.client_first_last_seen(landed(spark, tables_dir, "host", "datetime", "bytes", "status"))


def sessionize_clients(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    return sessions.sessionize(landed(spark, tables_dir, "host", "datetime", "req_url", "bytes"), gap_seconds=gap_minutes * 60)


def session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_stats(sessions.visits(landed(spark, tables_dir, "host", "datetime", "bytes")))


def visitor_flow(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Where visits begin, which page follows which, and where visits end."""
    return flow.page_moves(landed(spark, tables_dir, "host", "datetime", "req_url"), gap_minutes * 60)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_arrival_report(landed_deliveries(spark, tables_dir))


def geo_grid_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.geo_grid_heatmap(landed(spark, tables_dir, "latitude", "longitude", "host"))


def scanner_suspects(spark: SparkSession, tables_dir: str, min_requests: int = 20,
                     min_share: float = 0.5) -> DataFrame:
    return reports.scanner_suspects(landed(spark, tables_dir, "host", "status", "req_url"), min_requests, min_share)


def request_rate_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.request_rate_spikes(landed(spark, tables_dir, "datetime"))


def bytes_percentiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bytes_percentiles_exact(landed(spark, tables_dir, "countryCode", "bytes"))


def approx_bytes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_bytes_quantiles(landed(spark, tables_dir, "countryCode", "bytes"))


def bytes_rollup_country_region_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bytes_rollup_country_region_city(landed(spark, tables_dir, "countryCode", "region", "city", "bytes"))


def approx_unique_clients_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_unique_clients_by_country(landed(spark, tables_dir, "countryCode", "host"))


def approx_unique_urls_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_unique_urls_hourly(landed(spark, tables_dir, "datetime", "req_url"))


def approx_top_urls(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    hits = heavy.heavy_hitters(landed(spark, tables_dir, "req_url"), "req_url", support)
    return hits.select("req_url", F.col("count").cast("double").alias("est_requests"))


def sample_records_by_status(spark: SparkSession, tables_dir: str, fraction_ok: float = 0.01,
                             seed: int = 0) -> DataFrame:
    """All non-200 records and a reproducible share of 200s, drawn per record identity."""
    use_utc(spark)
    recs = landed_with_ids(table(spark, tables_dir, "located_records"))
    ident = F.concat_ws(":", "topic", "partition", "offset")
    draw = uniform_draw(seed, "sample", ident)
    keep = F.when(F.col("status") == 200, draw < fraction_ok).otherwise(F.lit(True))
    return recs.where(keep).select("topic", "partition", "offset", "status",
                                   F.make_valid_utf8(F.col("value").cast("string")).alias("value"))


def robot_traffic_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of requests from automated clients, by their user-agent words."""
    from logtide.operators.clients import ROBOT_AGENTS
    return reports.robot_traffic_daily(landed(spark, tables_dir, "datetime", "user_agent", "host"), ROBOT_AGENTS)


def broken_links(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return reports.broken_links(landed(spark, tables_dir, "status", "req_url", "host", "referrer"), k)

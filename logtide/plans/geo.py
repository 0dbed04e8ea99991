"""Jobs locating client addresses in the network location database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.ip import ipv4_to_long, ipv6_to_hex, is_private_ipv4
from logtide.operators import enrich, geo, parse
from logtide.plans.common import geo_index, table, use_utc
from logtide.schemas import GEO_COLUMNS


def _hosts(spark, tables_dir):
    use_utc(spark)
    lines = table(spark, tables_dir, "log_file_lines")
    return lines.select(parse.client_token(F.col("value")).alias("host"))


def load_geo_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.load_geo_ranges(table(spark, tables_dir, "geo_networks"))


def ipv6_geo_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The IPv6 networks as disjoint ranges of addresses, each with the location of its deepest network."""
    return geo.load_ipv6_ranges(table(spark, tables_dir, "geo_networks"))


def join_geolocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    located = geo.locate(_hosts(spark, tables_dir), F.col("host"), geo_index(spark, tables_dir))
    return located.select("host", "network", *GEO_COLUMNS)


def fill_geo_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    located = geo.locate(_hosts(spark, tables_dir), F.col("host"), geo_index(spark, tables_dir))
    return geo.fill_geo_defaults(located).select("host", "hit", *GEO_COLUMNS)


def ipv6_geolocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    hosts = _hosts(spark, tables_dir).where(ipv6_to_hex(F.col("host")).isNotNull())
    located = geo.locate(hosts, F.col("host"), geo_index(spark, tables_dir))
    return geo.fill_geo_defaults(located).select("host", "network", *GEO_COLUMNS)


def _log_lines(spark, tables_dir):
    use_utc(spark)
    return table(spark, tables_dir, "log_file_lines")


def select_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enrich_lines(_log_lines(spark, tables_dir), geo_index(spark, tables_dir),
                               only_hits=False)


def keep_located(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enrich_lines(_log_lines(spark, tables_dir), geo_index(spark, tables_dir))


def coverage_class(host, network, country):
    """Why a parsed line hits or misses the location database; first rule that applies."""
    v4 = ipv4_to_long(host)
    return (F.when(network.isNotNull() & country.isNotNull(), "hit")
            .when(network.isNotNull(), "hit_no_country")
            .when(is_private_ipv4(v4), "private")
            .when(v4.isNotNull(), "miss_ipv4")
            .when(ipv6_to_hex(host).isNotNull(), "miss_ipv6")
            .when(host.rlike(r"^[^:]+:\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$")
                  & ipv4_to_long(F.substring_index(host, ":", -1)).isNotNull(), "vhost_prefix")
            .otherwise("other"))


def geo_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup coverage of accepted topic lines: hits, and the reasons for misses."""
    use_utc(spark)
    checked = parse.accepted(parse.validate_records(table(spark, tables_dir, "http_log_records")))
    located = geo.locate(checked.select("host"), F.col("host"), geo_index(spark, tables_dir))
    classed = located.withColumn("class", coverage_class(F.col("host"), F.col("network"),
                                                         F.col("countryCode")))
    return classed.groupBy("class").agg(F.count("*").alias("lines"),
                                        F.countDistinct("host").alias("distinct_hosts"))

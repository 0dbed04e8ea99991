"""The fewest networks that hold all given addresses and none of some others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.ip import ipv4_network_start, ipv4_to_long, long_to_ipv4

# Four decimal numbers without leading zeros.
PLAIN_IPV4 = r"^(0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}$"


def blocking_networks(clients: DataFrame, shortest: int = 24) -> DataFrame:
    """network, scanners: CIDR networks with ``scanner`` clients only, each as large as it can be.

    ``clients`` has ``host`` and ``scanner``; a host with any row that isn't true is protected, and
    hosts that aren't plain IPv4 addresses are left out. Networks have at least ``shortest`` bits, hold no
    protected client and don't overlap, and every scanner lies in one.
    """
    known = (clients.where(F.col("host").rlike(PLAIN_IPV4)).groupBy(ipv4_to_long(F.col("host")).alias("address"))
             .agg(F.min(F.coalesce("scanner", F.lit(False))).alias("scanner")).where("address is not null"))
    sizes = F.explode(F.sequence(F.lit(shortest), F.lit(32))).alias("length")
    blocks = known.select("address", "scanner", sizes).groupBy(
        ipv4_network_start(F.col("address"), F.col("length")).alias("start"), "length").agg(
        F.count("*").alias("scanners"), F.min("scanner").alias("free"))
    free = blocks.where("free").select("start", "length", "scanners")
    # A larger network with only scanners in it takes the place of this one.
    larger = free.select(F.col("start").alias("above"), (F.col("length") + 1).alias("length"))
    largest = free.withColumn("above", ipv4_network_start(F.col("start"), F.col("length") - 1)).join(
        larger, ["above", "length"], "left_anti")
    return largest.select(F.concat_ws("/", long_to_ipv4(F.col("start")), "length").alias("network"), "scanners")

"""Locating client addresses in a network location database.

The database is a table of CIDR networks that may nest; of several networks
holding an address the longest prefix wins. Two structures serve the lookup:

* IPv4: disjoint inclusive ranges (``load_geo_ranges``), each owned by the deepest
  network covering it. Spark plans a bare ``BETWEEN`` join as a nested loop, so
  each range is listed under every /16 bucket it touches and the join runs on the
  bucket, with ``BETWEEN`` as a residual condition: a hash join. Because ranges
  are disjoint, the bucketed table has at most ranges + 65,536 rows.
* IPv6: disjoint ranges too (``load_ipv6_ranges``). Addresses are too unevenly spread for
  buckets of equal width, so the sorted ranges are cut into blocks of equal count. An
  address finds its block by halving the list of boundaries, and one hash join on the
  block finds its range. Each range starts in one block and is listed there only.

Both joins only find the winning network's name; one more hash join on that
unique name attaches the location columns. The log side is never shuffled when
the database fits the broadcast budget (checked from its size in bytes); beyond it
the joins fall back to shuffled joins, where adaptive execution splits hot keys.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.ip import (
    IPV4_CIDR_SHAPE, IPV6_CIDR_SHAPE, cidr_address, cidr_length, hex_network_bounds,
    ipv4_block_size, ipv4_network_start, ipv4_to_long, ipv6_to_hex, next_hex, previous_hex)
from logtide.schemas import GEO_COLUMNS, GEO_POINT_COLUMNS, GEO_STRING_COLUMNS
from logtide.sinks.tables import materialize

BUCKET_BITS = 16
# Databases above this size are not broadcast. A network takes ROW_BYTES besides its texts: it has two ranges at most.
BROADCAST_BYTES, ROW_BYTES = 512 << 20, 300
# IPv6 ranges in a block at least, and blocks at most (but for one more in each sorted partition).
BLOCK_RANGES, BLOCKS = 32, 16_384


def ipv4_networks(networks: DataFrame) -> DataFrame:
    """IPv4 rows with ``start``, ``end`` (inclusive bigints) and ``length``."""
    addr = ipv4_to_long(cidr_address(F.col("network")))
    length = cidr_length(F.col("network"))
    parsed = networks.where(F.col("network").rlike(IPV4_CIDR_SHAPE)).select(
        "*", addr.alias("_addr"), length.alias("length"))
    parsed = parsed.where(F.col("_addr").isNotNull() & F.col("length").between(0, 32))
    start = ipv4_network_start(F.col("_addr"), F.col("length"))
    return parsed.select(
        "*", start.alias("start"),
        (start + ipv4_block_size(F.col("length")) - 1).alias("end")).drop("_addr")


def ipv6_networks(networks: DataFrame) -> DataFrame:
    """IPv6 rows with ``start`` and ``end`` as 32 hex digits and ``length``."""
    hex32 = ipv6_to_hex(cidr_address(F.col("network")))
    length = cidr_length(F.col("network"))
    parsed = networks.where(F.col("network").rlike(IPV6_CIDR_SHAPE)).select(
        "*", hex32.alias("_hex"), length.alias("length"))
    parsed = parsed.where(F.col("_hex").isNotNull() & F.col("length").between(0, 128))
    start, end = hex_network_bounds(F.col("_hex"), F.col("length"))
    return parsed.select("*", start.alias("start"), end.alias("end")).drop("_hex")


def load_geo_ranges(networks: DataFrame) -> DataFrame:
    """Disjoint inclusive IPv4 ranges, one per maximal run owned by one network."""
    return _disjoint_ranges(ipv4_networks(networks), ipv4_network_start, lambda a: a + 1, lambda a: a - 1)


def load_ipv6_ranges(networks: DataFrame) -> DataFrame:
    """Disjoint inclusive IPv6 ranges, as ``load_geo_ranges``; addresses are 32 hex digits."""
    return _disjoint_ranges(ipv6_networks(networks), lambda a, length: hex_network_bounds(a, length)[0],
                            next_hex, previous_hex)


def _disjoint_ranges(nets: DataFrame, network_start, following, preceding) -> DataFrame:
    """Ranges of parsed networks; the functions mask an address to a prefix length and step by one.

    CIDR blocks either nest or are disjoint. Each network's parent is the deepest
    network strictly containing it, found by an equi-join on the network's start
    masked to each shorter prefix length. A network's own addresses are its block
    minus its direct children, so its ranges are the gaps around those children:
    a window over the children of one parent (never over the whole table).
    The parsed networks and the parent links are each computed once.
    """
    # Two rows naming the same block (host bits set): the smallest name owns it.
    nets = (nets.withColumn("_rank", F.row_number().over(
        Window.partitionBy("start", "length").orderBy("network")))
        .where(F.col("_rank") == 1).drop("_rank")).cache()
    blocks = nets.select("start", "end", "length")

    shorter = blocks.where("length > 0").select(
        F.col("start").alias("c_start"), F.col("end").alias("c_end"), F.col("length").alias("c_len"),
        F.explode(F.sequence(F.lit(0), F.col("length") - 1)).alias("p_len"))
    shorter = shorter.withColumn("p_start", network_start(F.col("c_start"), F.col("p_len")))
    parents = (shorter.join(blocks.select(F.col("start").alias("p_start"), F.col("length").alias("p_len")),
                            ["p_start", "p_len"])
               .groupBy("c_start", "c_len", "c_end")
               .agg(F.max_by(F.struct("p_start", "p_len"), F.col("p_len")).alias("p")))
    children = parents.select("c_start", "c_end", F.col("p.p_start").alias("p_start"),
                              F.col("p.p_len").alias("p_len"))
    parent_blocks = blocks.select(F.col("start").alias("p_start"), F.col("length").alias("p_len"),
                                  F.col("end").alias("p_end"))
    children = children.join(parent_blocks, ["p_start", "p_len"]).cache()

    by_parent = Window.partitionBy("p_start", "p_len").orderBy("c_start")
    before = children.withColumn("c_before", F.lag("c_end").over(by_parent)).select(
        F.col("p_start").alias("o_start"), F.col("p_len").alias("o_len"),
        F.coalesce(following(F.col("c_before")), F.col("p_start")).alias("ip_start"),
        preceding(F.col("c_start")).alias("ip_end"))
    after = children.groupBy("p_start", "p_len", "p_end").agg(F.max("c_end").alias("last_end")).select(
        F.col("p_start").alias("o_start"), F.col("p_len").alias("o_len"),
        following(F.col("last_end")).alias("ip_start"), F.col("p_end").alias("ip_end"))
    childless = blocks.join(
        children.select(F.col("p_start").alias("start"), F.col("p_len").alias("length")).distinct(),
        ["start", "length"], "left_anti").select(
        F.col("start").alias("o_start"), F.col("length").alias("o_len"),
        F.col("start").alias("ip_start"), F.col("end").alias("ip_end"))
    pieces = before.unionByName(after).unionByName(childless).where(F.col("ip_start") <= F.col("ip_end"))
    owners = nets.select(F.col("start").alias("o_start"), F.col("length").alias("o_len"),
                         "network", *GEO_COLUMNS)
    return pieces.join(owners, ["o_start", "o_len"]).select("ip_start", "ip_end", "network", *GEO_COLUMNS)


@dataclass
class GeoIndex:
    """A location database prepared for lookups.

    ``ranges`` are the disjoint IPv4 ranges, ``ranges6`` the IPv6 ones with their block, ``cuts``
    the first address of each block, and ``attributes`` the location columns by network name.
    ``names`` tells sets of networks apart.
    """

    ranges: DataFrame
    ranges6: DataFrame
    cuts: list
    attributes: DataFrame
    broadcast: bool
    names: tuple


def build_geo_index(networks: DataFrame, broadcast_bytes: int = BROADCAST_BYTES, previous: GeoIndex | None = None,
                    block_ranges: int = BLOCK_RANGES) -> GeoIndex:
    """Prepares ``networks`` for ``locate``.

    One pass measures the table, to decide on broadcasting. The disjoint ranges are computed once and
    checkpointed. They depend on the networks alone: if ``previous`` was built from the same networks,
    its ranges are taken over, and only the location columns are new.
    """
    texts = F.octet_length(F.concat_ws("", "network", *(F.col(c).cast("string") for c in GEO_COLUMNS)))
    size = networks.agg(F.count("*").alias("rows"), F.coalesce(F.sum(texts), F.lit(0)).alias("texts"),
                        F.sum(F.xxhash64("network").cast("decimal(20,0)")).alias("names")).first()
    names, small = (size.rows, size.names), size.texts + ROW_BYTES * size.rows <= broadcast_bytes
    attributes = networks.select("network", *GEO_COLUMNS)
    if previous and previous.names == names:
        return GeoIndex(previous.ranges, previous.ranges6, previous.cuts, attributes, small, names)
    ranges = materialize(load_geo_ranges(networks).select("ip_start", "ip_end", "network"))
    ranges6, cuts = _blocks(materialize(load_ipv6_ranges(networks).select("ip_start", "ip_end", "network")),
                            max(block_ranges, -(-2 * size.rows // BLOCKS)))
    return GeoIndex(ranges, ranges6, cuts, attributes, small, names)


def _blocks(ranges: DataFrame, count: int) -> tuple[DataFrame, list]:
    """``ranges`` with ``block``, and the first address of every block of ``count`` ranges in order."""
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # within the sorted partition
    starts = ranges.select("ip_start").orderBy("ip_start").withColumn("_place", place)
    cuts = sorted(r.ip_start for r in starts.where(F.col("_place") % count == 0).collect())
    return ranges.withColumn("block", _block(F.col("ip_start"), cuts)), cuts


def _block(address: Column, cuts: list) -> Column:
    """The place of the last of the sorted ``cuts`` at or before ``address``, found by halving; -1 if none is."""
    known = F.split(F.lit(",".join(cuts)), ",")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(max(len(cuts).bit_length(), 1)))))
    return F.aggregate(steps, F.lit(-1), lambda at, step: F.when(F.get(known, at + step) <= address, at + step).otherwise(at))


def _maybe_broadcast(df: DataFrame, flag: bool) -> DataFrame:
    return F.broadcast(df) if flag else df


def find_network(df: DataFrame, host: Column, index: GeoIndex, out: str = "network") -> DataFrame:
    """Adds ``out``: the name of the longest-prefix network holding ``host``, or null."""
    bits = BUCKET_BITS
    staged = df.withColumn("_ip4", ipv4_to_long(host))
    staged = staged.withColumn("_bucket", F.shiftright(F.col("_ip4"), bits))
    ranges = index.ranges.select(
        F.explode(F.sequence(F.shiftright("ip_start", bits), F.shiftright("ip_end", bits))).alias("_r_bucket"),
        F.col("ip_start").alias("_r_start"), F.col("ip_end").alias("_r_end"),
        F.col("network").alias("_net4"))
    cond = ((F.col("_bucket") == F.col("_r_bucket"))
            & F.col("_ip4").between(F.col("_r_start"), F.col("_r_end")))
    staged = staged.join(_maybe_broadcast(ranges, index.broadcast), cond, "left").drop(
        "_r_bucket", "_r_start", "_r_end", "_bucket")
    if not index.cuts:
        return staged.withColumn(out, F.col("_net4")).drop("_ip4", "_net4")
    staged = staged.withColumn("_ip6", F.when(F.col("_ip4").isNull(), ipv6_to_hex(host)))
    staged = staged.withColumn("_block", F.when(F.col("_ip6").isNotNull(), _block(F.col("_ip6"), index.cuts)))
    ranges6 = index.ranges6.select(F.col("block").alias("_r_block"), F.col("ip_start").alias("_r_start"),
                                   F.col("ip_end").alias("_r_end"), F.col("network").alias("_net6"))
    cond = (F.col("_block") == F.col("_r_block")) & F.col("_ip6").between(F.col("_r_start"), F.col("_r_end"))
    staged = staged.join(_maybe_broadcast(ranges6, index.broadcast), cond, "left")
    return staged.withColumn(out, F.coalesce("_net4", "_net6")).drop(
        "_ip4", "_net4", "_ip6", "_block", "_r_block", "_r_start", "_r_end", "_net6")


def locate(df: DataFrame, host: Column, index: GeoIndex, network: str = "network") -> DataFrame:
    """Adds ``network`` and the 11 location columns as stored (all null on a miss)."""
    found = find_network(df, host, index, out=network)
    attrs = index.attributes.select(F.col("network").alias("_a_net"),
                                    *[F.col(c).alias(f"_a_{c}") for c in GEO_COLUMNS])
    joined = found.join(_maybe_broadcast(attrs, index.broadcast),
                        F.col(network) == F.col("_a_net"), "left")
    keep = [c for c in found.columns if c not in GEO_COLUMNS]
    return joined.select(*keep, *[F.col(f"_a_{c}").alias(c) for c in GEO_COLUMNS])


def fill_geo_defaults(located: DataFrame, network: str = "network") -> DataFrame:
    """Location values as the enriched record expects them; adds ``hit``.

    A hit copies the nine strings with null as "None", and both coordinates
    unless either is null, then both are 0.0. A miss has null strings and 0.0
    coordinates, so a hit with an unknown country ("None") is still a hit.
    """
    hit = F.col(network).isNotNull()
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    filled = {c: F.when(hit, F.coalesce(F.col(c), F.lit("None"))) for c in GEO_STRING_COLUMNS}
    for c in GEO_POINT_COLUMNS:
        filled[c] = F.when(hit & both, F.col(c)).otherwise(F.lit(0.0))
    keep = [c for c in located.columns if c not in GEO_COLUMNS and c != "hit"]
    return located.select(*keep, hit.alias("hit"), *[filled[c].alias(c) for c in GEO_COLUMNS])


def keep_located(enriched: DataFrame) -> DataFrame:
    """Lookup hits only: rows whose countryCode is not null (``"None"`` included)."""
    return enriched.where(F.col("countryCode").isNotNull())

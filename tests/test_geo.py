import ipaddress
import random

from pyspark.sql import functions as F

from logtide.functions.ip import ipv4_to_long, ipv6_to_hex
from logtide.operators import geo
from logtide.schemas import GEO_COLUMNS


def _networks(spark, rows):
    """Made-up location rows: network, then a country code; other location columns null."""
    data = [(n, cc) + (None,) * 10 for n, cc in rows]
    schema = "network string, " + ", ".join(
        f"{c} {'double' if c in ('latitude', 'longitude') else 'string'}" for c in GEO_COLUMNS)
    return spark.createDataFrame(data, schema)


def test_ip_parsing_matches_ipaddress(spark):
    rng = random.Random(7)
    v4 = [str(ipaddress.IPv4Address(rng.getrandbits(32))) for _ in range(200)]
    v6 = [str(ipaddress.IPv6Address(rng.getrandbits(128))) for _ in range(200)]
    v6 += [ipaddress.IPv6Address(rng.getrandbits(128)).exploded.upper() for _ in range(50)]
    v6 += ["::", "::1", "1::", "2001:db8::", "fe80::1:2", "2001:DB8:0:0:8:800:200C:417A",
           "::ffff:192.0.2.128", "64:ff9b::192.0.2.33", "1:2:3:4:5:6:1.2.3.4", "::1.2.3.4"]
    odd = ["999.1.1.1", "1.2.3", "1.2.3.4.5", "01.2.3.4x", "host.example", "web:1.2.3.4", "",
           "1:2:3:4:5:6:7:8:9", "1::2::3", ":::", "12345::", "g::1", "::ffff:999.1.1.1",
           "1:2:3:4:5:6:7:1.2.3.4", None]
    df = spark.createDataFrame([(h,) for h in v4 + v6 + odd], "h string")
    got = {r.h: (r.a, r.b) for r in df.select("h", ipv4_to_long(F.col("h")).alias("a"),
                                               ipv6_to_hex(F.col("h")).alias("b")).collect()}
    for h in v4:
        assert got[h] == (int(ipaddress.IPv4Address(h)), None)
    for h in v6:
        assert got[h] == (None, f"{int(ipaddress.IPv6Address(h)):032x}")
    for h in odd:
        assert got[h] == (None, None), h


NESTED = [("10.0.0.0/8", "A"), ("10.1.0.0/16", "B"), ("10.1.2.0/24", "C"), ("10.1.2.128/25", "D"),
          ("10.200.0.0/16", "E"), ("11.0.0.0/30", "F"), ("11.0.0.4/30", "G"), ("0.0.0.0/1", "H"),
          ("2001:db8::/32", "V"), ("2001:db8:1::/48", "W"), ("2001:db8:1:2::/64", "X"), ("::/0", "Z")]


def _brute(host):
    try:
        addr = ipaddress.ip_address(host)
    except ValueError:
        return None
    best = None
    for net, cc in NESTED:
        n = ipaddress.ip_network(net)
        if n.version == addr.version and addr in n and (best is None or n.prefixlen > best[0]):
            best = (n.prefixlen, net)
    return best[1] if best else None


def test_ranges_are_disjoint_and_owned_by_longest_prefix(spark):
    ranges = geo.load_geo_ranges(_networks(spark, NESTED)).orderBy("ip_start").collect()
    for a, b in zip(ranges, ranges[1:]):
        assert a.ip_end < b.ip_start
        if a.ip_end + 1 == b.ip_start:
            assert a.network != b.network
    for r in ranges:
        for addr in (r.ip_start, r.ip_end, (r.ip_start + r.ip_end) // 2):
            assert _brute(str(ipaddress.IPv4Address(addr))) == r.network
    covered = sum(r.ip_end - r.ip_start + 1 for r in ranges)
    union = set()
    total = 0
    for net, _ in NESTED:
        n = ipaddress.ip_network(net)
        if n.version == 4 and not any(n.subnet_of(ipaddress.ip_network(o)) and o != net
                                      for o, _ in NESTED if ipaddress.ip_network(o).version == 4):
            total += n.num_addresses
            union.add(net)
    assert covered == total


def test_locate_matches_brute_force_and_keeps_rows(spark):
    rng = random.Random(3)
    hosts = ["10.1.2.200", "10.1.2.5", "10.1.9.9", "10.9.9.9", "10.200.255.255", "11.0.0.3", "11.0.0.4",
             "11.0.0.8", "127.0.0.1", "200.1.1.1", "2001:db8:1:2::5", "2001:db8:1:3::5", "2001:db8:ffff::1",
             "2001:dc8::1", "host.example", "web:10.1.2.5", "999.1.1.1", None]
    hosts += [str(ipaddress.IPv4Address(rng.getrandbits(32))) for _ in range(300)]
    hosts += ["10.1.2.200"] * 500  # one address far more frequent than the rest
    df = spark.createDataFrame([(i, h) for i, h in enumerate(hosts)], "i int, host string")
    index = geo.build_geo_index(_networks(spark, NESTED))
    located = geo.locate(df, F.col("host"), index).collect()
    assert len(located) == len(hosts)
    for r in located:
        assert r.network == _brute(r.host) if r.host else r.network is None, r.host
        if r.network:
            assert r.countryCode == dict(NESTED)[r.network]


def test_lookup_plans_hash_joins_without_shuffling_logs(spark):
    df = spark.createDataFrame([("10.1.2.3",)], "host string")
    index = geo.build_geo_index(_networks(spark, NESTED))
    plan = geo.locate(df, F.col("host"), index)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_fill_defaults(spark):
    rows = [("1.1.1.1", "n1", "AA", None, None, 5.0), ("1.1.1.2", "n2", None, "R", 1.0, None),
            ("1.1.1.3", None, None, None, None, None)]
    df = spark.createDataFrame(rows, "host string, network string, countryCode string, region string, "
                                     "latitude double, longitude double")
    for c in GEO_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    got = {r.host: r for r in geo.fill_geo_defaults(df).collect()}
    assert got["1.1.1.1"].hit and got["1.1.1.1"].countryCode == "AA" and got["1.1.1.1"].region == "None"
    assert (got["1.1.1.1"].latitude, got["1.1.1.1"].longitude) == (0.0, 0.0)
    assert got["1.1.1.2"].countryCode == "None" and got["1.1.1.2"].hit
    r = got["1.1.1.3"]
    assert not r.hit and r.countryCode is None and r.city is None and (r.latitude, r.longitude) == (0.0, 0.0)
    assert geo.keep_located(geo.fill_geo_defaults(df)).count() == 2


def test_ipv6_ranges_match_brute_force(spark):
    nets = ["::/0", "2001:db8::/32", "2001:DB8:1::/48", "2001:db8:1:2::/64", "2001:db8:1:3::/64", "2001:db8:ffff::/48",
            "::/128", "::1/128", "ffff:ffff:ffff:ffff:ffff:ffff:ffff:fffe/127", "ffff::/16", "fe80::/10", "fe80::/11", "8000::/3"]
    for chosen in (nets, nets[1:]):
        parsed = {n: ipaddress.ip_network(n) for n in chosen}
        edges = sorted({int(n[0]) for n in parsed.values()} | {int(n[-1]) + 1 for n in parsed.values()})
        want = []
        for a, b in zip(edges, edges[1:]):
            owner = max((n for n in chosen if int(parsed[n][0]) <= a <= int(parsed[n][-1])),
                        key=lambda n: parsed[n].prefixlen, default=None)
            if want and want[-1][2] == owner and want[-1][1] == a - 1:
                a = want.pop()[0]
            want.append((a, b - 1, owner))
        rows = _networks(spark, [(n, n[:2]) for n in chosen] + [("10.0.0.0/8", "x"), ("1::2::/3", "x"), ("1::/129", "x")])
        got = geo.load_ipv6_ranges(rows).orderBy("ip_start").collect()
        assert [(r.ip_start, r.ip_end, r.network) for r in got] == [
            (f"{a:032x}", f"{b:032x}", n) for a, b, n in want if n]
        assert all(r.countryCode == r.network[:2] for r in got)


def test_ipv6_lookup_is_one_join_whatever_the_prefix_lengths(spark):
    rng = random.Random(5)
    nets = ["2001:db8::/32", "2001:DB8:1::/48", "::1/128", "fe80::/10"]
    for _ in range(400):
        length = rng.choice([20, 29, 32, 33, 40, 47, 48, 56, 61, 64, 127, 128])
        address = (0x20010DB8 << 96) | rng.getrandbits(96) if rng.random() < 0.7 else rng.getrandbits(128)
        nets.append(str(ipaddress.ip_network((address >> (128 - length) << (128 - length), length))))
    nets = list(dict.fromkeys(nets))
    parsed = [ipaddress.ip_network(n) for n in nets]
    edges = [n[i] for n in parsed for i in (0, -1)]
    hosts = {str(e) for e in edges} | {str(ipaddress.IPv6Address((int(e) + d) % 2 ** 128)) for e in edges for d in (-1, 1)}

    def owner(host):
        address = ipaddress.ip_address(host)
        return max(((n.prefixlen, name) for n, name in zip(parsed, nets) if address in n), default=(0, None))[1]

    index = geo.build_geo_index(_networks(spark, [(n, "x") for n in nets]), block_ranges=3)
    assert len(index.cuts) > 100
    frame = spark.createDataFrame([(h,) for h in hosts] * 2, "host string")
    located = geo.find_network(frame, F.col("host"), index)
    got = located.collect()
    assert len(got) == 2 * len(hosts) and all(r.network == owner(r.host) for r in got)
    assert located._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 2


def test_large_databases_are_not_broadcast(spark):
    networks = _networks(spark, NESTED)
    assert geo.build_geo_index(networks).broadcast and not geo.build_geo_index(networks, broadcast_bytes=1000).broadcast

import ipaddress
import random

from logtide.operators.blocklist import blocking_networks


def largest_networks(scanners, protected):
    """Every scanner's largest network without a protected client, tried one by one."""
    found = {}
    for address in scanners - protected:
        for length in range(24, 33):
            network = ipaddress.ip_network((address >> (32 - length) << (32 - length), length))
            inside = range(int(network[0]), int(network[-1]) + 1)
            if not any(p in inside for p in protected):
                found[str(network)] = sum(s in inside for s in scanners)
                break
    return found


def test_networks_are_as_large_as_they_can_be(spark):
    draw = random.Random(4)
    base = int(ipaddress.ip_address("203.0.113.0"))
    scanners = {base + draw.randrange(2048) for _ in range(200)}
    protected = {base + draw.randrange(2048) for _ in range(25)}
    rows = [(str(ipaddress.ip_address(a)), True) for a in scanners] * 2 + [(str(ipaddress.ip_address(a)), None) for a in protected]
    rows += [("203.0.113.01", None), ("host.example", True), ("2001:db8::1", True), (None, True), ("300.1.1.1", True)]
    got = {r.network: r.scanners for r in blocking_networks(spark.createDataFrame(rows, "host string, scanner boolean")).collect()}
    assert got == largest_networks(scanners, protected)

"""Client addresses and CIDR networks as comparable values.

IPv4 addresses become unsigned 32-bit values in a bigint. IPv6 addresses become
32 lower-case hex digits, whose string order is their numeric order. Anything
else (host names, ``server:`` prefixes, out-of-range octets) maps to null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4_SHAPE = r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$"
IPV4_CIDR_SHAPE = r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}/\d{1,2}$"
IPV6_CIDR_SHAPE = r"^[0-9A-Fa-f:]+/\d{1,3}$"


def ipv4_to_long(host: Column) -> Column:
    """Dotted IPv4 (four decimal numbers 0 to 255) to bigint, else null."""
    parts = F.split(host, r"\.")
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(host.rlike(IPV4_SHAPE) & in_range, value)


def long_to_ipv4(value: Column) -> Column:
    """Bigint to dotted IPv4 text."""
    return F.concat_ws(
        ".",
        F.shiftright(value, 24),
        F.shiftright(value, 16).bitwiseAND(255),
        F.shiftright(value, 8).bitwiseAND(255),
        value.bitwiseAND(255),
    )


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` refers to it."""
    return F.get(F.transform(F.array(value), body), 0)


def _embedded_quad_as_groups(raw: Column) -> Column:
    """A trailing dotted IPv4 part rewritten as two hex groups; null if that part is invalid."""
    def with_quad(quad):
        def with_value(value):
            groups = F.concat(F.lower(F.hex(F.shiftright(value, 16))), F.lit(":"),
                              F.lower(F.hex(value.bitwiseAND(65535))))
            return F.when(quad == "", raw).when(value.isNotNull(), F.concat(
                raw.substr(F.lit(1), F.length(raw) - F.length(quad)), groups))
        return _let(ipv4_to_long(quad), with_value)
    return _let(F.regexp_extract(raw, r":(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})$", 1), with_quad)


def ipv6_to_hex(host: Column) -> Column:
    """IPv6 in standard text form (compressed or not, any case) to 32 hex digits.

    A trailing dotted IPv4 part (``::ffff:192.0.2.1``) stands for the last two groups.
    """
    return _let(_let(F.lower(host), _embedded_quad_as_groups), _hex_groups)


def _hex_groups(s: Column) -> Column:
    gaps = (F.length(s) - F.length(F.replace(s, F.lit("::"), F.lit("")))) / 2
    has_gap = F.instr(s, "::") > 0
    empty = F.array().cast("array<string>")

    def groups_of(part: Column) -> Column:
        return F.when(part == "", empty).otherwise(F.split(part, ":"))

    head = groups_of(F.substring_index(s, "::", 1))
    tail = groups_of(F.substring_index(s, "::", -1))
    known = F.size(head) + F.size(tail)
    expanded = F.when(
        has_gap & (known <= 7),
        F.concat(head, F.array_repeat(F.lit("0"), 8 - known), tail),
    ).when(~has_gap, F.split(s, ":"))

    def finish(groups: Column) -> Column:
        well_formed = (
            s.rlike("^[0-9a-f:]+$")
            & ~F.contains(s, F.lit(":::"))
            & (gaps <= 1)
            & (F.size(groups) == 8)
            & F.forall(groups, lambda g: g.rlike("^[0-9a-f]{1,4}$"))
        )
        return F.when(well_formed, F.array_join(F.transform(groups, lambda g: F.lpad(g, 4, "0")), ""))

    return _let(expanded, finish)


def cidr_address(network: Column) -> Column:
    return F.substring_index(network, "/", 1)


def cidr_length(network: Column) -> Column:
    return F.substring_index(network, "/", -1).try_cast("int")


def ipv4_block_size(length: Column) -> Column:
    """Number of addresses in an IPv4 network of the given prefix length."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.lit(32) - length).cast("int"))


def ipv4_network_start(address: Column, length: Column) -> Column:
    """First address of the length-bit network holding ``address``."""
    size = ipv4_block_size(length)
    return address - F.pmod(address, size)


def hex_network_bounds(hex32: Column, length: Column) -> tuple[Column, Column]:
    """First and last address (as 32 hex digits) of the IPv6 network of ``length`` bits."""
    full = F.floor(length / 4).cast("int")
    rem = (length % 4).cast("int")
    prefix = hex32.substr(F.lit(1), full)
    nibble = F.conv(hex32.substr(full + 1, F.lit(1)), 16, 10).cast("int")
    keep = F.call_function("shiftleft", F.lit(15), (F.lit(4) - rem).cast("int")).bitwiseAND(15)
    lo_nib = F.lower(F.hex(nibble.bitwiseAND(keep)))
    hi_nib = F.lower(F.hex(nibble.bitwiseOR(F.lit(15) - keep)))
    pad = F.greatest(F.lit(31) - full, F.lit(0))
    start = F.when(length >= 128, hex32).otherwise(
        F.concat(prefix, lo_nib, F.call_function("repeat", F.lit("0"), pad)))
    end = F.when(length >= 128, hex32).otherwise(
        F.concat(prefix, hi_nib, F.call_function("repeat", F.lit("f"), pad)))
    return start, end


def _carried(address: Column, full: str, empty: str, digits: str, stepped: str) -> Column:
    """Steps the last digit that isn't ``full`` and sets those after it to ``empty``."""
    head = F.rtrim(address, F.lit(full))
    last = F.length(head)
    return F.when(last > 0, F.concat(
        F.substring(head, F.lit(1), last - 1), F.translate(F.substring(head, last, F.lit(1)), digits, stepped),
        F.call_function("repeat", F.lit(empty), F.length(address) - last)))


def next_hex(address: Column) -> Column:
    """The address after one of hex digits; null after the last."""
    return _carried(address, "f", "0", "0123456789abcde", "123456789abcdef")


def previous_hex(address: Column) -> Column:
    """The address before one of hex digits; null before the first."""
    return _carried(address, "0", "f", "123456789abcdef", "0123456789abcde")


def is_private_ipv4(address: Column) -> Column:
    """10.0.0.0/8, 172.16.0.0/12 or 192.168.0.0/16."""
    return (
        address.between(167772160, 184549375)
        | address.between(2886729728, 2887778303)
        | address.between(3232235520, 3232301055)
    )

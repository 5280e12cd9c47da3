"""Server names, addresses and trace ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostmetrics.functions import ColumnOrName, as_column
from hostmetrics.wire import IP_ADDRESS_FORMAT, SERVER_NAME_FORMAT

_UUID = r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
_OCTET = r"(25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4 = rf"\A{_OCTET}(\.{_OCTET}){{3}}\z"


def server_name(host_id: ColumnOrName, name_format: str = SERVER_NAME_FORMAT) -> Column:
    return _format_nullable(host_id, name_format)


def parse_host_id(name: ColumnOrName) -> Column:
    """The host id whose ``server_name`` is exactly this name; null if there is none."""
    number = F.regexp_extract(name, r"-(-?\d+)\z", 1).try_cast("long")
    return F.when(server_name(number) == as_column(name), number)


def ip_address(subnet: ColumnOrName, ip_format: str = IP_ADDRESS_FORMAT) -> Column:
    return _format_nullable(subnet, ip_format)


def _format_nullable(number: ColumnOrName, text_format: str) -> Column:
    # Unguarded, format_string would spell a missing number as "null".
    return F.when(as_column(number).isNotNull(), F.format_string(text_format, number))


def deterministic_trace_id(*parts: ColumnOrName) -> Column:
    """A name-based (version 3) UUID: the same parts always give the same id, so readers can drop repeats."""
    # As bytes, positions need not be found by counting characters.
    digits = F.md5(
        F.concat_ws("|", *(as_column(part).cast("string") for part in parts))
    ).cast("binary")
    # From the back: hyphens go in, and the variant and version digits replace the 17th and 13th of the digest.
    for inserted, position, replaced in (
        (b"-", 21, 0),
        (b"-8", 17, 1),
        (b"-3", 13, 1),
        (b"-", 9, 0),
    ):
        digits = F.overlay(digits, F.lit(inserted), position, replaced)
    return digits.cast("string")


def is_uuid(text: ColumnOrName) -> Column:
    return as_column(text).rlike(_UUID)


def uuid_to_bytes(text: ColumnOrName) -> Column:
    """A lower-case UUID as its 16 bytes; null if the text is anything else."""
    return F.when(is_uuid(text), F.unhex(F.replace(text, F.lit("-"))))


def bytes_to_uuid(packed: ColumnOrName) -> Column:
    """The text that ``uuid_bytes`` was given."""
    digits = F.lower(F.hex(packed)).cast("binary")
    for position in (21, 17, 13, 9):
        digits = F.overlay(digits, F.lit(b"-"), position, 0)
    return digits.cast("string")


def ipv4_to_int(address: ColumnOrName) -> Column:
    """A dotted decimal address as its 32-bit number; null if it is anything else."""
    address = as_column(address)
    octets = F.split(address, r"\.").cast("array<bigint>")
    return F.when(
        address.rlike(_IPV4),
        ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[3],
    )

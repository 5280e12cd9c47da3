"""Wire format shared by producers and consumers of the metrics topic."""

from dataclasses import dataclass

# Resources in the order they are published for each sample, and alert levels from lowest to highest.
RESOURCES = ("CPU", "Memory", "Disk")
LEVELS = ("normal", "info", "warning", "critical")

# Formats for host identifiers and timestamps.
SERVER_NAME_FORMAT = "Server-%02d"
IP_ADDRESS_FORMAT = "192.168.%d.204"
DEFAULT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# JSON fields of a metric message in wire order, mapped to their column names.
HEADER_MEMBERS = {
    "type": "msg_type",
    "source": "msg_source",
    "traceId": "trace_id",
    "timestamp": "published_at",
    "version": "msg_version",
}
BODY_MEMBERS = {
    "resourceName": "resource_name",
    "usagePercent": "usage_percent",
    "alertLevel": "alert_level",
    "serverName": "server_name",
    "ipAddress": "ip_address",
}
HEADER_COLUMNS = tuple(HEADER_MEMBERS.values())
METRIC_COLUMNS = tuple(BODY_MEMBERS.values())


@dataclass(frozen=True)
class Thresholds:
    """Inclusive lower bounds, in percent, of the three levels above normal."""

    info: float = 70.0
    warning: float = 80.0
    critical: float = 90.0

    def __post_init__(self) -> None:
        if not self.info <= self.warning <= self.critical:
            raise ValueError(f"thresholds must not fall from info to critical: {self}")


@dataclass(frozen=True)
class MessageKind:
    """Header constants, topic and encoding of a message type. The defaults describe metric messages."""

    message_type: str = "SYSTEM_METRICS"
    source: str = "resource-service"
    version: str = "v1"
    topic: str = "system-resource-metrics"
    double_encode: bool = True


THRESHOLDS = Thresholds()
METRIC_MESSAGE = MessageKind()

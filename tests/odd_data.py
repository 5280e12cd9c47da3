"""Generate small input tables of edge cases. All data, including the malformed text, is synthetic.

Timestamps fall on a 30-second grid or one microsecond off it, and usage values are at or near the thresholds, so ties
and boundary values are common. The data is skewed: one host and one server account for a third of the rows, and one
row in each table is heavily duplicated.
"""

import json
import math
import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hostmetrics.schemas import HOST_SAMPLES, TABLES

GIB = 2**30
LONG_MAX = 2**63 - 1

SERVERS = [
    "Server-01",
    "Server-02",
    "Server-123",
    "server-01",
    "Server-01 ",
    "",
    'a "b" \\ ü',
    "￮",
    "😀",
]
ADDRESSES = [
    "192.168.1.204",
    "192.168.2.204",
    "192.168.130.204",
    "192.168.001.204",
    "10.0.0.1",
    "8.8.8.8",
]
BAD_ADDRESSES = [
    None,
    "",
    "192.168.1.256",
    "192.168.1",
    "192.168.1.204\n",
    "fd00::1",
    "١.٢.٣.٤",
]
USAGES = [0.0, 12.5, 69.999, 70.0, 79.999, 80.0, 85.25, 89.999, 90.0, 95.5, 100.0]
BAD_USAGES = [None, -0.001, 100.001]

# Injection suffixes that follow a JSON value and try to close any wrapper added around it for parsing.
FORGED_ENDINGS = [
    ",null]} junk",
    ',null],"x":[1',
    ',"x":null}} junk',
    "}} junk",
    '},"values":{"x":{"sample_id":1}',
]

BAD_VALUES = [
    *(
        None,
        b"",
        b"{}",
        b'"{}"',
        b"null",
        b"ping",
        b"\xff\xfe",
        b'{"header":{},"body":{}} x',
        b'"{bad',
        b"7",
    ),
    *(
        b'{"header":{}}',
        b'{"header":null,"body":{}}',
        b'{"header":"x","body":{"a":1}}',
        b'{"header":[],"body":{}}',
    ),
    *(
        b'[{"header":{},"body":{}}]',
        b"{'header':{},'body':{}}",
        b'{"header":{},"body":{"usagePercent":"7"}}',
    ),
    *(
        b'{"header":{},"body":{"usagePercent":"NaN"}}',
        b'{"header":{},"body":{"usagePercent":true}}',
    ),
    *(
        b'{"Header":{},"Body":{}}',
        b'{"header":{},"body":{"serverName":"\xc3"}}',
        b'{"header":{},"body":{}}',
    ),
    json.dumps(json.dumps('{"header":{},"body":{}}')).encode(),
    *(
        wrap('{"header":{},"body":{}}' + suffix).encode()
        for suffix in FORGED_ENDINGS
        for wrap in (str, json.dumps)
    ),
]
BAD_LINES = {
    "a.csv": [
        *(
            None,
            "",
            "   ",
            "\t",
            ",".join(HOST_SAMPLES.names),
            "collector stopped",
            "1,2",
            ",,,,,,,,",
            "9001,,,,,,,,",
        ),
        *(
            "9002,,,,,,,,,",
            "9003,2025-02-30T00:00:00,,,,,,,",
            "9004,2025-03-10 00:00:00,,,,,,,",
            "9005,,1.0,,,,,,",
        ),
        *(
            "9006,,,,NaN,,,,",
            "9007,,,,Infinity,,,,",
            "9008,,,,1e-3,,,,",
            f"9009,,,,,{LONG_MAX + 1},,,",
        ),
        *(
            "9010,, 1,,,,,,",
            '"9011",,,,,,,,',
            "9012,2025-03-10T24:00:00,,,,,,,",
            "9013,,,,0.5d,,,,",
        ),
        *("9014,2025-03-10T00:00:00.123456789,,,,,,,", '{"sample_id":9015}'),
    ],
    "b c.jsonl": [
        *(
            "",
            "null",
            "{}",
            '{"sample_id":9101}',
            '{"sample_id":"9102"}',
            '{"sample_id":9103.0}',
            "9104,,,,,,,,",
        ),
        *(
            '[{"sample_id":9105}]',
            '{"sample_id":9106} x',
            '{"sample_id":9107,"cpu_ratio":"NaN"}',
            "sample_id,x",
        ),
        *(
            '{"sample_id":9108,"cpu_ratio":1,"x":[{}]}',
            '{"sample_id":9109,"sampled_at":""}',
            '{"Sample_id":9110}',
        ),
        *(
            '{"sample_id":9111,"sampled_at":5}',
            f'{{"sample_id":{LONG_MAX + 1}}}',
            '{"sample_id":9112,"subnet":true}',
        ),
        *('{"sample_id":9113}' + suffix for suffix in FORGED_ENDINGS),
    ],
}


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    generator = _EdgeCaseGenerator(seed)
    samples = generator.samples()
    history = generator.history()
    write_tables(
        output_dir,
        host_samples=samples,
        sample_lines=generator.lines(samples),
        topic_records=generator.records(history),
        metric_history=history,
        host_placements=generator.placements(samples),
        maintenance_windows=generator.windows(history),
        host_outages=generator.outages(samples),
        network_ranges=generator.ranges(),
    )


def write_tables(output_dir: Path, **tables: list[tuple]) -> None:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    for name, schema in TABLES.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )


class _EdgeCaseGenerator(random.Random):
    def sometimes(self, default, alternatives: list, probability: float = 0.03):
        return self.choice(alternatives) if self.random() < probability else default

    def times(
        self, start_times: list[datetime], count: int, step_seconds: list[int]
    ) -> list[datetime]:
        timestamps = []
        for ts in start_times:
            for _ in range(count):
                ts += timedelta(
                    seconds=self.sometimes(
                        self.choice(step_seconds), [90, 120, 180, 300, 600, 900], 0.1
                    )
                )
                timestamps.append(
                    ts + timedelta(microseconds=self.sometimes(0, [-1, 1], 0.2))
                )
        return timestamps

    def with_copies(self, rows: list[tuple], repeated_row: tuple) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 20) + [repeated_row] * 400
        return self.sample(rows, len(rows))

    def samples(self) -> list[tuple]:
        start_times = [datetime(2025, 3, 7, 23, 10), datetime(2025, 3, 9, 1, 40)]
        rows = []
        for host_id in (0, 0, 0, 0, 0, 1, 2, 3, 4, 5, 6, 123, -1):
            memory = 16 * GIB
            disk = 500 * GIB
            free_memory = 12 * GIB
            for step, ts in enumerate(self.times(start_times, 70, [0, 30, 60, 60, 60])):
                memory = self.sometimes(memory, [16 * GIB, 32 * GIB], 0.02)
                free_memory = self.sometimes(
                    max(free_memory - GIB // 4, 0), [free_memory, 15 * GIB], 0.02
                )
                periodic_cpu = (
                    0.5 + 0.4 * math.sin(ts.minute / 5) + self.uniform(-0.1, 0.1)
                )
                cpu = {3: 0.1, 4: self.choice(USAGES) / 100}.get(host_id, periodic_cpu)
                row = (
                    self.sometimes(
                        ts,
                        [None, datetime(1970, 1, 1), datetime(1969, 12, 31, 23, 58, 1)],
                        0.02,
                    ),
                    self.sometimes(host_id, [None], 0.01),
                    self.sometimes(self.randrange(256), [None, -1, 256]),
                    self.sometimes(
                        cpu, [None, math.nan, -1.0, 1.5, 0.005005, 0.699995, 1.0, -0.0]
                    ),
                    *self.sometimes(
                        (memory, free_memory),
                        [(0, 0), (None, 1), (-4, -2), (LONG_MAX, -LONG_MAX), (4, 5)],
                    ),
                    *self.sometimes(
                        (disk, disk - step * 3 * GIB),
                        [(0, 5), (disk, None), (LONG_MAX, 7)],
                    ),
                )
                rows.append(row)
        rows = [
            (sample_id, *row)
            for sample_id, row in zip(self.sample(range(len(rows)), len(rows)), rows)
        ]
        return self.with_copies(
            rows, (5000, start_times[0], 1, 1, 0.95, 16 * GIB, GIB, 500 * GIB, GIB)
        )

    def lines(self, samples: list[tuple]) -> list[tuple]:
        lines = [
            (file_name, text)
            for file_name, texts in BAD_LINES.items()
            for text in texts
        ]
        for sample in self.choices(samples[:80], k=120):
            sample = (
                self.sometimes(sample[0], [7001, 7002], 0.1),
                *self.sometimes(sample, samples, 0.4)[1:],
            )
            values = [
                value.isoformat() if isinstance(value, datetime) else value
                for value in sample
            ]
            csv_line = ",".join(
                "" if value is None else json.dumps(value).strip('"')
                for value in values
            )
            json_line = json.dumps(dict(zip(HOST_SAMPLES.names, values)))
            lines.append(
                self.choice(
                    [("d.csv", csv_line), ("_e.txt", csv_line), ("f.jsonl", json_line)]
                )
            )
        return [(line_id, *line) for line_id, line in enumerate(lines)]

    def readings(self, start_times: list[datetime], count: int) -> list[tuple]:
        rows = []
        for server in ["Server-00"] * 5 + SERVERS:
            usage = {"CPU": 90.0, "Memory": 80.0, "Disk": 12.5}
            address = self.choice(ADDRESSES)
            for ts in self.times(start_times, count, [0, 30, 60, 60]):
                address = self.sometimes(address, ADDRESSES, 0.1)
                for resource in usage:
                    usage[resource] = self.sometimes(
                        usage[resource], USAGES, 0.05 if resource == "Disk" else 0.3
                    )
                    row = (
                        str(uuid.UUID(int=self.getrandbits(128))),
                        self.sometimes(
                            ts,
                            [
                                ts + timedelta(seconds=1),
                                ts + timedelta(seconds=1, microseconds=1),
                            ],
                        ),
                        self.sometimes(resource, ["cpu", "Swap", ""]),
                        self.sometimes(usage[resource], BAD_USAGES),
                        self.choice(["normal", "critical", "Critical", None]),
                        self.sometimes(server, [None]),
                        self.sometimes(address, BAD_ADDRESSES, 0.1) if server else None,
                    )
                    rows.append(row)
        return rows

    def history(self) -> list[tuple]:
        rows = self.readings(
            [datetime(2025, 2, 27, 23, 30), datetime(2025, 2, 28, 23, 40)], 30
        )
        rows += self.readings([datetime(1969, 12, 31, 23, 58), datetime(9000, 1, 1)], 3)
        return self.with_copies(
            rows,
            (
                "copy",
                datetime(2025, 2, 28),
                "CPU",
                99.0,
                None,
                "Server-01",
                ADDRESSES[0],
            ),
        )

    def records(self, history: list[tuple]) -> list[tuple]:
        readings = self.readings([datetime(2025, 3, 9, 1, 50)], 15) + history[:30]
        readings += self.choices(readings, k=60) + [readings[0]] * 250
        rows = []
        for offset, (trace_id, ts, *fields) in enumerate(
            self.sample(readings, len(readings))
        ):
            header = {
                "type": self.sometimes("SYSTEM_METRICS", [None, "HEARTBEAT"]),
                "source": "resource-service",
                "traceId": self.sometimes(
                    trace_id,
                    [None, "", "reused", trace_id.upper(), trace_id + "\n"],
                    0.08,
                ),
                "timestamp": self.sometimes(
                    ts.isoformat(),
                    [None, "", "2025-02-30T00:00:00", f"{ts.isoformat()}Z"],
                ),
                "version": self.sometimes("v1", ["v2", None, "unknown"], 0.1),
            }
            body = dict(
                zip(
                    (
                        "resourceName",
                        "usagePercent",
                        "alertLevel",
                        "serverName",
                        "ipAddress",
                    ),
                    fields,
                )
            )
            body |= self.sometimes(
                {},
                [{"usagePercent": 70}, {"resourceName": None}, {"usagePercent": 1e2}],
            )
            body |= self.sometimes(
                {},
                [{"x": value} for value in (1, "1", "{", [], {"y": 1}, True, None)],
                0.1,
            )
            text = json.dumps(
                {"header": header, "body": body},
                separators=(",", ":"),
                ensure_ascii=False,
            )
            text = self.sometimes(
                text, [json.dumps({"body": body, "header": header}, indent=1)], 0.1
            )
            value = self.choice(
                [text, json.dumps(text, ensure_ascii=False), f" {json.dumps(text)}\n"]
            ).encode()
            key = self.sometimes(
                (body["serverName"] or "").encode(), [None, b"\xff", b"other"]
            )
            appended_at = ts + timedelta(seconds=self.choice([-5, 0, 1, 60, 61]))
            rows.append(
                (3 * offset, self.randrange(3), "metrics", appended_at, key, value)
            )
        ts = datetime(2025, 3, 9)
        rows += [
            (offset, 3, "metrics", ts, None, value)
            for offset, value in enumerate(BAD_VALUES)
        ]
        return [*rows, (0, 4, "metrics", ts, b"\xff", None)]

    def moments(self, rows: list[tuple], count: int) -> list[datetime]:
        return self.choices([row[1] for row in rows if row[1]], k=count)

    def placements(self, samples: list[tuple]) -> list[tuple]:
        rows = []
        for ts in self.moments(samples, 150) * 2:
            site = self.choice(["north", "south", "unknown", None])
            rack = self.choice(["r1", "r2", None])
            rows.append(
                (
                    self.choice([0, 0, 0, 1, 2, 6]),
                    ts,
                    site,
                    rack,
                    self.choice(["web", "Web", None]),
                )
            )
        rows += [
            (host_id, datetime(2025, 3, 10), "north", "r1", "web")
            for host_id in (0, 1, 2, 3, 4, 5, 77)
        ]
        return [(placement_id, *row) for placement_id, row in enumerate(rows)]

    def windows(self, history: list[tuple]) -> list[tuple]:
        rows = []
        for window_id, start in enumerate(self.moments(history, 250)):
            end = self.sometimes(
                start + timedelta(seconds=self.choice([-60, 0, 60, 300, 1800])), [None]
            )
            server = self.choice(["Server-00"] * 20 + SERVERS)
            rows.append(
                (
                    window_id,
                    server,
                    self.choice([None, None, "CPU", "Memory", ""]),
                    start,
                    end,
                    None,
                )
            )
        return rows

    def outages(self, samples: list[tuple]) -> list[tuple]:
        start_times = [
            ts + timedelta(minutes=self.choice([0, 10, 30]))
            for ts in self.moments(samples, 30)
        ]
        return [
            (i, self.choice([0, 0, 1, 4, 77]), ts, None, None)
            for i, ts in enumerate(start_times * 2)
        ]

    def ranges(self) -> list[tuple]:
        cidrs = [
            "192.168.0.0/17",
            "192.168.1.0/24",
            "192.168.1.99/24",
            "192.168.2.204/32",
            "10.0.0.0/8",
            "128.0.0.0/1",
        ]
        invalid_cidrs = [
            "8.8.8.0/33",
            "8.8.8.8",
            "8.8.256.0/16",
            "8.8.0.0/16/1",
            "fd00::/8",
            "",
        ]
        return [(cidr, f"zone of {cidr}") for cidr in cidrs + invalid_cidrs]

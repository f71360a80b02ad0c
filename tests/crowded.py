"""Generate small, random synthetic input tables with frequent collisions.

IDs, timestamps and amounts have low cardinality, and raw text is deliberately corrupted, so that
ties, conflicts, cycles and boundary cases are common.
"""

import copy
import hashlib
import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybook import event_format as fmt
from tallybook.operators.typed import TABLE_TYPES
from tallybook.sources.tables import SCHEMAS

# Cutoff dates used by the named queries, so generated timestamps fall on and around the boundaries.
CUTOFFS = [
    datetime(*day, tzinfo=timezone.utc)
    for day in [
        *((2024, month, 1) for month in (2, 8, 9, 10, 11, 12)),
        (2024, 11, 28),
        (2024, 12, 2),
        (2025, 2, 1),
        (2025, 4, 10),
        (2025, 5, 1),
    ]
]
TIME_OFFSETS = [
    timedelta(microseconds=n) for n in (0, 0, -1, 1, 1_500_000, 86_400_000_000)
]
LANDING_DAYS = [
    date(2025, 4, 18),
    date(2025, 4, 19),
    date(2025, 5, 31),
    date(2025, 6, 1),
]
STATUSES = [
    "queued",
    "running",
    "published",
    "published",
    "blocked",
    "failed",
    "cancelled",
]
EDGE_CASE_VALUES = [
    None,
    True,
    0,
    -1,
    2,
    2.0,
    0.5,
    10**9,
    10**9 + 1,
    -(10**9),
    10**25,
    "",
    " ",
    "2",
    "usd",
    "a\n",
    "x" * 101,
    "é" * 120,
    "O1",
    "K1",
    [],
    [1],
    [{}],
    {},
    {"b": 1, "a": [2.0, None]},
    "2024-02-30T00:00Z",
    "2024-02-01T00:00",
    "2024-02-01T00:00+18:01",
    "2024-02-01t00:00-1800",
]
MALFORMED_TEXTS = [
    None,
    "",
    " ",
    "null",
    "7",
    "[]",
    '"text"',
    "{}",
    "{'a': 1}",
    '{"a": NaN}',
]


def write_tables(output_dir: Path, seed: int = 0, size: int = 500) -> str:
    """Write all input tables to `output_dir`. A `size` of 0 produces empty tables."""
    generator = _TableGenerator(seed, size)
    files, runs = generator.store()
    tables = {
        "event_feed": generator.feed(),
        "feed_corrections": generator.corrections(),
        "submitted_batches": generator.batches(),
        **{
            name: generator.typed(event_types)
            for name, event_types in TABLE_TYPES.items()
        },
        "run_history": runs,
        "run_requests": generator.requests(runs),
        "stored_files": files,
    }
    for name, rows in tables.items():
        generator.shuffle(rows)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _TableGenerator(random.Random):
    def __new__(cls, seed: int, size: int):
        return super().__new__(cls)

    def __init__(self, seed: int, size: int):
        super().__init__(seed)
        self.size = size

    def one_in(self, n: int) -> bool:
        return self.randrange(n) == 0

    def instant(self) -> datetime:
        return self.choice(CUTOFFS) + self.choice(TIME_OFFSETS)

    def key(self, prefix: str, max_id: int) -> str:
        """Return a random ID, skewed so that ID 0 is a hot key with about a third of all draws."""
        return f"{prefix}{0 if self.one_in(3) else self.randrange(max_id + 1)}"

    def event(self, kind: str) -> dict:
        order_id = self.key("O", self.size)
        payment_id = self.key("O", self.size)
        values = {
            "customer_id": self.key(self.choice(["ACCT-", "acct-", "C"]), 5),
            "order_id": order_id,
            "payment_id": payment_id,
            "amount_cents": self.choice([1, 2, 3, 10**9]),
            "sku": self.key("K", 40),
            "quantity": self.randint(-3 if kind == fmt.ADJUSTMENT else 1, 9),
            "reason": "count",
            "name": self.choice(["Mug", "mug ", "Décor", "\U0001f33f"]),
            "category": self.choice(["A", "a", "A "]),
            "unit_price_cents": self.randint(0, 2),
            "currency": "USD",
        }
        payload = {name: values[name] for name in fmt.PAYLOAD[kind]}
        if kind in fmt.LINE:
            max_sku_id = 44 if kind == fmt.ORDER else 48
            skus = [self.key("K", max_sku_id) for _ in range(self.randint(1, 3))]
            payload["lines"] = [
                {
                    name: sku if name == "sku" else self.randint(1, 2)
                    for name in fmt.LINE[kind]
                }
                for sku in (dict.fromkeys(skus) if kind == fmt.ORDER else skus)
            ]
        return {
            "source": self.choice(["s", "S", "s.1"]),
            "event_id": f"e{self.randrange(4 * self.size)}",
            "event_type": kind,
            "schema_version": 1,
            "occurred_at": self.instant(),
            "entity_id": order_id if kind == fmt.ORDER else payment_id,
            "payload": payload,
        }

    def deliveries(self, event_types, count: int) -> list[dict]:
        """Generate events, including extra fields, duplicates and modified redeliveries."""
        events = []
        for _ in range(count):
            if events and self.one_in(3):
                event = copy.deepcopy(
                    events[0] if self.one_in(3) else self.choice(events)
                )
            else:
                event = self.event(self.choice(event_types))
            if self.one_in(6):
                target = self.choice(
                    [event, event["payload"], *event["payload"].get("lines", [])]
                )
                name = self.choice(
                    ["note", "order_id", "currency", "unit_price_cents", "Sku"]
                )
                target.setdefault(name, self.choice(EDGE_CASE_VALUES))
            events.append(event | {"ingested_at": self.instant()})
        return events

    def spell(self, event: dict, corrupt: bool = False) -> str | None:
        """Serialise the event to JSON with random equivalent formatting, optionally corrupting it."""
        item = copy.deepcopy(event)
        for name in ("occurred_at", "ingested_at"):
            zone = timezone(timedelta(minutes=self.choice([0, 330, -60])))
            item[name] = item[name].astimezone(zone).isoformat(self.choice("Tt "))
        if "currency" in fmt.PAYLOAD[item["event_type"]] and self.one_in(2):
            del item["payload"]["currency"]
        if corrupt and not self.one_in(4):
            lines = item["payload"].get("lines", [])
            target = self.choice(
                [item, item["payload"], *lines, *([lines] if lines else [])]
            )
            key = self.choice(
                list(target) if isinstance(target, dict) else range(len(target))
            )
            target[key] = self.choice(EDGE_CASE_VALUES + copy.deepcopy(lines))
            if self.one_in(4):
                del target[key]
            corrupt = False
        text = json.dumps(
            dict(self.sample(list(item.items()), len(item))),
            ensure_ascii=self.one_in(2),
            indent=self.choice([None, None, 1]),
        )
        corrupted = [
            text[:-1],
            text + "x",
            text + text,
            '{"source":1,' + text[1:],
            "\ufeff" + text,
        ]
        return self.choice(MALFORMED_TEXTS + corrupted) if corrupt else text

    def feed(self) -> list[dict]:
        return [
            {
                "line": 3 * n - 4,
                "landed_on": self.choice(LANDING_DAYS),
                "raw": self.spell(event, self.one_in(3)),
            }
            for n, event in enumerate(self.deliveries(fmt.EVENT_TYPES, 4 * self.size))
        ]

    def corrections(self) -> list[dict]:
        rows = [
            {
                "correction_id": n,
                "line": None if self.one_in(10) else self.randint(-4, self.size // 4),
                "operation": self.choice(["put", "put", "withdraw", "PUT", None]),
                "raw": self.spell(event, self.one_in(4)),
                "corrected_at": self.choice(CUTOFFS[:2]),
            }
            for n, event in enumerate(self.deliveries(fmt.EVENT_TYPES, self.size // 2))
        ]
        return rows + rows[::5]

    def batches(self) -> list[dict]:
        """Generate clean, duplicate, dirty, extended, reformatted and malformed batches."""
        if not self.size:
            return []
        product_event = self.event(fmt.PRODUCT) | {
            "event_id": "catalog",
            "ingested_at": CUTOFFS[0],
        }
        payload = {"sku": product_event["payload"]["sku"], "quantity": 5}
        receipts = [
            product_event
            | {
                "event_type": fmt.RECEIPT,
                "event_id": n,
                "entity_id": n,
                "payload": payload,
            }
            for n in "abc"
        ]
        clean_batch = [self.spell(event) for event in [product_event, *receipts[:2]]]
        contents = {
            "b1": clean_batch,
            "b2": clean_batch,
            "b3": [
                self.spell(e, self.one_in(5))
                for e in self.deliveries(fmt.EVENT_TYPES, 60)
            ],
            "b4": [*clean_batch, self.spell(receipts[2])],
            "b5": [
                self.spell(event)
                for event in [*receipts[:2], product_event, product_event]
            ],
            "B 'x": [None, ""],
        }
        items = [(name, raw) for name, texts in contents.items() for raw in texts]
        return [
            {"line": n * n, "batch": name, "raw": raw}
            for n, (name, raw) in enumerate(items)
        ]

    def typed(self, event_types) -> list[dict]:
        rows = []
        for line, event in enumerate(self.deliveries(event_types, self.size)):
            event_type, payload = event["event_type"], event["payload"]
            rows.append(
                {
                    **{name: event[name] for name in fmt.ENVELOPE},
                    **{name: payload[name] for name in fmt.payload_keys(event_type)},
                    "line": line,
                    "currency": self.choice([None, "USD"]),
                    "extra": (
                        json.dumps({"note": event["note"]}) if "note" in event else None
                    ),
                }
            )
        return rows

    def store(self) -> tuple[list[dict], list[dict]]:
        """Generate rows for stored files and their associated runs."""
        inputs = [
            b"[]",
            b"{}",
            b"[1,",
            b'["\xff"]',
            b"[1] x",
            b"[2.0]",
            b"[3]",
            b"[4]",
            b"[5]",
            json.dumps(
                [{"event_id": value} for value in EDGE_CASE_VALUES] + EDGE_CASE_VALUES
            ).encode(),
        ]
        num_runs = self.size // 3
        files = {
            f"raw/{_sha(content)}.json": content
            for content in inputs[: num_runs and None]
        }
        runs = []
        for n in range(num_runs):
            parent_ids = [None, f"r{n - 1}", f"r{n ^ 1}", self.key("r", n + 9)]
            runs.append(
                {
                    "run_id": f"r{n}",
                    "request_key": f"request-{2 * n}",
                    "scenario": self.choice("ab"),
                    "status": self.choice(STATUSES),
                    "created_at": self.instant(),
                    "updated_at": self.choice(
                        [self.instant(), CUTOFFS[-1] - timedelta(days=29)]
                    ),
                    "raw_hash": _sha(self.choice([*inputs[1:], b"lost"])),
                    "input_count": 1,
                    "fault": self.choice([None, "before_publish"]),
                    "parent_id": self.choice(parent_ids),
                    "cancel_requested": self.one_in(2),
                    "steps": [
                        {"name": step, "logged_at": CUTOFFS[0]}
                        for step in "ab"[: n % 3]
                    ],
                }
            )
            run_dir = f"{self.choice(['staging', 'snapshots', 'snapshots'])}/r{n + 2}"
            files.update(
                {
                    f"{run_dir}/{name}": content
                    for name, content in self.folder().items()
                }
            )
        rows = []
        for path, content in files.items():
            if self.one_in(12):
                content = self.choice([None, b"", content[:-1], content + b"x", b"[]"])
            if not self.one_in(20):
                rows.append(
                    {"path": path, "modified_at": self.instant(), "content": content}
                )
        return rows, runs

    def folder(self) -> dict[str, bytes]:
        def maybe_corrupt(value):
            return self.choice(EDGE_CASE_VALUES) if self.one_in(15) else value

        metrics = ("booked_cents", "captured_cents", "refunded_cents", "net_cents")
        report = {
            "fingerprint": maybe_corrupt(self.choice("fg")),
            "can_publish": maybe_corrupt(not self.one_in(5)),
            "accepted_count": maybe_corrupt(1),
            "duplicate_count": maybe_corrupt(0),
            "totals": maybe_corrupt(
                {name: maybe_corrupt(self.randint(-3, 3)) for name in metrics}
            ),
        }
        contents = {
            "daily.parquet": self.randbytes(4),
            "report.json": json.dumps(report).encode(),
        }
        if not self.one_in(3):
            checksums = maybe_corrupt(
                {
                    name: maybe_corrupt(_sha(content))
                    for name, content in contents.items()
                }
            )
            contents["manifest.json"] = json.dumps({"artifacts": checksums}).encode()
        return contents | ({"old/report.json": b"{}"} if self.one_in(6) else {})

    def requests(self, runs: list[dict]) -> list[dict]:
        rows = []
        for n in range(self.size):
            base_run = self.choice(runs)
            keys = [
                None,
                "short",
                "k" * 150,
                "k" * 151,
                "é" * 8,
                base_run["request_key"],
            ]
            rows.append(
                {
                    "request_no": n,
                    "request_key": self.choice(keys + [self.key("request-", 60)] * 6),
                    "received_at": self.choice(CUTOFFS[:3]),
                    **{
                        name: None if self.one_in(10) else base_run[name]
                        for name in ("raw_hash", "scenario", "fault")
                    },
                    "retry_of": self.choice(
                        [None, None, base_run["parent_id"], "unknown"]
                    ),
                }
            )
        return rows + rows[::7]


def _sha(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()

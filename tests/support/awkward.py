"""Generate a small fleet dataset in which nearly every row is an edge case.

All data is synthetic, including the passwords and the deliberately malformed JSON and CSV.
Timestamps use a coarse grid with small offsets, so that many fall exactly on a rule's boundary.
"""

import csv
import io
import json
from random import Random

from tests.support.landing import (
    ASSET_HEADER,
    Landing,
    alert,
    timestamp_at,
    device,
    event,
    make_export,
    feed,
    millis,
    make_page,
    epoch_seconds_at,
)

ACCOUNTS = ["firm-a", "firm-b", "firm-c"]
SITES = ["site-1", "site-1", "site-2", "site-3", "Site-3", "site-é"]
TEXTS = [
    None,
    "",
    " ",
    "null",
    "nan",
    'a, "b"',
    "c:\\dir\\",
    "x\ny\r\nz\r",
    " 商事 😀 ",
    "#\t'",
]
CLOUD_HOSTNAMES = ["ec2amaz-1", "EC2AMAZON", "wsamzné", "ip-10", "IP-"]
HOSTNAMES = [None, "", "null", " Null ", *CLOUD_HOSTNAMES, " pc1", "PC1"]
OPERATING_SYSTEMS = [
    None,
    "null",
    " 1.2.3",
    "Windows 12",
    "Microsoft Windows 12 Pro 12.0.900",
    "Microsoft Windows 12 Pro 12.0.1000",
    "Microsoft Windows 12\tHome 12.0.10000",
    "Microsoft Windows 12 Enterprise LTSC 12.0.1000",
    "Microsoft Windows 12 IoT 12.0.1000",
    "Майкрософт Windows 13 Pro 13.0.5.7",
    "Microsoft Windows Server 2014 R2 Standard 7.3.8",
    "Microsoft Windows Server 2021 Standard 12.0.1000",
    "first line\nQuovane Linux 31.04.2 LTS 1.1.1\nlast 9.9.9",
    "macOS 17.2.1",
]
RELEASE_CYCLES = {
    "windows": [
        ("13, version 24Q1 (W)", "13 24Q1 (W)", "13.0.5", False, "2026-07-01"),
        ("12, version 22Q3 (E)(W)", "12 22Q3", "12.0.1000", False, "2025-06-22"),
        ("12-22q3-w", "12 22Q3 (w)", "12.0.1000", False, "2025-09-29"),
        ("12-21q1-e-lts", "12 (E) LTS", "12.0.1000", None, "2025-07-01"),
        ("12-20q1", "12 20Q1", "12.0.900", False, False),
        (None, None, None, "yes", "2025-02-30"),
    ],
    "windows-server": [
        ("2021", "2021 (LTSC)", "12.0.1000", True, "2031-06-10"),
        ("2014-R2-SP1-SP2", " 2014 R2", "7.3.8", False, "2025-07-01"),
        ("x-R2", "IoT (E)", "7.3.8", True, "2025-7-1"),
        ("23Q3", "R2 preview", "13.0.5", None, True),
    ],
}
ALERT_SAMPLES = [
    {},
    {"Status": "Manual Maintenance", "status": "wsus"},
    {"status": 5, "STATUS": "Domain Zone DISABLED!", "Alert": "Healthy"},
    {"alert": "private public profile is disabled"},
    {
        "alert": "domain profile is disabled\n",
        "Zebra": " ",
        "Apple": " Équipe-1, ok.\t",
    },
    {"Status": "WebRemote rmm"},
    {"Result": "xSophos rmmtool", "ALERT": "OpenDns", "nested": {"a": [1]}, "": "x"},
    {"Result": "Sophos!", "none": None},
    ["not", "an", "object"],
]
PATCH_RESULTS = [
    "Update Source : Peer_2\nHResult : 0x8007\nMessage Text : ",
    "HResult\t:\n0x8007e\r\nMessage Text  : Disk full\r\nmore",
    "HResult : 10xABC\nHResult : 0x1",
    "HResult : 0x8007E",
    "HResult: 0x2 Update Source : Cloué",
]
PATCH_TITLES = [
    "Fix (KB1) as (KB22)\n(KB3)",
    "l'outil de 40 (KB1)",
    "Hotfix",
    "(x) a b",
    "KB4 (kb5)",
]


class EdgeCaseGenerator(Random):
    """Generate random edge-case rows for each landing table."""

    def one(self, *values):
        return self.choice(values)

    def maybe(self) -> bool | None:
        return self.one(True, True, False, None)

    def mostly(self, value, *alternatives):
        return value if self.random() < 0.88 else self.choice(alternatives or [None])

    def epoch(self, *days: float) -> int | None:
        epoch_ms = millis(self.choice(days)) + self.one(0, 0, -1, 1, 999)
        return self.mostly(
            epoch_ms, None, 0, -1500, -9214560000001, 9214646400000, 2**63 - 1
        )

    def mistyped(self, value):
        """Return ``value`` with random schema drift: missing keys, wrong key case, wrong types."""
        if self.random() < 0.04:
            return self.one(None, "7", 7, 1.5, True, "true", [], [{"a": 1}], {"a": 1})
        if isinstance(value, dict):
            retained_keys = [key for key in value if self.random() > 0.02]
            key_mapping = {
                key: key.swapcase() if self.random() < 0.01 else key
                for key in retained_keys
            }
            return {
                key_mapping[key]: self.mistyped(value[key]) for key in retained_keys
            }
        return (
            [self.mistyped(item) for item in value]
            if isinstance(value, list)
            else value
        )

    def damaged(self, value) -> str | None:
        text = json.dumps(
            self.mistyped(value), indent=self.one(None, 1), ensure_ascii=False
        )
        truncated = text[: self.randrange(len(text))]
        corrupted = [
            text + "}",
            text + " x",
            text + "," + text,
            f"[{text}]",
            text.replace('"', "'"),
        ]
        return self.mostly(text, None, "", "null", truncated, text[:-1], *corrupted)

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 10)
        return self.sample(rows, len(rows))

    def device_fields(self, device_id: int, day: float) -> dict:
        device_rng = EdgeCaseGenerator(device_id + self.one(0, 0, 0, 1000))
        patch_management = {
            "patch_status": self.one("ApprovedPending", "OK", " null\t", "", None),
            "patches_approved_pending": self.one(0, 31, 799, 5, -1, None),
            "patches_installed": self.one(0, 1, 1, 3, None),
        }
        timezones = [
            "Asia/Kolkata",
            "America/New_York",
            "europe/berlin",
            "UTC",
            "+02:00",
            "Mars/Base",
        ]
        custom_fields = {
            "udf1": device_rng.one(
                f"s{device_id}", f" S{device_id + 1} ", f"t{device_id}", "null", None
            ),
            "udf10": device_rng.one(*timezones, "Australia/Sydney", "", None),
            "udf30": self.choice(TEXTS),
        }
        timestamp_fields = [
            "last_seen",
            "last_reboot",
            "last_audit_date",
            "creation_date",
        ]
        return {
            "id": device_id,
            "site_uid": device_rng.choice(SITES),
            "site_name": self.choice(TEXTS),
            "description": self.choice(TEXTS),
            "hostname": device_rng.one(device_rng.choice(HOSTNAMES), f"pc{device_id}"),
            "operating_system": device_rng.choice(OPERATING_SYSTEMS),
            "online": self.one(True, False, False, None),
            "reboot_required": self.maybe(),
            "deleted": self.mostly(False, True, None),
            "device_type": self.mostly(
                {"category": device_rng.one("Laptop", "web SERVER", "", None)}
            ),
            "antivirus": self.mostly(
                {"antivirus_status": device_rng.one("RunningAndUpToDate", "null")}
            ),
            "patch_management": self.mostly(patch_management),
            "udf": self.mostly(custom_fields),
            **{
                name: self.epoch(day - 1, day - 30, day - 45)
                for name in timestamp_fields
            },
        }

    def device_snapshots(self) -> list[dict]:
        return self.repeated(
            [
                device(
                    f"dev-{n}",
                    day,
                    account_uid=ACCOUNTS[n % 3],
                    **self.device_fields(n, day),
                )
                for n in range(90)
                for day in (-14, -7, 0, 7.5000001, 9, 16, 23)
                if self.random() < 0.8
            ]
        )

    def activity_logs(self) -> list[dict]:
        logs = []
        for i in range(900):
            day = self.one(-32, -7, 0, 1, 8, 9, 10, 15, 29)
            device_id = self.one(0, self.randrange(99))
            event_time = epoch_seconds_at(
                day, minutes=self.one(0, 30, 60, 90, 23 * 60 + 30)
            ) + self.one(0, 0, 1)
            category = self.one(
                "patch", "patch", "patch", "job", "remote", "device", "Patch"
            )
            for delay_days in self.sample(
                [-1, 0, 1, 3, 4, 45, 46], self.one(1, 1, 2, 3)
            ):
                details = {
                    "entity": "device",
                    "device.uid": f"dev-{device_id}",
                    "device.hostname": self.choice(HOSTNAMES),
                    "site.name": self.choice(TEXTS),
                    "job.name": self.one("Clean", "clean", ""),
                    "job.status": self.one(
                        "Success", "FAILED", "warning", "expired", " success"
                    ),
                    "patch_activity.patch_uid": self.one("p1", "p2", "P2"),
                    "patch_activity.success": self.random() < 0.4,
                    "patch_activity.patch_install_start": self.epoch(day, day + 0.375),
                    "patch_activity.patch_install_end": self.epoch(
                        day + 0.01, day + 0.5
                    ),
                    "patch_activity.info": self.one("a\n\nb\n", "", "c"),
                    "patch_activity.result": self.choice(PATCH_RESULTS),
                    "patch_update.title": self.choice(PATCH_TITLES),
                    "patch_update.id": self.one(7, -7, 2**64),
                }
                fields = {
                    "date_s": self.mostly(
                        event_time, event_time * 1000, event_time + 7200, -1, -(2**63)
                    ),
                    "category": self.mostly(category, "patch", "job"),
                    "action": self.one("install", "install", "shell", "move", None),
                    "entity": self.one("DEVICE", "device", "USER", None),
                    "device_id": self.mostly(device_id),
                    "hostname": self.choice(HOSTNAMES),
                    "site": self.mostly(
                        {"id": self.mostly(device_id % 2), "name": "x"}
                    ),
                    "user_info": self.mostly(
                        {"id": self.one(1, 2, None), "user_name": ""}
                    ),
                    "has_std_err": self.maybe(),
                }
                event_id = f"{'eEé😀'[i % 4]}{i}"
                logs.append(
                    event(event_id, day + delay_days, self.damaged(details), **fields)
                )
        return self.repeated(logs)

    def alert_context(self) -> str | None:
        disk = {
            "diskName": self.one("C:", "dev E:", "/"),
            "totalVolume": self.one(800, 64.0, 0),
            "freeSpace": self.one(1, 2.0, 25, 61.5),
        }
        service = {
            "serviceName": self.one("Print Service", "é ser vice"),
            "status": "STOPPED",
        }
        sensor = {
            "sensorID": 1,
            "IPAddress": "nan",
            "last_Readings": [1, None],
            "a.b`c": False,
        }
        alert_class, fields = self.one(
            ("perf_disk_usage_ctx", disk),
            ("perf_disk_usage_ctx", disk),
            ("perf_resource_usage_ctx", {"percentage": 97, "type": "CPU"}),
            ("srvc_status_ctx", service),
            ("online_offline_status_ctx", {"status": "x", "Status": "y"}),
            ("comp_script_ctx", {"samples": self.choice(ALERT_SAMPLES)}),
            ("nan", {"samples": self.choice(ALERT_SAMPLES)}),
            ("sensor_ctx", {**sensor, "lastTriggered": self.epoch(0)}),
        )
        return self.damaged({"@class": alert_class, **fields})

    def alert_feed(self) -> list[dict]:
        alerts = []
        for i in range(700):
            day = self.one(-1, 0, 1, 2, 9, 10)
            device_id = self.one(0, self.randrange(25))
            raised_at_ms = millis(day, minutes=self.one(0, 10, 20, 30, 90)) + self.one(
                0, 0, 0, 1, -1
            )
            source = {
                "device_uid": self.mostly(f"dev-{device_id}"),
                "site_uid": self.choice(SITES),
            }
            action = {"action_time": self.epoch(day), "description": self.choice(TEXTS)}
            deliveries = [
                (delay_days, feed_name)
                for delay_days in (1, 5, 6)
                for feed_name in ("open", "resolved")
            ]
            for delay_days, feed_name in self.sample(deliveries, self.one(1, 2)):
                fields = {
                    "account_uid": ACCOUNTS[device_id % 3],
                    "feed": feed_name,
                    "page_no": self.randrange(12),
                    "timestamp_ms": self.mostly(
                        raised_at_ms, None, raised_at_ms * 1000
                    ),
                    "priority": self.one("High", "high", "nan", None),
                    "diagnostics": self.one(*TEXTS, "😀\n" * 300),
                    "resolved": self.maybe(),
                    "resolved_by": self.choice(TEXTS),
                    "resolved_on": self.mostly(
                        raised_at_ms + self.randrange(-(10**7), 10**9), None, 2**62
                    ),
                    "muted": self.maybe(),
                    "ticket_number": self.one("T1", "", "nan", None),
                    "response_actions": self.one(
                        None, [], [action], [action, None, action]
                    ),
                    "alert_source_info": self.mostly(
                        {**source, "device_name": self.choice(TEXTS)}
                    ),
                    "alert_monitor_info": self.mostly({"creates_ticket": self.maybe()}),
                }
                alerts.append(
                    alert(
                        f"alert-{i}", day + delay_days, self.alert_context(), **fields
                    )
                )
        return self.repeated(alerts)

    def listing(self, array_key: str, make_item, length: int, **fields) -> list[dict]:
        """Generate a paginated response with some missing, conflicting or mislinked pages."""
        pages = []
        for page_no in range(length):
            for _ in range(self.mostly(1, 0, 2)):
                correct_next_url = (
                    f"page/{page_no + 1}" if page_no + 1 < length else None
                )
                next_url = self.mostly(
                    correct_next_url, None, f"page/{self.randrange(length + 1)}"
                )
                items = [make_item() for _ in range(self.mostly(4, 0))]
                body = self.damaged(
                    {"pageDetails": {"nextPageUrl": next_url}, array_key: items}
                )
                status = 503 if self.random() < 0.03 else 200
                pages.append(
                    make_page(body, page_no=page_no, http_status=status, **fields)
                )
        return pages

    def device_pages(self) -> list[dict]:
        def make_item() -> dict:
            device_id = self.one(0, *self.sample(range(100), 20))
            return to_camel_case_keys(
                {"uid": f"dev-{device_id}", **self.device_fields(device_id, 30)}
            )

        pulls = [
            {"account_uid": account, "pulled_at": timestamp_at(d)}
            for account in ACCOUNTS
            for d in (23, 30)
        ]
        pages = [
            page
            for pull in pulls
            for page in self.listing("devices", make_item, 9, **pull)
        ]
        return pages + [{**page, "page_id": -page["page_id"]} for page in pages[::4]]

    def site_pages(self) -> list[dict]:
        def make_item() -> dict:
            return {
                "uid": self.choice(SITES),
                "name": self.choice(TEXTS),
                "proxySettings": {
                    "password": self.one("made-up-secret", ""),
                    "port": 8080,
                },
                "devicesStatus": {"numberOfDevices": self.randrange(9, 14)},
            }

        days = (-7, 0, 9, 16, 23, 30)
        pulls = [
            {"account_uid": account, "pulled_at": timestamp_at(d)}
            for account in ACCOUNTS
            for d in days
        ]
        return [
            page
            for pull in pulls
            for page in self.listing("sites", make_item, 2, **pull)
        ]

    def variable_pages(self) -> list[dict]:
        def make_item() -> dict:
            name = self.one("Ring", "ring", "Ring ", "Key", "Window")
            return {
                "id": 1,
                "name": name,
                "value": self.choice(TEXTS),
                "masked": self.maybe(),
            }

        requests = [
            {"account_uid": account, "pulled_at": timestamp_at(day), "site_uid": site}
            for account in ACCOUNTS
            for day in (16, 23, 30)
            for site in (None, "unknown", account, *SITES[1:])
        ]
        return [
            page
            for request in requests
            for page in self.listing("variables", make_item, 2, **request)
        ]

    def account_pages(self) -> list[dict]:
        def make_body(account: str) -> str | None:
            descriptor = {
                "bilingEmail": "billing@firm.example",
                "deviceLimit": self.one(50, 0),
            }
            identifiers = {
                "uid": self.mostly(account.upper()),
                "name": self.choice(TEXTS),
            }
            status = {"numberOfDevices": self.mostly(self.randrange(60))}
            return self.damaged(
                {**identifiers, "descriptor": descriptor, "devicesStatus": status}
            )

        days = (9, 16, 23, 23, 30, 30.5)
        return [
            make_page(make_body(account), day, account_uid=account)
            for account in ACCOUNTS
            for day in days
        ]

    def asset_exports(self) -> list[dict]:
        def make_record() -> list:
            dates = [
                "2025-06-30",
                "2025-07-01",
                "2025-09-29",
                "2026-07-02",
                "2025-02-30",
                "1/2/25",
            ]
            fields = [
                self.one(
                    f"asset-{self.randrange(60)}", f"asset-{self.randrange(60)}", ""
                ),
                *self.choices(TEXTS, k=2),
                self.one(f" s{self.randrange(90)}", f"S{self.randrange(90)}", "null"),
                *self.choices(TEXTS, k=4),
                "",
                *self.choices([*dates, ""], k=2),
                self.one("True", "FALSE", ""),
                self.one("tRUE", "yes", "1", " true"),
                self.one("16", "-4", "8.0", "9" * 20, ""),
                self.one("12.50", "3", "0.005", "1,200.00", "1e3", "9" * 20, ""),
                self.one(" leased ; b", ";b", "solo", ""),
                self.choice(TEXTS),
            ]
            return self.mostly(fields, fields[:5], [*fields, ""], [])

        def make_csv(header: str) -> str:
            buffer = io.StringIO()
            writer = csv.writer(buffer, lineterminator=self.one("\n", "\r\n"))
            writer.writerows(
                [header.split(","), *self.repeated([make_record() for _ in range(20)])]
            )
            return self.one("", chr(0xFEFF)) + buffer.getvalue().rstrip(
                self.one("", "\r\n")
            )

        csv_texts = [make_csv(ASSET_HEADER) for _ in range(9)] + [
            make_csv(ASSET_HEADER.lower()),
            "",
        ]
        return [
            make_export(text, self.one(23, 30), account_uid=self.choice(ACCOUNTS))
            for text in csv_texts
        ]

    def lifecycle_feeds(self) -> list[dict]:
        def make_cycle(name, label, build, lts, eol) -> dict:
            dates = {
                "releaseDate": self.one("2024-03-23", "2021-01-01", "soon"),
                "eol": eol,
            }
            identifiers = {"cycle": name, "releaseLabel": label, "latest": build}
            return {**identifiers, **dates, "lts": lts, "support": eol}

        extra_cycles = [
            (f"9-{n}", "9", "9.0.0", False, f"20{10 + n * 7 % 13}-01-01")
            for n in range(12)
        ]
        feeds = [
            feed(
                product,
                [make_cycle(*cycle) for cycle in cycles + extra_cycles] + [None, 5],
            )
            for product, cycles in RELEASE_CYCLES.items()
        ]
        return [*feeds, feed("all", ["a", None, "a", 7, "", "é"])]


def land_edge_case_rows(landing: Landing, tables, seed: int = 1) -> None:
    """Write edge-case rows to each landing table in ``tables``."""
    generator = EdgeCaseGenerator(seed)
    for table in tables:
        landing.add(table, *getattr(generator, table)())


def to_camel_case_keys(value):
    """Recursively convert dict keys to the camelCase used by the API."""
    if not isinstance(value, dict):
        return value
    return {
        key[0] + key.title().replace("_", "")[1:]: to_camel_case_keys(value[key])
        for key in value
    }

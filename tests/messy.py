"""Generate random tables from small sets of edge-case values, so ties and boundary cases often coincide.

All data is synthetic, including the IP addresses, identifiers and corrupted downloads.
"""

import csv
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from attribution_audit.schemas import TIME_COLUMNS
from attribution_audit.settings import CONVERSIONS, REGISTRATION
from attribution_audit.sources.downloads import REQUIRED_COLUMNS, NULL_TOKENS
from tests.builders import download, build_export_csv, write_tables

PLATFORMS = ["Android"] * 6 + ["iOS"] * 3 + [""]
EDGE_CASE_DEVICE_IDS = [None, "", "0-0", "0-0", " d1", "D1", "é"]
EVENT_NAMES = [
    *CONVERSIONS,
    "ftd1",
    "ftd1",
    *[REGISTRATION] * 4,
    "app_open",
    " FTD1 ",
    None,
]
PARTNERS = [None, None, "A", "A", "a", "", "007", "Total", 'ж/=%"']
NETWORKS = [None, "x_int", "x_int", "sprint", "X_INT", ""]
COUNTRIES = ["RU", "RU", "RU", "RU", "KZ", "kz", "ru", "RU ", "RU\n", "", None]
EDGE_CASE_SUFFIXES = [
    "tmp",
    "20240305_bak",
    "20240305v2",
    "20240332",
    "a_b_20240401",
    "20240402",
    "20240229",
    "2024031",
    "",
]
COSTS = [None, 0.0, -0.0, -1.0, 1.25, 2.5, math.nan, math.inf]
TEXTS = [
    None,
    "",
    " a ",
    'say "b", c',
    "line\nbreak",
    "crlf\r\n",
    "back\\slash\\",
    "#",
    "日本",
]
REASONS = ["bots", "bots", "click_flood", "", None]
REJECTIONS = ["organic", "organic", "Organic", "contributor1", None]
IP_ADDRESSES = ["10.0.0.1", "10.0.0.2", "9.0.0.1", "10.10.0.255", "10.2.0.0"]
INVALID_IP_ADDRESSES = ["10.0.0.256", "10.00.0.1", "10.0.0.1\n", "::1"]
REVENUES = [
    "10",
    "-0.5",
    "999999999999.99",
    "1.234",
    "1e3",
    " 1",
    "5\n",
    "١٢",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-3-1 1:2:3",
    "2024-03-01T10:00:00",
    " 2024-03-01",
    "soon",
]

# Month boundaries, a daylight-saving transition and the end of the observation window.
BASE_TIMESTAMPS = [
    datetime(2024, 2, 1),
    datetime(2024, 3, 1),
    datetime(2024, 3, 2),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 12),
    datetime(2024, 4, 1),
    datetime(2024, 4, 11),
]
TIME_GAPS = [timedelta(seconds=s) for s in (0, 0, 10, 30, 60, 300, 1800, 3600)] + [
    timedelta(days=d) for d in (1, 7, 30)
]
JITTER_OFFSETS = [timedelta(microseconds=m) for m in (0, 0, 0, -1, 1)]


def _random_time_after(rng: Random, base_time: datetime) -> datetime:
    return base_time + rng.choice(TIME_GAPS) + rng.choice(JITTER_OFFSETS)


def _sometimes_null(rng: Random, value):
    return None if rng.random() < 0.05 else value


def _make_event(rng: Random) -> dict:
    install_time = _random_time_after(rng, rng.choice(BASE_TIMESTAMPS))
    event_time = _random_time_after(rng, install_time)
    delivery_time = event_time + timedelta(days=rng.choice([0, 0, 0, 1, -1, 35]))
    device_index = rng.randrange(200)
    return {
        "os": rng.choice(PLATFORMS),
        "shard_suffix": (
            rng.choice(EDGE_CASE_SUFFIXES)
            if rng.random() < 0.1
            else f"{delivery_time:%Y%m%d}"
        ),
        "device_id": (
            rng.choice(EDGE_CASE_DEVICE_IDS)
            if rng.random() < 0.3
            else f"d{device_index}"
        ),
        "imei": rng.choice(
            [None, None, None, "000", f"{(device_index + rng.randrange(3)) // 3:03}"]
        ),
        "attributed_touch_type": rng.choice(["click", "click", "impression", None]),
        "attributed_touch_time": _sometimes_null(
            rng, install_time - rng.choice(TIME_GAPS) + rng.choice(JITTER_OFFSETS)
        ),
        "install_time": _sometimes_null(rng, install_time),
        "event_time": _sometimes_null(rng, event_time),
        "event_name": rng.choice(EVENT_NAMES),
        "partner": rng.choice(PARTNERS),
        "media_source": rng.choice(NETWORKS),
        "country_code": rng.choice(COUNTRIES),
        "site_id": rng.choice(
            [
                None,
                "",
                "s0",
                "s0",
                "s0",
                f"s{device_index % 40}",
                f"s{device_index % 40}",
            ]
        ),
        "campaign": rng.choice(TEXTS),
        "campaign_id": rng.choice([None, "01", "1"]),
        "ad_id": rng.choice([None, "9"]),
        "carrier": rng.choice([None, "", "c"]),
        "cost_value": rng.choice(COSTS),
        "cost_currency": rng.choice(["USD", "usd", None]),
    }


def _make_verdict(rng: Random, event: dict) -> dict:
    event_time = event["event_time"] or BASE_TIMESTAMPS[0]
    time_offset = rng.choice([-1, 0, 1]) * rng.choice(TIME_GAPS) + rng.choice(
        JITTER_OFFSETS
    )
    return {
        **{
            name: event[name]
            for name in (
                "os",
                "install_time",
                "attributed_touch_time",
                "media_source",
                "site_id",
            )
        },
        "device_id": (
            event["device_id"] if rng.random() < 0.95 else f"unseen{rng.randrange(5)}"
        ),
        "event_name": (
            event["event_name"] if rng.random() < 0.9 else rng.choice(EVENT_NAMES)
        ),
        "event_time": _sometimes_null(rng, event_time + time_offset),
        "country_code": rng.choice([event["country_code"], rng.choice(COUNTRIES)]),
        "partner": rng.choice([event["partner"], "A"]),
        "fraud_reason": rng.choice(REASONS),
        "rejected_reason_value": rng.choice(REJECTIONS),
        "detection_date": rng.choice(
            [None, date(2024, 3, 3), date(2024, 3, 31), date(2024, 4, 1)]
        ),
        "ip": _sometimes_null(rng, rng.choice(IP_ADDRESSES + INVALID_IP_ADDRESSES)),
        "event_revenue": rng.choice(REVENUES),
        "event_revenue_currency": rng.choice(["RUB", "rub", None]),
        **{
            name: rng.choice([*[None] * 8, "00-00", f"{rng.randrange(90):03}"])
            for name in ("advertising_id", "idfa", "customer_user_id")
        },
    }


def _make_record(rng: Random, event: dict) -> dict:
    record = {**_make_verdict(rng, event), "campaign": rng.choice(TEXTS)}
    for name in TIME_COLUMNS:
        record[name] = record[name] and f"{record[name]:%Y-%m-%d %H:%M:%S}"
    record[rng.choice([*TIME_COLUMNS, "detection_date", *["ip"] * 8])] = rng.choice(
        INVALID_TIMESTAMPS
    )
    record[rng.choice([*REQUIRED_COLUMNS, *["ip"] * 18])] = rng.choice(
        [*NULL_TOKENS, " NA", "none"]
    )
    return record


def _make_download(rng: Random, events: list[dict]) -> dict:
    columns = [
        *REQUIRED_COLUMNS,
        *rng.sample(["ip", "campaign", "partner", "idfa", "device_id"], 3),
    ]
    rng.shuffle(columns)
    records = [
        _make_record(rng, event) for event in rng.sample(events, rng.randrange(15))
    ]
    dialect = {"lineterminator": rng.choice(["\n", "\r\n", "\r\n\r\n"])}
    csv_text = build_export_csv(
        records,
        columns,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        **dialect,
    )
    corrupted_variants = [
        csv_text[: rng.randrange(len(csv_text))].rstrip("\r"),
        csv_text[:-20].rstrip("\r"),
        build_export_csv(records, columns[3:], **dialect),
        csv_text + ",,,,,,,,,,,,,,,surplus",
        rng.choice(["", "\r\n\n", "<html>\n</html>"]),
    ]
    return download(
        rng.choice(["", "\N{BYTE ORDER MARK}"])
        + (rng.choice(corrupted_variants) if rng.random() < 0.4 else csv_text),
        os=rng.choice(PLATFORMS),
        export_region=rng.choice(["all", "all", "ru", "ru", "RU"]),
        period_end=rng.choice(["2024-03-31"] * 5 + ["2024-03-10"]),
        time_zone=rng.choice(["Europe/Moscow", "UTC", "utc"]),
        fetched_at=_random_time_after(rng, BASE_TIMESTAMPS[-1]),
    )


def _with_duplicates_and_ingest_seq(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.sample(rows, len(rows) // 8)
    ingest_seqs = rng.sample(range(-3_000_000, 9_000_000), len(all_rows))
    return [
        {**row, "ingest_seq": ingest_seq}
        for row, ingest_seq in zip(all_rows, ingest_seqs, strict=True)
    ]


def write_messy_tables(data_dir: Path, seed: int) -> str:
    rng = Random(seed)
    events = [_make_event(rng) for _ in range(1500)]
    fraud_candidates = [event for event in events if event["carrier"] == "c"]
    return write_tables(
        data_dir,
        events=_with_duplicates_and_ingest_seq(
            rng, events + [{**e, "shard_suffix": "20240320"} for e in events[:50]]
        ),
        fraud=_with_duplicates_and_ingest_seq(
            rng,
            [
                _make_verdict(rng, event)
                for event in rng.choices(fraud_candidates, k=500)
            ],
        ),
        downloads=[_make_download(rng, events) for _ in range(80)],
        runs=[
            {"as_of": day}
            for day in (
                "2024-01-01",
                "2024-03-31",
                "2024-04-01",
                "2024-04-30",
                "2024-05-31",
            )
        ],
    )

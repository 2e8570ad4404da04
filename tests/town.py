"""Synthetic test data for a small town, with learnable demand, edge cases and malformed rows.

Demand is a per-location baseline times a daily curve, plus noise. The data is skewed: one location
has a third of the rows.
"""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta
from functools import cache

from panelcast.sources.schemas import HISTORY, TEST, TRAIN

NAN = float("nan")

BUSY_GEOHASH = "u10b00"
GEOHASHES = [
    f"u1{area}{digit}" for area in ("0b0", "0b1", "0c0", "2d7") for digit in "037hz"
]
MALFORMED_GEOHASHES = [
    "U10B00",
    "u10b",
    "u10b00x",
    " u10b0",
    "u10bé😀",
    "",
    "*",
    "1e0433",
]
UNSEEN_GEOHASHES = ["u10b0k", "u10b9k", "zzzzzz"]
MALFORMED_TIMES = [
    "02:15",
    "2:29",
    "2:05",
    "24:0",
    "2:60",
    "7.30",
    "",
    " 2:15",
    "2:15\n",
    "２:15",
    "*",
]
TIME_SLOTS = [0, 4, 8, 9, 10, 20, 32, 33, 44, 55, 70, 95]


@cache
def tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    history = [
        reading for day in range(1, 57) for reading in _generate_readings(rng, day, 0.5)
    ]
    train = [
        *_generate_readings(rng, 48, 1.0),
        *_generate_readings(rng, 49, 1.0, TIME_SLOTS[:3]),
    ]
    test = [
        *_generate_readings(rng, 49, 1.0, TIME_SLOTS[3:10]),
        *(
            (geohash, 49, time_str, 0.1)
            for geohash in UNSEEN_GEOHASHES
            for time_str in ("2:15", "12:0", "noon")
        ),
        *(
            (geohash, 49, "2:15", 0.1)
            for geohash in ("steady", "silent", "absent", "single")
        ),
    ]
    train_rows = [
        (i - 3, *row, *_generate_covariates(rng)) for i, row in enumerate(train)
    ]
    test_rows = [
        (i, *row[:3], *_generate_covariates(rng)) for i, row in enumerate(test)
    ]
    history += [*test, *_generate_edge_case_readings()]
    return {
        "demand_history": history,
        "demand_train": train_rows,
        "demand_test": test_rows,
        "history_feed": _generate_messages(rng),
        "csv_drops": _generate_file_deliveries(
            rng, history[::9], train_rows, test_rows
        ),
        "events": _generate_events(rng),
    }


def _generate_readings(
    rng: random.Random, day: int, sample_rate: float, slots: list[int] = TIME_SLOTS
) -> list:
    rows = []
    for geohash in [*GEOHASHES, *MALFORMED_GEOHASHES, *[BUSY_GEOHASH] * 13]:
        baseline = random.Random(geohash).uniform(0.1, 0.8)
        for slot in (slot for slot in slots if rng.random() < sample_rate):
            time_str = f"{slot // 4}:{slot % 4 * 15}"
            demand = baseline * (0.7 + 0.3 * math.sin(slot / 12)) + rng.uniform(0, 0.04)
            rows.append(
                (
                    geohash,
                    day,
                    _maybe_corrupt(rng, time_str, MALFORMED_TIMES),
                    round(demand, 3),
                )
            )
    return rows


def _generate_edge_case_readings() -> list[tuple]:
    return [
        *(("steady", day, "2:15", 0.1) for day in range(35, 48)),
        *(("silent", day, "2:15", 0.0) for day in range(35, 48)),
        *(
            ("absent", day, "2:15", missing)
            for day in (6, 45)
            for missing in (None, NAN)
        ),
        ("single", 41, "2:15", 1.0),
        *(
            ("seldom", 30, "noon", 0.9),
            ("seldom", 31, "1:0", 0.2),
            ("seldom", 47, "5:0", 0.2),
        ),
        *(
            (BUSY_GEOHASH, day, "2:15", 0.9)
            for day in (None, -1, 0, 2**31 - 1, -(2**31))
        ),
        *[
            (None, 45, "2:15", 0.3),
            (BUSY_GEOHASH, 45, None, 0.3),
            (BUSY_GEOHASH, 45, "2:15", NAN),
        ]
        * 2,
        (None, None, None, None),
    ]


def _generate_covariates(rng: random.Random) -> tuple:
    return (
        _maybe_corrupt(
            rng, rng.choice(["Residential", "Street", "Highway"]), ["highway", "", None]
        ),
        _maybe_corrupt(rng, rng.randint(1, 5), [None]),
        rng.choice(["Allowed", "Not Allowed", " Allowed", None]),
        _maybe_corrupt(
            rng, rng.choice(["Yes", "No"]), ['a "tall", old tower ' * 150, None]
        ),
        _maybe_corrupt(rng, round(rng.uniform(-9, 30), 1), [None, NAN, -0.0]),
        _maybe_corrupt(
            rng, rng.choice(["Sunny", "Rainy", "Foggy", "Snowy"]), ["Hail", None]
        ),
    )


def _generate_messages(rng: random.Random) -> list[tuple]:
    """Generate out-of-order feed messages, including late, duplicate and corrected readings."""
    readings = [
        reading
        for day in range(44, 58)
        for reading in _generate_readings(rng, day, 0.25)
    ]
    messages = []
    for message_id, reading in enumerate([*readings, *_generate_edge_case_readings()]):
        day = min(max(reading[1] or 0, 44), 58)
        sent_at = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(
            day - 1, hours=rng.randint(0, 60)
        )
        messages.append((message_id, sent_at, *reading))
        if rng.random() < 0.2:
            resend_metadata = (
                message_id + rng.randint(0, 1),
                sent_at + timedelta(rng.randint(0, 1)),
            )
            messages.append(
                (*resend_metadata, *reading[:3], rng.choice([reading[3], 0.5]))
            )
    rng.shuffle(messages)
    return messages


def _generate_file_deliveries(
    rng: random.Random, *datasets: list[tuple]
) -> list[tuple]:
    """Generate CSV files with shuffled columns and corrupt fields; each kind's first is sent twice."""
    files = []
    for table, rows in zip((HISTORY, TRAIN, TEST), datasets, strict=True):
        header = [*(field.header for field in table.fields), "remark"]
        for start in (0, 0, *range(60, len(rows) + 60, 60)):
            column_order = rng.sample(range(len(header)), len(header))
            lines = [[header[i] for i in column_order]]
            for row in rows[start : start + 60]:
                fields = [
                    str(value).replace("\n", "") for value in (*row, "fine, thanks")
                ]
                fields[0] = _maybe_corrupt(
                    rng, fields[0], ["4x", "NA", "1e999", "0,31", "-7"]
                )
                line = ["" if fields[i] == "None" else fields[i] for i in column_order]
                lines.append(
                    _maybe_corrupt(rng, line, [line[1:], [*line, ""], lines[0], []])
                )
            buffer = io.StringIO(rng.choice(["", "\ufeff"]))
            buffer.seek(0, io.SEEK_END)
            csv.writer(
                buffer,
                lineterminator=rng.choice(["\n", "\r\n"]),
                quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            ).writerows(lines)
            files.append((len(files), table.kind, buffer.getvalue()))
    return files


def _generate_events(rng: random.Random) -> list[tuple]:
    start = datetime(2024, 1, 27)
    return [
        (
            _maybe_corrupt(rng, rng.randint(1, 40), [None]),
            _maybe_corrupt(rng, start + timedelta(hours=rng.randint(0, 119)), [None]),
            _maybe_corrupt(rng, rng.uniform(-5, 500), [None, NAN, math.inf, -math.inf]),
        )
        for _ in range(250)
    ]


def _maybe_corrupt(rng: random.Random, value: object, corrupt_values: list) -> object:
    return rng.choice(corrupt_values) if rng.random() < 0.06 else value

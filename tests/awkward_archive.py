"""Generate a small archive of edge cases. All users, songs and malformed payloads are synthetic.

Events for a few users and sessions cluster around base timestamps, at offsets that land exactly on window,
gap and run boundaries. Redeliveries differ from the first delivery, so tests can detect keeping the wrong one.
"""

from __future__ import annotations

import hashlib
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tunelake.topics import TOPICS, Topic

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
BASE_TIMESTAMPS = [
    datetime(2025, 3, *rest, tzinfo=UTC)
    for rest in (
        (5,),
        (12,),
        (12, 19, 2, 30),
        (15,),
        (22,),
        (22, 19, 2, 30),
        (24,),
        (29,),
    )
]
RAW_BASE_TIMESTAMPS = [
    datetime(2025, 4, 2, tzinfo=UTC),
    datetime(2025, 4, 2, 1, tzinfo=UTC),
]
OFFSET_SECONDS = [
    -1800,
    -150,
    -1e-6,
    0,
    0,
    1e-6,
    10,
    30,
    60,
    150,
    299.999999,
    300,
    360,
    600,
    600.000001,
    2400,
    4200.000001,
]
USER_IDS = [None, -5, 0, 1, 1, 1, 2, 3, 4, 5, 6, 2**62]
EDGE_CASE_EPOCH_MS = [
    None,
    -1,
    0,
    5,
    -62_135_596_800_001,
    253_402_300_800_000,
    253_370_764_800_000,
    2**52,
]
COLUMN_VALUES = {
    "session_id": [None, 1, 1, 1, 2, 3, *range(10, 20)],
    "auth": [None, "Guest", "Logged In", "Logged In", "Cancelled"],
    "level": [
        None,
        "free",
        "free",
        "paid",
        "paid",
        "PAID",
        " Free ",
        "\tpaid",
        "",
        "unknown",
    ],
    "item_in_session": [None, *range(12)],
    "zip": [None, "", "1", "02896", "02896", " 12345", "🎵🎵🎵🎵"],
    "user_agent": [
        None,
        "",
        '"Ab/012.3 (Os 9; phone) E/1"',
        "Ab/1.0 (; tv)",
        "Ab/1 (x; tv)",
        "Ab/1.0 (a\nb; tv) x",
    ],
    "lon": [None, -0.04, 0.04, 0.25, -0.25, 180.0, 180.01],
    "lat": [None, -0.0, 45.75, 45.84, -90.0, 91.0],
    "user_id": USER_IDS,
    "gender": [None, "F", "F", "M"],
    "registration": [
        *EDGE_CASE_EPOCH_MS[:2],
        *EDGE_CASE_EPOCH_MS[4:6],
        1_741_564_800_000,
        1_742_169_599_999,
        1_743_000_000_000,
    ],
    "success": [None, True, False, False],
    "page": [
        None,
        "NextSong",
        "NextSong",
        "NextSong",
        "Home",
        "Upgrade",
        "Submit Upgrade",
        "nextsong",
        "",
    ],
    "status": [None, 200, 200, 399, 400, 503],
    "artist": [
        None,
        "",
        "a",
        "A ",
        "a||b",
        "Café",
        "Café",
        "～",
        "🎵",
        "two  words",
        "Two words",
    ],
    "song": [None, "", "c", "b||c", "C", 'say "hi"\\', "x" * 1500],
    "duration": [
        None,
        -1.0,
        0.0,
        0.99,
        1.0,
        20.0,
        120.0,
        150.5,
        300.0,
        3600.0,
        86_400.0,
        86_400.5,
    ],
}
TEXTS = [None, "", "  ", "Ünï", "plain"]
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " \n\t",
        "{}",
        " {} ",
        "null",
        "42",
        "[]",
        '[{"userId": 1}]',
        '"text"',
        "two\nlines",
        "{",
        "{'ts': 1}",
    ),
    *(
        '{"userId": 1',
        '{"userId": 1, "song": "cut',
        '{"userId": 1} and more',
        '{"userId": 1}{"userId": "x"}',
    ),
    *(
        '{"userId": "12"}',
        '{"userId": "012"}',
        '{"userId": " 12"}',
        '{"userId": "12\\n"}',
        '{"userId": ""}',
    ),
    *(
        '{"userId": 1.0}',
        '{"userId": "1.5"}',
        '{"userId": true}',
        '{"userId": [1]}',
        '{"UserId": "x", "userid": 3}',
    ),
    *(
        '{"ts": 9223372036854775807}',
        '{"ts": 9223372036854775808}',
        '{"itemInSession": 2147483648}',
    ),
    *(
        '{"itemInSession": "2147483648"}',
        '{"status": "200"}',
        '{"success": "true"}',
        '{"success": 1}',
    ),
    *(
        '{"duration": "1e2", "ts": "5"}',
        '{"duration": "NaN"}',
        '{"duration": "1d"}',
        '{"duration": 7, "lon": -1E1}',
    ),
    *(
        '{"zip": 2896, "song": 1999}',
        '{"song": "\\u00e9\\ud83c\\udfb5", "us\\u0065rId": 4}',
    ),
    '{"_corrupt_record": "x"}',
    *(
        '{"context": {"a": {"b": "}"}, "userId": "x"}, "tags": [1], "on": false, "level": null}',
        '{"x": 1, "x": "a"}',
    ),
    '{"context": {"twice": 1, "twice": 2}, "userId": 3, "zip": "1.50"}',
]
LOGGED_TIMES = [
    *(
        None,
        "",
        "0",
        "None",
        "2025-02-30 00:00:00",
        "2025-03-12T00:00:00",
        "2025-03-12 24:00:00",
        "2025-03-12",
    ),
    *(
        "2025-03-12 00:00:00.1234567",
        "2025-03-12 00:00:00\n",
        "2025-03-12 00:00:00",
        "2025-03-09 02:30:00.5",
    ),
]


def write_edge_case_archive(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    row_counts = {
        "listen_events": 500,
        "page_view_events": 600,
        "auth_events": 1200,
        "status_change_events": 40,
    }
    for name, topic in TOPICS.items():
        columns = ", ".join(f"{field.column} {field.type}" for field in topic.fields)
        rows = [
            (*_random_event(rng, topic, key[2]).values(), *key)
            for key in _random_message_keys(rng, row_counts[name], BASE_TIMESTAMPS)
        ]
        rows_with_duplicates = rows + rng.sample(rows, 10)
        _write_table(
            output_dir,
            name,
            f"{columns}, kafka_partition int, kafka_offset bigint, ingested_at timestamp",
            rows_with_duplicates,
        )
    _write_messages(output_dir, rng)
    _write_state_tables(output_dir, rng)
    return str(output_dir)


def _random_timestamp(rng: random.Random, base_timestamps: list[datetime]) -> datetime:
    return rng.choice(base_timestamps) + timedelta(seconds=rng.choice(OFFSET_SECONDS))


def _random_message_keys(
    rng: random.Random, count: int, base_timestamps: list[datetime]
) -> list[tuple[int, int, datetime]]:
    """Generate distinct (partition, offset, ingestion time) tuples.

    Offsets straddle 2**32, in a range narrow enough that many repeat as redeliveries.
    """
    offsets = range(2**32 - count // 2, 2**32 + count // 2)
    return sorted(
        {
            (
                rng.choice([0, 0, 7]),
                rng.choice(offsets),
                _random_timestamp(rng, base_timestamps),
            )
            for _ in range(count)
        }
    )


def _random_event(rng: random.Random, topic: Topic, ingested_at: datetime) -> dict:
    if rng.random() < 0.02:
        return dict.fromkeys(field.column for field in topic.fields)
    event = {
        field.column: rng.choice(COLUMN_VALUES.get(field.column, TEXTS))
        for field in topic.fields
    }
    event_time_ms = 1000 * int(
        ingested_at.timestamp() - rng.choice([0, 0, 0, 60, 360, -600, 86_400])
    )
    if rng.random() < 0.4:
        event["user_id"] = rng.randrange(100, 130)
        event["session_id"] = event["user_id"] * 3 + rng.choice(
            [0, 0, 0, 0, 0, 0, 1, 1, 2, 3]
        )
    return event | {
        "ts": (
            rng.choice(EDGE_CASE_EPOCH_MS)
            if ingested_at.day > 20 and rng.random() < 0.1
            else event_time_ms
        )
    }


def _write_messages(output_dir: Path, rng: random.Random) -> None:
    rows = []
    for topic in (
        *TOPICS.values(),
        Topic("undeclared_topic", TOPICS["listen_events"].fields),
    ):
        keys = _random_message_keys(rng, 130, RAW_BASE_TIMESTAMPS)
        rng.shuffle(keys)
        for i, (partition, offset, ingested_at) in enumerate(keys):
            event = dict(
                zip(
                    (field.key for field in topic.fields),
                    _random_event(rng, topic, ingested_at).values(),
                )
            )
            valid_payload = json.dumps(
                event | {"deviceType": rng.choice(TEXTS)},
                ensure_ascii=rng.random() < 0.5,
            )
            payload = (
                EDGE_CASE_PAYLOADS[i] if i < len(EDGE_CASE_PAYLOADS) else valid_payload
            )
            produced_at = ingested_at - timedelta(seconds=rng.choice([0, 5, 400, -400]))
            rows.append(
                (topic.name, partition, offset, payload, produced_at, ingested_at)
            )
    columns = (
        "topic string, kafka_partition int, kafka_offset bigint, payload string, "
        "produced_at timestamp, ingested_at timestamp"
    )
    _write_table(output_dir, "topic_messages", columns, rows + rng.sample(rows, 20))


def _write_state_tables(output_dir: Path, rng: random.Random) -> None:
    """Write the state tables from prior runs and the privacy requests table."""

    def random_values(*columns: str) -> list:
        return [rng.choice(COLUMN_VALUES.get(column, TEXTS)) for column in columns]

    user_ids = [user_id for user_id in USER_IDS if user_id is not None] + [
        100,
        101,
        999,
    ]
    pii_keys = sorted(
        {
            (
                rng.choice(user_ids),
                _random_timestamp(rng, [BASE_TIMESTAMPS[0], BASE_TIMESTAMPS[-1]]),
            )
            for _ in range(40)
        }
    )
    pii_rows = [
        (
            user_id,
            *random_values("first_name", "last_name", "zip", "lon", "lat"),
            updated_at,
        )
        for user_id, updated_at in pii_keys
    ]
    columns = "user_id bigint, first_name string, last_name string, zip string, lon double, lat double"
    _write_table(
        output_dir, "pii_mapping_prior", f"{columns}, updated_at timestamp", pii_rows
    )

    version_keys = sorted(
        {
            (rng.choice([*user_ids, 555]), _random_timestamp(rng, BASE_TIMESTAMPS[:1]))
            for _ in range(50)
        }
    )
    user_versions = [
        (
            hashlib.sha256(f"{user_id}demo_salt".encode()).hexdigest(),
            *(
                rng.choice(values)
                for values in ([None, "free", "paid"], [None, "028**"], [None, "F"])
            ),
            start_date,
            rng.choice(
                [None, start_date + timedelta(days=1), start_date - timedelta(days=40)]
            ),
            rng.random() < 0.6,
        )
        for user_id, start_date in version_keys
    ]
    columns = "user_pseudo_id string, level string, zip string, gender string, start_date timestamp"
    _write_table(
        output_dir,
        "dim_user_prior",
        f"{columns}, end_date timestamp, is_current boolean",
        user_versions,
    )

    song_keys = [("a||b", "c"), ("", ""), ("never", "played")]
    songs = [
        (hashlib.md5(f"{artist}||{song}".encode()).hexdigest(), song, artist, None)
        for artist, song in song_keys
    ]
    columns = (
        "song_id string, song_name string, artist_name string, song_duration double"
    )
    _write_table(output_dir, "dim_song_prior", columns, songs)

    jobs = [
        ("bronze", "listen_events"),
        ("gold", "page_view_events"),
        ("gold", "dim_user"),
        ("Gold", "dim_user"),
    ]
    statuses = ["SUCCESS", "SUCCESS", "FAILED", "FAILED", "success"]
    early_timestamps = BASE_TIMESTAMPS[:4]
    runs = [
        (
            *rng.choice(jobs),
            None,
            rng.choice(LOGGED_TIMES),
            1,
            rng.choice(statuses),
            None,
            _random_timestamp(rng, early_timestamps),
        )
        for _ in range(150)
    ]
    columns = (
        "bucket_name string, table_name string, min_timestamp string, max_timestamp string, "
        "row_count bigint, status string, error_message string, processed_at timestamp"
    )
    failed_run = (
        "bronze",
        "page_view_events",
        "",
        "",
        0,
        "FAILED",
        "no space",
        BASE_TIMESTAMPS[0],
    )
    _write_table(output_dir, "job_run_history", columns, [*runs, *runs[:5], failed_run])

    request_specs = [
        (1, "access"),
        (2, "erase"),
        (2, "erase"),
        (2, "access"),
        (None, "erase"),
        (3, "Erase"),
        (4, None),
    ]
    request_specs += [(777, "erase"), (-5, "erase")]
    requests = [
        (request_id, *request, BASE_TIMESTAMPS[0])
        for request_id, request in enumerate(request_specs)
    ]
    columns = "request_id bigint, user_id bigint, kind string, requested_at timestamp"
    _write_table(output_dir, "privacy_requests", columns, requests)


def _write_table(output_dir: Path, name: str, columns: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        (column, ARROW_TYPES[data_type])
        for column, data_type in map(str.split, columns.split(", "))
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
    )

"""Unit tests for masking, timestamp and payload parsing functions."""

from __future__ import annotations

import hashlib
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import struct, unix_millis

from tests.builders import SALT, time_at, messages, values
from tunelake.functions import clock
from tunelake.functions.events import normalize_text, song_id
from tunelake.functions.masking import mask_coordinate, mask_zip, pseudonymize_user_id
from tunelake.functions.payloads import infer_key_types
from tunelake.operators.frames import create_local_df
from tunelake.plans.bronze import parse_messages
from tunelake.topics import LISTENS


def evaluate_expression(spark, schema: str, expression, inputs) -> dict:
    """Return a mapping from each input value to the result of the expression."""
    df = create_local_df(spark, ([value] for value in inputs), schema)
    return dict(zip(inputs, (row[0] for row in df.select(expression).collect())))


def test_pseudonymize_returns_salted_hash_and_preserves_null(spark):
    expected = {-7: hashlib.sha256(f"-7{SALT}".encode()).hexdigest(), None: None}
    assert (
        evaluate_expression(
            spark, "user_id bigint", pseudonymize_user_id(SALT), expected
        )
        == expected
    )


def test_pseudonymize_rejects_empty_salt():
    with pytest.raises(ValueError, match="empty salt"):
        pseudonymize_user_id("")


def test_mask_zip_keeps_first_three_characters(spark):
    expected = {"02896": "028**", "7": "7**", "": "**", " 123": " 12**", None: None}
    assert evaluate_expression(spark, "zip string", mask_zip(), expected) == expected


def test_mask_coordinate_rounds_half_away_from_zero(spark):
    expected = {0.15: 0.2, -0.25: -0.3, 41.449: 41.4, -0.04: 0.0, None: None}
    assert (
        evaluate_expression(spark, "lon double", mask_coordinate("lon"), expected)
        == expected
    )


def test_song_id_requires_artist_and_song(spark):
    songs_df = create_local_df(
        spark, [("a||b", "c"), ("a", "b||c"), (None, "c")], "artist string, song string"
    )
    assert values(songs_df.select(song_id())) == [
        None,
        *[hashlib.md5(b"a||b||c").hexdigest()] * 2,
    ]


def test_normalize_text_preserves_accents_and_tabs(spark):
    expected = {" Cafe\u0301  NOIR ": "caf\u00e9 noir", "a\tb": "a\tb", "": ""}
    assert (
        evaluate_expression(spark, "song string", normalize_text("song"), expected)
        == expected
    )


def test_out_of_range_client_timestamps_are_null(spark):
    min_ms = clock.YEAR_1_MS
    max_ms = clock.YEAR_10000_MS - 1
    expected = {
        min_ms - 1: None,
        min_ms: min_ms,
        -1: -1,
        max_ms: max_ms,
        max_ms + 1: None,
        2**63 - 1: None,
    }
    assert (
        evaluate_expression(
            spark, "ts bigint", unix_millis(clock.from_epoch_ms("ts")), expected
        )
        == expected
    )


def test_utc_day_and_week_ignore_session_time_zone(spark):
    monday = datetime(2025, 3, 10, tzinfo=UTC)
    expected = {
        monday: (date(2025, 3, 10), date(2025, 3, 10)),
        monday - clock.MICROSECOND: (date(2025, 3, 9), date(2025, 3, 3)),
        clock.EPOCH - clock.MICROSECOND: (date(1969, 12, 31), date(1969, 12, 29)),
    }
    assert (
        evaluate_expression(
            spark,
            "at timestamp",
            struct(clock.utc_day("at"), clock.utc_week("at")),
            expected,
        )
        == expected
    )


def parse_payloads(spark, *payloads):
    messages_df = messages(
        spark,
        LISTENS,
        *((offset, time_at(), payload) for offset, payload in enumerate(payloads)),
    )
    return parse_messages(messages_df, LISTENS).collect()


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    titles = [
        "1999",
        "1.50",
        "-0",
        "1e2",
        "1E999",
        "0.10000000000000000001",
        "123456789012345678901234567890",
    ]
    assert [
        row.song
        for row in parse_payloads(spark, *(f'{{"song": {title}}}' for title in titles))
    ] == titles


def test_empty_payloads_and_trailing_text_are_not_marked_corrupt(spark):
    assert {
        row.corrupt_record
        for row in parse_payloads(spark, None, "", " ", "{}", '{"userId": 1} and more')
    } == {None}


def test_corrupt_record_preserves_raw_payload_and_parseable_fields(spark):
    # Synthetic payload with a deliberate type mismatch in userId.
    payload = '{"userId": "12",\n "song": 1.50, "duration": 3}'
    (row,) = parse_payloads(spark, payload)
    assert (row.corrupt_record, row.user_id, row.song, row.duration) == (
        payload,
        None,
        "1.50",
        3.0,
    )


@pytest.mark.parametrize("nested", ['{"x": 1}', '{"x": 1, "x": 2}'])
def test_infers_json_value_types(spark, nested):
    payload = (
        f'{{"a": "1", "b": 1e3, "c": null, "d": true, "e": [], "f": {nested}, "g": 7}}'
    )
    json_types = ["string", "number", "null", "boolean", "array", "object", "number"]
    expected = {
        payload: list(zip("abcdefg", json_types)),
        payload[:-1]: None,
        "[1]": None,
    }
    assert (
        evaluate_expression(spark, "payload string", infer_key_types(), expected)
        == expected
    )

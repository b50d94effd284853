"""Test CLI commands as a scheduler would invoke them. Users, salts and malformed payloads are synthetic."""

from __future__ import annotations

import json
import uuid

import pytest

from tests.builders import SALT, time_at, messages, values
from tunelake.cli.commands import SALT_ENV_VAR
from tunelake.cli.main import main
from tunelake.operators.frames import create_local_df
from tunelake.sources.lakehouse import RUN_HISTORY_COLUMNS, Lakehouse
from tunelake.topics import ACTIVITY_TOPICS, LISTENS

SAME_DAY_ARG = "--now 2025-03-03T12:30"
NEXT_DAY_ARG = "--now 2025-03-04T01:00"


class CliRunner:
    """Run commands against a lakehouse directory, each with an empty catalog to simulate a new process."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.root = f"{base_dir}/lake"
        self.landing = f"{base_dir}/landing"

    def lake(self) -> Lakehouse:
        return Lakehouse(self.spark, self.root, f"run_{uuid.uuid4().hex}_")

    def run(self, command: str) -> int:
        return main(
            ["--root", self.root, "--prefix", self.lake().prefix, *command.split()],
            self.spark,
        )


@pytest.fixture
def site(spark, tmp_path, monkeypatch):
    """Return a CliRunner after ingesting nine valid messages and one malformed message per topic."""
    monkeypatch.setenv(SALT_ENV_VAR, SALT)
    runner = CliRunner(spark, tmp_path)
    events = [
        {"userId": user_id, "level": "paid", "artist": "a", "song": "s"}
        for user_id in [1] * 5 + [2] * 4 + ["3"]
    ]
    for topic in ACTIVITY_TOPICS:
        messages_df = messages(
            spark,
            topic,
            *((n, time_at(n), json.dumps(event)) for n, event in enumerate(events)),
        )
        messages_df.write.mode("append").parquet(runner.landing)
    assert runner.run(f"ingest --once --landing {runner.landing}") == 0
    return runner


def test_incremental_load_resumes_from_adopted_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setenv(SALT_ENV_VAR, SALT)
    runner = CliRunner(spark, tmp_path)
    metadata_schema = "kafka_partition int, kafka_offset bigint, ingested_at timestamp"
    legacy_tables = {
        "bronze.listen_events": (
            [(1, 5, None, 0, 1, time_at(0)), (2, 6, "phone", 0, 2, time_at(1))],
            f"userId bigint, sessionId int, deviceType string, {metadata_schema}",
        ),
        "silver.pii_mapping": (
            [(1, "Old", time_at(-9)), (1, "New", time_at(0))],
            "userId bigint, lastName string, updated_at timestamp",
        ),
        "metadata.job_run_history": (
            [
                (
                    "bronze",
                    LISTENS.name,
                    "",
                    "2025-03-03 12:00:00",
                    1,
                    "SUCCESS",
                    None,
                    time_at(0),
                )
            ],
            RUN_HISTORY_COLUMNS,
        ),
    }
    for name, (rows, schema) in legacy_tables.items():
        create_local_df(spark, rows, schema).write.parquet(f"{tmp_path}/{name}")
        assert runner.run(f"adopt {name} --source {tmp_path}/{name}") == 0
    assert (
        runner.run(
            f"adopt bronze.listen_events --source {tmp_path}/bronze.listen_events"
        )
        == 1
    )

    assert runner.run("silver") == 0
    assert values(
        runner.lake().silver(LISTENS).read(), "session_id", "device_type"
    ) == [(6, "phone")]
    assert values(runner.lake().vault.read(), "user_id", "last_name") == [
        (1, "New"),
        (2, None),
    ]


def test_adopt_catalog_table_skips_dropped_partitions_and_detects_mismatch(
    spark, tmp_path
):
    runner = CliRunner(spark, tmp_path)
    source_table = f"older_{uuid.uuid4().hex}"
    songs_df = create_local_df(
        spark, [("s", "live"), ("s", "superseded")], "songId string, songName string"
    )
    songs_df.write.partitionBy("songName").saveAsTable(
        source_table, path=f"{tmp_path}/older"
    )
    spark.sql(f"ALTER TABLE {source_table} DROP PARTITION (songName = 'superseded')")
    adopt_command = f"--format orc adopt gold.dim_song --source-table {source_table}"
    assert [
        runner.run(command)
        for command in (f"{adopt_command}_missing", adopt_command, adopt_command)
    ] == [0, 0, 0]
    assert values(
        spark.read.orc(f"{runner.root}/gold/dim_song"), "song_id", "song_name"
    ) == [("s", "live")]
    spark.catalog.recoverPartitions(source_table)
    assert runner.run(adopt_command) == 1


def test_live_gauges(site, capsys):
    for job in ("kpis", "error-rates", "live sittings"):
        assert site.run(f"{job} --once --landing {site.landing}") == 0
    assert site.run("gauges --kind complete") == 0
    gauges = dict(
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if not line.startswith("#")
    )
    assert (
        gauges["total_listeners"],
        gauges["paid_users_ratio"],
        gauges["total_song"],
    ) == ("2", "100.0", "1")
    assert float(gauges['spark_consume_rate_per_minute{query="listen_kpis"}']) > 0


def test_named_query_writes_to_sandbox(spark, archives, tmp_path):
    runner = CliRunner(spark, tmp_path)
    assert runner.run(f"query watermark_lookup --data {archives['awkward']}") == 0
    assert spark.read.parquet(f"{runner.root}/sandbox/watermark_lookup").count() == 5

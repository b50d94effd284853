"""Trial runs of the identity vault and the privacy request jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tunelake.functions.masking import PII_COLUMNS
from tunelake.operators.deliveries import MESSAGE_KEY
from tunelake.plans import privacy
from tunelake.plans.rotation import build_pseudonym_mapping, rotate_table
from tunelake.plans.vault import (
    import_vault,
    get_latest_identities,
    read_vault,
    upsert_vault,
)
from tunelake.queries import trial
from tunelake.queries.trial import DEMO_SALT
from tunelake.reports.audience import anonymity_audit
from tunelake.session import run_concurrently, new_shared_path
from tunelake.sources.archive import read_table, read_topics
from tunelake.topics import ACTIVITY_TOPICS, PAGE_VIEWS, TOPICS, Topic

NEXT_DEMO_SALT = "next_salt"

_VAULT_TABLE = "pii_mapping_prior"
_REQUESTS_TABLE = "privacy_requests"


def pii_vault_upsert(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Upsert the latest identities from events into the prior vault and return it, one row per user."""
    lake = trial.create_trial_lakehouse(spark)
    import_vault(lake, read_table(spark, data_dir, _VAULT_TABLE), salt)
    upsert_vault(
        lake, get_latest_identities(read_topics(spark, data_dir, ACTIVITY_TOPICS), salt)
    )
    return read_vault(lake)


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete users who requested erasure from the prior vault and return the remaining rows."""
    lake = trial.create_trial_lakehouse(spark)
    lake.vault.append(read_table(spark, data_dir, _VAULT_TABLE))
    privacy.erase_from_vault(lake, read_table(spark, data_dir, _REQUESTS_TABLE))
    return lake.vault.read().drop("user_pseudo_id", "_stored_at")


def bronze_identity_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact erased users' PII in both bronze activity tables and return the PII columns of all rows."""
    lake = trial.create_trial_lakehouse(spark)
    requests = read_table(spark, data_dir, _REQUESTS_TABLE)

    def load_and_purge(topic: Topic) -> None:
        lake.bronze(topic).append(read_table(spark, data_dir, topic.name))
        privacy.purge_bronze(lake, topic, requests)

    run_concurrently(
        spark, (partial(load_and_purge, topic) for topic in ACTIVITY_TOPICS)
    )
    return trial.read_topic_tables(lake.bronze, ACTIVITY_TOPICS).select(
        "topic", *MESSAGE_KEY, "ingested_at", *PII_COLUMNS
    )


def dead_letter_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dead letters after redacting the raw payload and PII of those that reference an erased user."""
    lake = trial.create_trial_lakehouse(spark)
    requests = read_table(spark, data_dir, _REQUESTS_TABLE)
    trial.load_into_bronze(
        lake, trial.read_raw_messages(spark, data_dir), ACTIVITY_TOPICS
    )
    run_concurrently(
        spark,
        (
            partial(privacy.purge_dead_letters, lake, topic, requests)
            for topic in ACTIVITY_TOPICS
        ),
    )
    dead_letters = trial.read_topic_tables(lake.dead_letters, ACTIVITY_TOPICS)
    is_erased = col("corrupt_record").isNull()
    return dead_letters.select(
        "topic",
        *MESSAGE_KEY,
        "ingested_at",
        is_erased.alias("erased"),
        "corrupt_record",
    )


def subject_access_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export and return all bronze and vault records for users with a subject access request."""
    vaults = {_VAULT_TABLE: read_table(spark, data_dir, _VAULT_TABLE)}
    bronze = read_topics(spark, data_dir, TOPICS.values())
    records = privacy.get_subject_records(
        read_table(spark, data_dir, _REQUESTS_TABLE), bronze, vaults
    )
    exported = privacy.write_subject_export(
        records, folder or new_shared_path(spark, "subject-export")
    )
    return exported.select("source", *MESSAGE_KEY, "recorded_at", *PII_COLUMNS)


def pseudonym_rotation(
    spark: SparkSession,
    data_dir: str,
    old_salt: str = DEMO_SALT,
    new_salt: str = NEXT_DEMO_SALT,
) -> DataFrame:
    """Rekey the user dimension with a new salt, excluding users the vault cannot or must not re-identify."""
    lake = trial.create_trial_lakehouse(spark)
    dim_user = read_table(spark, data_dir, "dim_user_prior")
    return rotate_table(
        lake.dim_user,
        _load_pseudonym_mapping(spark, data_dir, old_salt, new_salt),
        dim_user,
    ).rekeyed.read()


def masking_anonymity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per masked location and gender, and flag groups below the k-anonymity threshold."""
    return anonymity_audit(read_table(spark, data_dir, PAGE_VIEWS.name))


def _load_pseudonym_mapping(
    spark: SparkSession, data_dir: str, old_salt: str, new_salt: str
) -> DataFrame:
    vault, requests = (
        read_table(spark, data_dir, name) for name in (_VAULT_TABLE, _REQUESTS_TABLE)
    )
    return build_pseudonym_mapping(vault, requests, old_salt, new_salt)

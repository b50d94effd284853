from __future__ import annotations

import os

import pytest

from tests.awkward_archive import write_edge_case_archive
from tunelake.queries.trial import create_trial_lakehouse
from tunelake.session import build_session

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    # Disable the optimising JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    # Skip detailed UI plan descriptions and per-file checksums, which the tests don't use.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.shuffle.partitions": "8",
    # A half-hour UTC offset and a DST transition in March expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("tunelake tests", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def archives(tmp_path_factory) -> dict[str, str]:
    """Return archive directories by name: sample data at three scale factors, plus a small edge-case archive."""
    sample_dirs = {
        scale_factor: os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
        for scale_factor in ("sf0.001", "sf0.01", "sf0.1")
    }
    return {
        **sample_dirs,
        "awkward": write_edge_case_archive(tmp_path_factory.mktemp("awkward")),
    }


@pytest.fixture
def lake(spark):
    return create_trial_lakehouse(spark)

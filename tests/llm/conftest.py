"""Session fixture that forces small tables through the same execution paths as large ones."""

import pytest


@pytest.fixture(scope="session")
def unmerged(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    return session

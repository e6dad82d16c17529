"""Shared fixtures for the Spark session and the test data directories."""

import os

import pytest

from tests.made_up import (
    HANDWRITTEN_RECORDS,
    shift_records,
    generate_adversarial_tables,
    write_data_folder,
)
from tracetide.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables()
    )


@pytest.fixture(scope="session")
def two_week_hostile_dir(tmp_path_factory):
    usage = generate_adversarial_tables()["task_usage"] + shift_records(
        generate_adversarial_tables(seed=1)["task_usage"], 10 * 86_400
    )
    return write_data_folder(tmp_path_factory.mktemp("two_weeks"), task_usage=usage)


@pytest.fixture(scope="session")
def hand_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("hand"), task_usage=HANDWRITTEN_RECORDS
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))

"""Shared fixtures for the Spark session and the raw test data directories."""

import os

import pytest

from martwright.session import build_session
from tests import shop

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # This zone had midnight DST transitions, which expose any reliance on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def market_dir():
    """Return the path to a generated marketplace dataset with a few thousand orders."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory):
    """Write a handcrafted shop dataset consisting mostly of edge cases."""
    return shop.write(tmp_path_factory.mktemp("shop"), shop.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset in which every table is empty."""
    return shop.write(tmp_path_factory.mktemp("empty"), dict.fromkeys(shop.TABLES, []))


@pytest.fixture(scope="session", params=["market", "shop", "empty"])
def data_dir(request):
    """Parametrize a test over the three dataset directories."""
    return request.getfixturevalue(f"{request.param}_dir")

import os
from pathlib import Path

import pytest

from tallyline.session import (
    BLOCK_ROWS_KEY,
    BROADCAST_BYTES_KEY,
    INLINE_SITES_KEY,
    build_session,
    overridden,
)
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small tables dominated by edge cases, ties and hot keys, and return their directory."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, seed=7)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_huge(spark):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    with overridden(
        spark, {BLOCK_ROWS_KEY: 8, BROADCAST_BYTES_KEY: 0, INLINE_SITES_KEY: 1}
    ):
        yield

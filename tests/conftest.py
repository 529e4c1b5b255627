from pathlib import Path

import pytest

from rentmark.session import build_session
from tests import made_up
from tests.support import LARGE_SCALE_CONF, settings


@pytest.fixture(scope="session")
def spark():
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
        },
    )


@pytest.fixture(params=["small", "as_if_huge"])
def either_size(request, spark):
    """Run a test against both the small-table and the large-table code paths."""
    with settings(spark, LARGE_SCALE_CONF if request.param == "as_if_huge" else {}):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Create a data directory of synthetic tables with nulls, ties, duplicates and malformed lines."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")

import pytest

from roomreel.operators.ordered import SLICE_ROWS_SETTING
from roomreel.session import build_session
from roomreel.sources.scratch import cleared_afterwards
from tests import awkward_rows
from tests.support import settings, get_test_data_dir, write_tables


@pytest.fixture(scope="session")
def spark_session():
    return build_session(
        "roomreel tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # The suite runs thousands of very short jobs, so compilation and plan formatting dominate the runtime.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.explainMode": "simple",
            # Results must not depend on the time zone, so use one with a UTC offset and daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )


@pytest.fixture
def spark(spark_session):
    with cleared_afterwards(spark_session):
        yield spark_session


@pytest.fixture(scope="session")
def supplied():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows.TABLES)


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("no_rows"))


@pytest.fixture(params=["whole groups", "sliced groups"])
def any_group_size(request, spark):
    """Run a test twice: with the default slice size, then with one that splits groups of more than a few rows."""
    with settings(
        spark, {SLICE_ROWS_SETTING: 7} if request.param == "sliced groups" else {}
    ):
        yield

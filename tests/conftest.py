import os
from contextlib import ExitStack, contextmanager
from pathlib import Path

import pytest

from cardrisk.models.growing import BinnedRows
from cardrisk.session import build_session, changed_settings
from cardrisk.sources.folders import Folder
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.builders import CLUSTER_LIKE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Provide a function that overrides Spark session config until the end of the test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(changed_settings(spark, conf))


@pytest.fixture
def like_a_cluster(settings):
    settings(CLUSTER_LIKE_CONF)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def stop_before(monkeypatch):
    """Inject and expect a failure just before a job writes a marker file whose path contains a substring."""
    original_mark = Folder.mark

    @contextmanager
    def inject_failure(path_substring):
        def failing_mark(folder, name):
            if path_substring in (folder / name).path:
                raise OSError("stopped for the test")
            original_mark(folder, name)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Folder, "mark", failing_mark)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    """Run a test against both the generated tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def fitting_steps(monkeypatch):
    """Record training steps in order: ``binned`` after binning rows, ``growing`` when boosting starts."""
    steps = []
    original_of = BinnedRows.of
    original_boost = BinnedRows.boost

    def spy_of(*args):
        binned_rows = original_of(*args)
        steps.append("binned")
        return binned_rows

    def spy_boost(*args):
        steps.append("growing")
        return original_boost(*args)

    monkeypatch.setattr(BinnedRows, "of", spy_of)
    monkeypatch.setattr(BinnedRows, "boost", spy_boost)
    return steps

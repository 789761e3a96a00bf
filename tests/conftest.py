import os
import shutil
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from daymark.operators.skew import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from daymark.storage.files import Folder
from daymark.storage.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.support import read_stored_rows, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        # Use a zone far from both UTC and India to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The tests run thousands of tiny jobs, for which start-up cost matters more than peak speed.
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "256")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path of a dataset with enough instruments to evaluate model and search quality."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths on small inputs: split hot keys and disable broadcast joins."""
    settings = {
        HOT_KEY_ROWS_CONF: "1",
        BROADCAST_BYTES_CONF: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def eager_patches(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the thresholds so that small table parts are patched like large ones, for up to half of their rows."""
    monkeypatch.setattr("daymark.storage.tables.LARGE_PART_BYTES", 0)
    monkeypatch.setattr("daymark.storage.patches.LEAST_SPARED_ROWS", 1)
    monkeypatch.setattr("daymark.storage.patches.LEAST_ROWS_PER_KEY", 2)


@pytest.fixture(params=["small", "huge"])
def any_size(request: pytest.FixtureRequest) -> None:
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stop_after_commit(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Return a context manager that crashes a job right after its n-th table commit and blocks further commits."""

    @contextmanager
    def crash_after(max_commits: int) -> Iterator[SimpleNamespace]:
        state = SimpleNamespace(has_happened=False)
        commit_counter = count(1)
        original_publish = Folder.publish_text

        def publish_until_crash(folder: Folder, name: str, text: str) -> None:
            commit_number = next(commit_counter)
            if commit_number <= max_commits:
                original_publish(folder, name, text)
            if commit_number >= max_commits:
                state.has_happened = True
                raise SimulatedCrash

        with monkeypatch.context() as patch, suppress(SimulatedCrash):
            patch.setattr(Folder, "publish_text", publish_until_crash)
            yield state

    return crash_after


@pytest.fixture
def survives_any_stop(
    spark: SparkSession, tmp_path, monkeypatch: pytest.MonkeyPatch
) -> Callable:
    """Return a crash recovery check that runs a job, then reruns it from a snapshot of the state after each commit.

    The given tables must end up identical. Each snapshot is a copy of the warehouse without the later commit files.
    """

    def assert_crash_recovery(
        warehouse: Warehouse, job: Callable[[Warehouse], object], *tables: str
    ) -> None:
        commit_paths = []
        original_publish = Folder.publish_text

        def publish_and_record(folder: Folder, name: str, text: str) -> None:
            commit_paths.append(Path(folder.path, name))
            original_publish(folder, name, text)

        def create_snapshot(commit_number: int) -> Warehouse:
            def list_later_commits(folder: str, _: list[str]) -> list[str]:
                return [
                    path.name
                    for path in commit_paths[commit_number:]
                    if path.parent == Path(folder)
                ]

            return Warehouse(
                spark,
                shutil.copytree(
                    warehouse.root,
                    tmp_path / f"stop-{commit_number}",
                    ignore=list_later_commits,
                ),
            )

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "publish_text", publish_and_record)
            job(warehouse)
        snapshots = [create_snapshot(index + 1) for index in range(len(commit_paths))]
        with ThreadPoolExecutor(4) as pool:
            list(pool.map(job, snapshots))
        for name in tables:
            expected = read_stored_rows(getattr(warehouse, name))
            assert expected, f"the job must leave something in {name}"
            for snapshot in snapshots:
                assert (
                    read_stored_rows(getattr(snapshot, name)) == expected
                ), f"{name} of {snapshot.root}"

    return assert_crash_recovery

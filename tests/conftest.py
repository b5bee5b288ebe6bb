import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.faults import publish_unless_stopped
from tests.support.messy import generate_messy_tables
from tests.support.tables import write_tables
from tillbook.session import build_session
from tillbook.sources.files import Folder

RESULT_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Use a zone with DST to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def messy_rows() -> dict[str, list[dict]]:
    return generate_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy(tmp_path_factory, messy_rows) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_rows)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def set_conf(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(autouse=True)
def stoppable_jobs(monkeypatch) -> None:
    monkeypatch.setattr(Folder, "publish_text", publish_unless_stopped)


@pytest.fixture
def side_by_side(request) -> Callable[[Callable[..., None]], None]:
    """Run all cases of a parametrized test concurrently, reporting each result separately.

    On tables this small, a single query is dominated by planning, which uses only one core.
    """

    def run_concurrently(check: Callable[..., None]) -> None:
        if RESULT_FUTURE_KEY not in request.node.stash:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                for case in cases:
                    case.stash[RESULT_FUTURE_KEY] = pool.submit(
                        check, **case.callspec.params
                    )
        request.node.stash[RESULT_FUTURE_KEY].result()

    return run_concurrently

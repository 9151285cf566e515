import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from registerkit.operators import ordered
from registerkit.session import build_session
from registerkit.sources.store import Store
from tests.random_tables import random_tables, write_tables

pytest.register_assert_rewrite("tests.compare")

DEFAULT_TABLES = "sf0.01,random-1"

# Every example runs Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def sample_folder(name):
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=DEFAULT_TABLES,
        help="what to compare the queries on: subfolders of TEST_DATA_DIR, random-<seed> or empty",
    )
    parser.addoption(
        "--lose-shuffles",
        action="store_true",
        help="also run jobs while shuffle output vanishes",
    )


def pytest_generate_tests(metafunc):
    if "any_tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables", DEFAULT_TABLES).split(",")
        metafunc.parametrize("any_tables", dataset_names, indirect=True, scope="module")


@pytest.fixture(scope="module")
def any_tables(request, tmp_path_factory):
    """Return the path of each dataset selected with ``--tables``."""
    kind, _, seed = request.param.partition("-")
    if kind in ("random", "empty"):
        return write_tables(
            tmp_path_factory.mktemp(kind), random_tables(int(seed)) if seed else {}
        )
    return sample_folder(request.param)


@pytest.fixture(scope="session")
def data_dir():
    """Return the path of a dataset that is large and regular enough for model training."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            # Thousands of tiny jobs run faster without the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
            # Use a non-UTC zone to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Europe/Amsterdam",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def scattered(configure):
    """Disable partition coalescing so that small tables stay distributed like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def easily_hot(monkeypatch, scattered):
    """Lower the hot-key threshold so that small tables contain both hot and regular keys."""
    monkeypatch.setattr(ordered, "HOT_ROWS", 6)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))

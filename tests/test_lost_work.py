"""Jobs return the same result when shuffle output is repeatedly lost, as on executor failure."""

import threading

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.test_queries import QUERIES, REFERENCE_SQL


@pytest.fixture
def losing_shuffles(request, spark, scattered, configure):
    """Unregister all shuffle output repeatedly, backing off so that a job can still finish."""
    if not request.config.getoption("--lose-shuffles", False):
        pytest.skip(
            "interferes with the scheduler of the shared session; see --lose-shuffles"
        )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        delay_seconds = 1.0
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.3

    fault_thread = threading.Thread(target=drop_shuffle_output)
    fault_thread.start()
    yield
    stop_event.set()
    fault_thread.join()


@pytest.mark.parametrize(
    "name", ["geo_towns", "replay_deliveries", "ledger_audit_trail"]
)
def test_lost_shuffle_output_does_not_change_results(
    name, spark, data_dir, losing_shuffles
):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(REFERENCE_SQL[name], data_dir)
    )

"""Helpers for measuring how many rows a query plan shuffles."""

import re

# Disable automatic broadcast joins so that small test tables are planned like large inputs.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def shuffle_row_counts(df):
    """Execute ``df`` and return the row count of each shuffle, to three significant digits."""
    df.toArrow()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    counts = re.findall(r"ShuffleQueryStage.*?rowCount=([\d.E+]+)", plan)
    return [int(float(count)) for count in counts]


def track_shuffles(monkeypatch, module, *function_names):
    """Patch the named functions in ``module`` to record the shuffles of their input DataFrames.

    Return a list that is extended with :func:`shuffle_row_counts` on every call.
    """
    row_counts = []

    def with_tracking(function):
        def wrapper(df, *args, **kwargs):
            row_counts.extend(shuffle_row_counts(df.select("*")))
            return function(df, *args, **kwargs)

        return wrapper

    for name in function_names:
        monkeypatch.setattr(module, name, with_tracking(getattr(module, name)))
    return row_counts

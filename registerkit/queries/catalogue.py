"""List the queries, or run one on a folder of tables."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from registerkit.queries import (
    buildings,
    checks,
    derived,
    duplicates,
    history,
    learned,
    ledger,
    loading,
    lookups,
    streams,
)
from registerkit.session import build_session

Query = Callable[[SparkSession, str], DataFrame]
_MODULES = (
    loading,
    duplicates,
    derived,
    buildings,
    ledger,
    checks,
    lookups,
    history,
    learned,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query, or list all queries with their descriptions if none is given."""
    queries = all_queries()
    parser = ArgumentParser(prog="registerkit.queries", description=__doc__)
    parser.add_argument("name", nargs="?", choices=queries, metavar="name")
    parser.add_argument(
        "data_dir", nargs="?", help="folder with a <name>.parquet per table"
    )
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    args = parser.parse_args(argv)
    if args.name is None:
        for name, query in queries.items():
            print(f"{name}\n    {inspect.getdoc(query).splitlines()[0]}")
    elif args.data_dir is None:
        parser.error("give the folder of the tables")
    elif args.output:
        queries[args.name](build_session(), args.data_dir).write.parquet(args.output)
    else:
        queries[args.name](build_session(), args.data_dir).show()

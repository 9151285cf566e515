"""Run jobs on a store from the command line."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from registerkit import model
from registerkit.jobs import (
    deduplicate,
    deliveries,
    ledger,
    refresh,
    rollback,
    setup,
    snapshots,
)
from registerkit.jobs.address_merge import merge_delivery, store_addresses
from registerkit.jobs.compact import (
    MAX_FOLDERS,
    compact_and_analyze,
    find_unused_folders,
)
from registerkit.jobs.comparison import diff_registers
from registerkit.jobs.declare import declare_tables, get_register_specs
from registerkit.jobs.reclaim import WORN_SHARE, reclaim_space
from registerkit.plans.checks import count_metadata_violations
from registerkit.plans.ledger import build_load_report
from registerkit.plans.statistics import duplicate_report
from registerkit.session import build_session, create_literal_df, scratch_scope
from registerkit.sources.store import Store
from registerkit.sources.tables import TableFolder
from registerkit.streaming.deliveries import stream_archives, stream_deltas

# A command handler that returns an exit code; None means success.
Command = Callable[[Store, Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a delivery ended in Error or a check failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("registerkit").setLevel(logging.INFO)
    store = Store(build_session(), args.store)
    if not store.version and args.run not in (_init, _adopt, _restore, _list_expired):
        parser.error(f"there is no store at {store.root}")
    try:
        with scratch_scope(store.spark):
            return args.run(store, args) or 0
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        parser.error(str(error))


def _init(store: Store, args: Namespace) -> None:
    """Create a store and load the initial full dump into it."""
    options = deliveries.DeliveryOptions(refresh_at=args.as_of)
    deliveries.initial_load(
        store.spark,
        store.root,
        args.dump,
        TableFolder(store.spark, args.areas),
        options,
    )


def _adopt(store: Store, args: Namespace) -> None:
    """Create a store from an existing register and ledger, without copying them."""
    table_names = [*model.REGISTER, *model.AREA_TABLES, model.LEDGER]
    setup.adopt_tables(TableFolder(store.spark, args.tables), store.root, table_names)


def _enable_buildings(store: Store, _: Namespace) -> None:
    """Load and deduplicate buildings in future deliveries instead of rejecting them."""
    declare_tables(store, model.BUILDING_TABLES.values())


def _register_urls(store: Store, args: Namespace) -> None:
    """Register the URLs of new deliveries in the ledger."""
    now = datetime.now(timezone.utc)
    rows = [
        {"change_id": index, "issued_at": now, "update_url": url}
        for index, url in enumerate(args.urls)
    ]
    requests = create_literal_df(store.spark, rows, model.SCHEMAS[model.LEDGER_CHANGES])
    outcomes = ledger.register_urls(store, requests, now).orderBy("change_id")
    outcomes.select("update_url", "outcome", "file_id").show(len(rows), truncate=False)


def _apply_changes(store: Store, args: Namespace) -> None:
    """Apply a change log of updates and deletes to the ledger."""
    ledger.apply_change_log(
        store, _read_input(store, model.LEDGER_CHANGES, args.changes)
    )


def _process(store: Store, args: Namespace) -> int:
    """Process the oldest pending delivery, or all of them: load, deduplicate and refresh."""
    if args.records:
        raw_records = _read_input(store, model.DELTA_RECORDS, args.records)
        source = deliveries.json_source(raw_records, get_register_specs(store))
    else:
        source = deliveries.download_source(store, args.downloads)
    options = deliveries.DeliveryOptions(
        refresh_at=None if args.no_refresh else args.as_of,
        snapshots=args.snapshots,
        strict=args.strict,
        snapshot_base=args.snapshot_base,
        compact=args.compact,
        checksums=args.checksums,
        incremental=args.incremental,
    )
    failed = False
    while outcome := deliveries.process_next_delivery(store, source, options):
        failed |= outcome.error is not None
        if not args.all:
            break
    return int(failed)


def _stream(store: Store, args: Namespace) -> None:
    """Load and deduplicate raw records as their files arrive in a folder."""
    stream = store.spark.readStream.schema(model.SCHEMAS[model.DELTA_RECORDS]).parquet(
        args.records
    )
    stream_deltas(stream, store, every=args.every).awaitTermination()


def _stream_zips(store: Store, args: Namespace) -> None:
    """Load and deduplicate zipped deliveries from Parquet files as they arrive in a folder."""
    reader = store.spark.readStream.schema(model.SCHEMAS[model.DELIVERY_ARCHIVES])
    stream_archives(
        reader.parquet(args.archives), store, every=args.every
    ).awaitTermination()


def _deduplicate(store: Store, args: Namespace) -> None:
    """Archive the duplicates of one delivery, or of the whole register if none is given."""
    if args.delivery is None:
        removed_count = deduplicate.deduplicate_register(store)
    else:
        removed_count = deduplicate.deduplicate_delivery(store, args.delivery)
    print(f"removed {removed_count} duplicates")


def _roll_back(store: Store, args: Namespace) -> None:
    """Roll back the latest delivery."""
    rollback.roll_back_delivery(store, args.delivery)


def _refresh(store: Store, args: Namespace) -> None:
    """Rebuild the given derived tables, or all tables set to refresh automatically."""
    with store.transaction() as pending:
        refresh_numbers = refresh.refresh(pending, args.as_of, args.tables or None)
    for name, refresh_number in refresh_numbers.items():
        print(f"{name}: refresh {refresh_number}")


def _merge_addresses(store: Store, args: Namespace) -> None:
    """Merge a delivery into the incremental address table, or initialize it if none is given."""
    if args.delivery is None:
        store_addresses(store, args.as_of)
    else:
        merge_delivery(store, args.delivery)


def _set_manual(store: Store, args: Namespace) -> None:
    """Set which derived tables are refreshed only when explicitly requested."""
    refresh.register_tables(store, args.tables)


def _snapshot(store: Store, args: Namespace) -> None:
    """Export a snapshot of the whole store."""
    path_parts = args.folder, args.delivery, args.stage
    print(snapshots.snapshot_tables(store, *path_parts, args.base, args.checksums).root)


def _verify(snapshot: Store, _: Namespace) -> int:
    """Verify a snapshot against its checksums; pass the snapshot as the store argument."""
    results = snapshots.verify_snapshot(snapshot).orderBy("table_name").collect()
    for name, expected_rows, found_rows, intact in results:
        print(
            f"{name}: {'intact' if intact else 'DAMAGED'}, {found_rows} of {expected_rows} rows"
        )
    return int(not all(result.intact for result in results))


def _compare(store: Store, args: Namespace) -> None:
    """Count register rows added and removed in a store or snapshot since an earlier snapshot."""
    baseline = Store(store.spark, args.earlier)
    if not baseline.version:
        raise FileNotFoundError(f"there is no complete snapshot at {baseline.root}")
    counts = diff_registers(baseline, store).groupBy("table_name", "change").count()
    for name, change, count in sorted(counts.collect()):
        print(f"{name}: {count} {change}")


def _list_expired(backups: Store, args: Namespace) -> None:
    """List the paths to delete to expire snapshots; pass their folder as the store argument."""
    for path in snapshots.list_expired_paths(backups.spark, backups.root, args.names):
        print(path)


def _restore(store: Store, args: Namespace) -> None:
    """Create a store from a snapshot."""
    snapshots.restore_snapshot(Store(store.spark, args.snapshot), store.root)


def _report(store: Store, args: Namespace) -> None:
    """Show the latest deliveries with their status and duplicate counts."""
    report = build_load_report(store[model.LEDGER], store[model.STATISTICS], args.size)
    report.orderBy("report_rank").show(args.size, truncate=False)


def _check(store: Store, _: Namespace) -> int:
    """Show remaining duplicates in the register and any metadata constraint violations."""
    duplicate_report(store).orderBy("table_name").show(truncate=False)
    violations = count_metadata_violations(store).collect()
    for table_name, rule_name, row_count in violations:
        print(f"{table_name}: {row_count} rows break {rule_name}")
    return int(bool(violations))


def _compact(store: Store, args: Namespace) -> None:
    """Purge deleted rows, merge appended folders, and store the register's column statistics."""
    for name in compact_and_analyze(store, args.max_folders):
        print(f"compacted {name}")


def _reclaim(store: Store, args: Namespace) -> None:
    """Purge deleted rows only from register folders with a high fraction of deletes."""
    for name, count in reclaim_space(store, args.share).items():
        print(f"{name}: dropped {count} removed rows")


def _list_unused(store: Store, args: Namespace) -> None:
    """List the folders that recent versions no longer reference, so that they can be deleted."""
    for folder in find_unused_folders(store, args.keep_versions):
        print(folder)


def _read_input(store: Store, name: str, path: str) -> DataFrame:
    return store.spark.read.schema(model.SCHEMAS[name]).parquet(path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="registerkit", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command, as_of: bool = False) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        sub.add_argument("store", help="the store's folder")
        if as_of:
            as_of_help = "the time at which to derive the tables (default: now)"
            sub.add_argument(
                "--as-of",
                type=datetime.fromisoformat,
                default=datetime.now(),
                help=as_of_help,
            )
        return sub

    sub = add_command("init", _init, as_of=True)
    sub.add_argument("dump", help="folder with a subfolder of files per register table")
    sub.add_argument("areas", help="folder with the two municipality tables")
    add_command("adopt", _adopt).add_argument(
        "tables", help="folder with a <name>.parquet per table"
    )
    add_command("keep-buildings", _enable_buildings)
    add_command("register", _register_urls).add_argument("urls", nargs="+")
    add_command("apply-changes", _apply_changes).add_argument(
        "changes", help="Parquet ledger statements"
    )

    sub = add_command("process", _process, as_of=True)
    source_group = sub.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--records", help="Parquet table of raw JSON records")
    source_group.add_argument(
        "--downloads", help="folder with the zips or dumps that the ledger names"
    )
    sub.add_argument(
        "--all", action="store_true", help="go on until nothing is pending"
    )
    sub.add_argument(
        "--strict", action="store_true", help="refuse a delivery with a bad record"
    )
    sub.add_argument(
        "--compact", action="store_true", help="compact the tables before the refresh"
    )
    sub.add_argument(
        "--no-refresh", action="store_true", help="skip the refresh and its snapshot"
    )
    sub.add_argument(
        "--snapshots", help="folder for the snapshots; none are taken without it"
    )
    sub.add_argument(
        "--snapshot-base", help="an earlier snapshot whose rows are not copied again"
    )
    sub.add_argument(
        "--incremental", action="store_true", help="build on the closest snapshot"
    )
    sub.add_argument(
        "--checksums", action="store_true", help="make the snapshots verifiable"
    )

    sub = add_command("stream", _stream)
    sub.add_argument(
        "records", help="folder in which Parquet files of raw JSON records arrive"
    )
    sub.add_argument(
        "--every", help="keep running and look at this interval, such as '1 hour'"
    )
    sub = add_command("stream-zips", _stream_zips)
    sub.add_argument(
        "archives", help="folder in which Parquet files of whole deliveries arrive"
    )
    sub.add_argument(
        "--every", help="keep running and look at this interval, such as '1 hour'"
    )
    add_command("deduplicate", _deduplicate).add_argument(
        "delivery", type=int, nargs="?"
    )
    add_command("roll-back", _roll_back).add_argument("delivery", type=int)
    add_command("refresh", _refresh, as_of=True).add_argument("tables", nargs="*")
    sub = add_command("merge-addresses", _merge_addresses, as_of=True)
    sub.add_argument("delivery", type=int, nargs="?")
    add_command("set-manual", _set_manual).add_argument("tables", nargs="*")

    sub = add_command("snapshot", _snapshot)
    sub.add_argument("folder")
    sub.add_argument("delivery", type=int)
    sub.add_argument("stage")
    sub.add_argument(
        "--base", help="an earlier snapshot whose rows are not copied again"
    )
    sub.add_argument(
        "--checksums", action="store_true", help="make the snapshot verifiable"
    )
    add_command("verify", _verify)
    add_command("compare", _compare).add_argument(
        "earlier", help="the snapshot to compare with"
    )
    add_command("expire", _list_expired).add_argument(
        "names", nargs="+", help="such as 1002-dups"
    )
    add_command("restore", _restore).add_argument("snapshot")
    add_command("report", _report).add_argument("--size", type=int, default=100)
    add_command("check", _check)
    add_command("compact", _compact).add_argument(
        "--max-folders", type=int, default=MAX_FOLDERS
    )
    sub = add_command("reclaim", _reclaim)
    sub.add_argument(
        "--share", type=float, default=WORN_SHARE, help="what a folder must have lost"
    )
    add_command("unused", _list_unused).add_argument(
        "--keep-versions", type=int, default=10
    )
    return parser

"""The command line: one subcommand per job, and `query` for any report over a folder of tables."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pickrank.jobs import loading, requests, saving, upkeep, volumes
from pickrank.operators.batches import batch_picks
from pickrank.operators.consensus import consensus_lookup, consensus_top_n
from pickrank.operators.requests import FULL_HISTORY
from pickrank.queries import all_queries
from pickrank.session import build_session
from pickrank.sources import tables
from pickrank.sources.inputs import (
    read_files,
    read_saved_site,
    repartition_for_parsing,
    stream_files,
)
from pickrank.sources.store import ConflictError
from pickrank.sources.tables import LIQUIDITY, PICKS
from pickrank.sources.warehouse import Warehouse
from pickrank.streaming import market, pages, portfolios

# Jobs that take the picks of the batches, and jobs that take the batches themselves.
_PICK_WRITERS = {
    "append": saving.append_picks,
    "overwrite": saving.overwrite_picks,
    "replace-months": saving.replace_loaded_months,
    "append-and-rank": upkeep.refresh_top_tens,
    "append-and-restate": upkeep.restate_changes,
}
_BATCH_WRITERS = {
    "upsert": saving.upsert_portfolios,
    "replay": saving.replay_save_calls,
    "validate": saving.validate_portfolios,
}

# Each stream with the input table that it reads.
_STREAMS = {
    "refresh": (pages.stream_refresh, "portfolio_pages"),
    "fetch-health": (pages.stream_fetch_health, "portfolio_pages"),
    "consensus": (portfolios.stream_consensus, "portfolio_batches"),
    "changes": (portfolios.stream_portfolio_changes, "portfolio_batches"),
    "daily-values": (market.stream_daily_traded_value, "stock_trades"),
    "volume-history": (market.stream_liquidity_history, "liquidity_feed"),
}

_TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.Table)
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if its arguments were wrong, it found nothing to load or it was overtaken."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pickrank").setLevel(logging.INFO)
    try:
        result = args.run(build_session(), args)
    except (
        ValueError,
        AnalysisException,
        ConflictError,
        loading.NoPortfoliosError,
    ) as error:
        print(f"pickrank: {error}", file=sys.stderr)
        return 1
    if result is not None and args.out:
        result.write.parquet(args.out)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0


def _read_fetches(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.site:
        return read_saved_site(spark, args.pages, args.site)
    return read_files(spark, args.pages, "portfolio_pages")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the current month's pages and show its top ten."""
    return _run_load(spark, args, loading.refresh_current_month, args.month)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the months that the store lacks and show the current top ten."""
    return _run_load(spark, args, loading.backfill_history, args.start, args.month)


def _run_load(
    spark: SparkSession,
    args: argparse.Namespace,
    job: Callable[..., DataFrame],
    *months: str,
) -> DataFrame:
    def save(outcomes: DataFrame) -> None:
        if args.outcomes:
            outcomes.write.parquet(args.outcomes)

    store = Warehouse(spark, args.store)
    try:
        save(job(store, _read_fetches(spark, args), *months, args.mode))
    except loading.NoPortfoliosError as nothing_loaded:
        save(nothing_loaded.outcomes)
        raise
    return loading.read_published_report(store, args.month)


def _plan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the pages that load requests still have to fetch."""
    asked = read_files(spark, args.requests, "run_requests")
    return loading.plan_fetches(Warehouse(spark, args.store), asked, args.month)


def _requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Serve the load requests that have not been served yet, and show how each ended."""
    asked = read_files(spark, args.requests, "run_requests")
    return requests.run_load_requests(
        Warehouse(spark, args.store), asked, _read_fetches(spark, args), args.month
    )


def _resolve(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the version of each portfolio that most sites show."""
    return saving.resolve_site_conflicts(
        Warehouse(spark, args.store), _read_fetches(spark, args)
    )


def _news(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the portfolios that only news articles report, and show their picks."""
    articles = repartition_for_parsing(
        read_files(spark, args.articles, "article_pages")
    )
    return saving.load_news_picks(Warehouse(spark, args.store), articles)


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a table of the store from existing Parquet files."""
    with Warehouse(spark, args.store).update() as update:
        update.adopt(_TABLES[args.table], args.files)


def _save(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Save batches of extracted portfolios."""
    store = Warehouse(spark, args.store)
    batches = read_files(spark, args.batches, "portfolio_batches")
    if args.how in _BATCH_WRITERS:
        return _BATCH_WRITERS[args.how](store, batches)
    return _PICK_WRITERS[args.how](store, batch_picks(batches))


def _volumes(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Update the tie-break volumes from a feed of figures, or measure them from trades."""
    store = Warehouse(spark, args.store)
    if args.how == "measure":
        return volumes.measure_liquidity(
            store, read_files(spark, args.files, "stock_trades"), args.month
        )
    job = volumes.merge_liquidity if args.how == "merge" else volumes.upsert_liquidity
    return job(store, read_files(spark, args.files, "liquidity_feed"))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove repeated picks and set broken ones aside."""
    upkeep.compact_picks(Warehouse(spark, args.store))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the stored tables of top tens and of changes afresh."""
    store = Warehouse(spark, args.store)
    upkeep.publish_top_tens(store)
    upkeep.publish_changes(store)


def _read(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show or export any stored table."""
    return Warehouse(spark, args.store).read(_TABLES[args.table])


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the paths that the store no longer needs."""
    for path in Warehouse(spark, args.store).unused_paths():
        print(path)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take in the files that have arrived in a folder since the last run."""
    job, table = _STREAMS[args.name]
    month = [args.month] if job is pages.stream_refresh else []
    rows = stream_files(spark, args.folder, table, args.files_per_batch)
    job(Warehouse(spark, args.store), rows, *month, every=args.every).awaitTermination()


def _top(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a month's top ten, or every month's if the month is empty."""
    stored = Warehouse(spark, args.store).latest()
    return consensus_lookup(
        consensus_top_n(stored.read(PICKS), stored.read(LIQUIDITY)), args.month
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over picks, liquidity, ledger, coverage, consensus and changes."""
    Warehouse(spark, args.store).open()
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a folder of input tables, which stays as it is."""
    return all_queries()[args.name](spark, args.data_dir)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pickrank", description="Consensus rankings of broker portfolios."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positional: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        for name in positional:
            added.add_argument(name)
        added.add_argument(
            "--out", help="write the result as Parquet to this new folder"
        )
        added.add_argument(
            "--show", type=int, default=20, help="how many rows to print otherwise"
        )
        added.set_defaults(run=run)
        return added

    def with_month(added: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added.add_argument(
            "--month",
            default=f"{datetime.now(UTC):%Y-%m}",
            help="default: this month, in UTC",
        )
        return added

    refresh, backfill = (
        with_month(command(run, "store", "pages")) for run in (_refresh, _backfill)
    )
    backfill.add_argument("--start", default=FULL_HISTORY, help="all, YYYY or YYYY-MM")
    for load in (refresh, backfill):
        load.add_argument("--mode", choices=["append", "replace"], default="append")
        load.add_argument(
            "--outcomes",
            help="write what became of each site and month to this new folder",
        )
    queue = with_month(command(_requests, "store", "requests", "pages"))
    resolve = command(_resolve, "store", "pages")
    for load in (refresh, backfill, queue, resolve):
        load.add_argument(
            "--site",
            help="read the pages as saved HTML files of the site with this address",
        )
    with_month(command(_plan, "store", "requests"))
    command(_news, "store", "articles")
    command(_adopt, "store", "files").add_argument(
        "table", choices=[PICKS.name, LIQUIDITY.name]
    )
    command(_save, "store", "batches").add_argument(
        "how", choices=[*_PICK_WRITERS, *_BATCH_WRITERS]
    )
    with_month(command(_volumes, "store", "files")).add_argument(
        "how", choices=["merge", "upsert", "measure"]
    )
    command(_compact, "store")
    command(_publish, "store")
    command(_read, "store").add_argument("table", choices=list(_TABLES))
    command(_unused, "store")
    stream = with_month(command(_stream, "store", "folder"))
    stream.add_argument("name", choices=list(_STREAMS))
    stream.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int)
    with_month(command(_top, "store"))
    command(_sql, "store", "statement")
    command(_query, "data_dir").add_argument(
        "name", choices=sorted(all_queries()), metavar="name"
    )
    return parser

"""Run the jobs, streams and queries from a shell or a scheduler.

The exit code is 0 for success and 1 for a failure that may be retried. `collect` gives 2 if a run
was blocked, which a retry would only make worse.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelftide.errors import NoDataError
from shelftide.jobs import (
    collect,
    csv_folders,
    daily,
    history,
    logs,
    pages,
    publish,
    rebuild,
    silence,
    snapshots,
    spreadsheets,
    sweeps,
)
from shelftide.operators import csv_files
from shelftide.operators.sightings import SITE_TEMPLATE
from shelftide.plans import all_queries
from shelftide.session import build_session, checkpoint
from shelftide.sources import folders
from shelftide.sources.filesystem import FileSystem
from shelftide.sources.store import Store
from shelftide.sources.tables import read_table, stream_table
from shelftide.streaming import collection, observations

log = logging.getLogger(__name__)

_ROW_STREAMS = {
    "history": observations.follow_history,
    "price-alerts": observations.follow_price_alerts,
    "market": observations.follow_market,
    "silence": observations.follow_silence,
}

# What `show` can read off the tables that streams append to.
_CURRENT_ROWS = {
    "listing_states": logs.listing_states,
    "live_snapshots": logs.live_snapshots,
}


class Run:
    """One command with its inputs. An input comes from its own option or else from `--tables`."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options

    def _table(self, name: str, option: str) -> DataFrame:
        if self.options.tables is None:
            raise NoDataError(f"this command needs {name}; give {option}")
        return read_table(self.spark, self.options.tables, name)

    def _store(self) -> Store:
        return Store(self.spark, self.options.store)

    def _collected(self) -> DataFrame | None:
        """The raw rows in `--tables`, if it has any."""
        tables = self.options.tables
        given = tables and FileSystem(self.spark, tables).exists(
            f"{tables}/snapshot_rows.parquet"
        )
        return read_table(self.spark, tables, "snapshot_rows") if given else None

    def _rows(self) -> DataFrame:
        return snapshots.all_rows(self._store(), self._collected())

    def _new_rows(self) -> DataFrame:
        return (
            self._table("snapshot_rows", "--tables")
            if self.options.tables
            else self._rows()
        )

    def _csv_files(self) -> DataFrame:
        if self.options.csv:
            return folders.read_data_folders(self.spark, self.options.csv)
        return self._table("snapshot_files", "--csv or --tables")

    def _archive(self) -> DataFrame:
        if self.options.archive:
            return folders.read_page_archive(
                self.spark, self.options.archive, self.options.date
            )
        return self._table("payload_files", "--archive or --tables")

    def _targets(self) -> DataFrame:
        if self.options.targets:
            return folders.read_targets_csv(self.spark, self.options.targets)
        return self._table("targets", "--targets or --tables")

    def _lists(self) -> tuple[DataFrame, DataFrame]:
        if self.options.aliases:
            return self._targets(), folders.read_aliases_csv(
                self.spark, self.options.aliases
            )
        return self._targets(), self._table("brand_aliases", "--aliases or --tables")

    def _allow_list(self) -> DataFrame:
        if self.options.platforms is None and self.options.tables:
            return read_table(self.spark, self.options.tables, "dashboard_platforms")
        if self.options.platforms is None and "dashboard_platforms" in (
            store := self._store()
        ):
            return store.read("dashboard_platforms")
        return folders.build_platform_allowlist(
            self.spark, self.options.platforms or []
        )

    def _emit(self, result: DataFrame) -> None:
        if self.options.to_csv:
            if FileSystem(self.spark, self.options.to_csv).exists(self.options.to_csv):
                raise FileExistsError(f"{self.options.to_csv} exists already")
            spreadsheets.write_csv(
                self.spark, {"rows.csv": result}, self.options.to_csv
            )
        elif self.options.to_parquet:
            result.write.parquet(self.options.to_parquet)
        else:
            result.show(self.options.rows, truncate=60)

    def publish(self) -> None:
        """The daily run: publish the eight tables and the dashboard's report."""
        store = self._store()
        choices = {"as_of": self.options.as_of, "with_csv": self.options.with_csv}
        if self.options.from_history:
            publish.publish_from_history(store, self._allow_list(), **choices)
        elif self.options.csv:
            publish.publish_from_folders(
                store, self._csv_files(), self._allow_list(), **choices
            )
        else:
            daily.publish_store(store, self._collected(), self._allow_list(), **choices)

    def history(self) -> None:
        """Build the stored history from all raw rows."""
        history.rebuild_history(self._store(), self._collected(), self._allow_list())

    def backfill(self) -> None:
        """Store new or late raw rows, and merge them into the stored history."""
        changed = history.backfill(
            self._store(), self._table("snapshot_rows", "--tables"), self._allow_list()
        )
        changed.groupBy("action").count().show()

    def refresh_csv(self) -> None:
        """Build the history and the change log from CSV data folders."""
        csv_folders.refresh_from_folders(
            self._store(), self._csv_files(), self._allow_list()
        )

    def rebuild(self) -> None:
        """Re-parse archived result pages into stored snapshots."""
        sources = self._archive(), *self._lists()
        choices = self.options.date, self.options.site, self.options.reshaped
        if self.options.refresh:
            publishing = self._collected(), self._allow_list(), self.options.as_of
            daily.recover_and_publish(self._store(), *sources, *publishing, *choices)
        else:
            rebuild.rebuild_snapshots(self._store(), *sources, *choices)

    def collect(self) -> int:
        """Store the snapshots of the good runs in a request log; exits with the worst run's code."""
        request_log = self._table("fetch_responses", "--tables")
        if self.options.date:
            request_log = request_log.filter(col("run_date") == self.options.date)
        sources = self._store(), request_log, *self._lists()
        if self.options.refresh:
            publishing = self._collected(), self._allow_list(), self.options.as_of
            outcomes = daily.collect_and_publish(
                *sources, *publishing, self.options.site
            )
        else:
            outcomes = collect.process_runs(*sources, self.options.site)
        worst = outcomes.agg(F.max("exit_code")).first()[0]
        if worst is None:
            raise NoDataError("the request log holds no run")
        outcomes.groupBy("outcome").count().show()
        return worst

    def store_runs(self) -> None:
        """Store raw rows as snapshots; a rerun replaces its day's snapshot."""
        snapshots.store_runs(self._store(), self._new_rows())

    def export_csv(self) -> None:
        """Export the snapshots as a CSV data folder."""
        store = self._store()
        csv_folders.export_snapshots(store, self._rows())
        print(*store.locations("csv_export"))

    def follow(self) -> None:
        """Keep stored tables current from a folder in which files land."""
        kind = self.options.kind
        landing = self.options.landing
        interval = self.options.interval
        if kind == "pages":
            query = collection.stream_archive_snapshots(
                landing, *self._lists(), self._store(), self.options.site, interval
            )
        elif kind == "responses":
            if self.options.archive is None:
                raise NoDataError("following responses needs --archive")
            sources = (
                stream_table(self.spark, landing, "fetch_responses"),
                self.options.archive,
                *self._lists(),
            )
            query = collection.stream_responses_to_archive(
                *sources, self._store(), self.options.site, interval
            )
        elif kind == "walls":
            request_log = stream_table(self.spark, landing, "fetch_responses")
            query = collection.monitor_blocked_responses(
                request_log, self._store(), interval=interval
            )
        elif kind == "listing-states":
            rows = stream_table(self.spark, landing, "snapshot_rows")
            query = observations.follow_listing_states(
                rows, self._store(), interval=interval
            )
        else:
            rows = stream_table(self.spark, landing, "snapshot_rows")
            query = _ROW_STREAMS[kind](
                rows, self._allow_list(), self._store(), interval=interval
            )
        query.awaitTermination()

    def archive(self) -> None:
        """Write a table of result pages into an archive folder, and keep their snapshots."""
        if self.options.archive is None:
            raise NoDataError("archiving needs --archive")
        files = self._table("payload_files", "--tables")
        merger = pages.PageMerger(*self._lists(), self.options.site)
        pages.archive_pages(self._store(), files, self.options.archive, merger)

    def check_silence(self) -> int:
        """Judge the followed platforms even though nothing has landed; exits with 1 if any is silent."""
        still_silent = silence.check_silence(self._store(), self.options.through)
        self._emit(still_silent)
        return 0 if still_silent.isEmpty() else 1

    def plan_sweep(self) -> None:
        """Write a target list with few pages that still finds nearly all listings."""
        store = self._store()
        sweeps.revise_targets(
            store, self._archive(), self._targets(), self.options.keep_pct
        )
        print(*store.locations("target_list"))

    def compact(self) -> None:
        """Drop the superseded rows of the tables that streams append to."""
        logs.compact(self._store())

    def audit(self) -> int:
        """List the files that would get a data folder refused; exits with 1 if there are any."""
        offending = checkpoint(csv_files.offending_files(self._csv_files()))
        self._emit(offending)
        return 0 if offending.isEmpty() else 1

    def query(self) -> None:
        """Run a ready-made query over the input tables."""
        if self.options.tables is None:
            raise NoDataError("a query needs --tables")
        self._emit(
            all_queries()[self.options.name](
                self.spark, self.options.tables, **dict(self.options.set)
            )
        )

    def show(self) -> None:
        """Read a table of a store, locate its report or export, or list what it holds."""
        store, name = self._store(), self.options.table
        if self.options.superseded:
            print(*store.superseded(), sep="\n")
        elif name is None:
            print(*store, sep="\n")
        elif name in _CURRENT_ROWS:
            self._emit(_CURRENT_ROWS[name](store))
        elif store.is_table(name):
            self._emit(store.read(name))
        else:
            print(*store.locations(name))


def _parameter(text: str) -> tuple[str, object]:
    """NAME=VALUE, where the value is an ISO date, a JSON value or else plain text."""
    name, value = text.split("=", 1)
    for read in (date.fromisoformat, json.loads):
        with suppress(ValueError):
            return name, read(value)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument(
        "--tables", metavar="DIR", help="folder of the Parquet input tables"
    )
    inputs.add_argument(
        "--csv", nargs="+", metavar="DIR", help="data folders with raw/*.csv snapshots"
    )
    inputs.add_argument(
        "--archive", metavar="DIR", help="folder of gzipped result pages"
    )
    inputs.add_argument("--targets", metavar="FILE", help="target list as CSV")
    inputs.add_argument("--aliases", metavar="FILE", help="brand alias list as CSV")
    inputs.add_argument(
        "--platforms",
        nargs="*",
        metavar="NAME",
        help="allow-list; empty keeps all platforms",
    )
    inputs.add_argument(
        "--site",
        default=SITE_TEMPLATE,
        help="start of relative links; %%s is the platform",
    )

    store = argparse.ArgumentParser(add_help=False)
    store.add_argument(
        "--store",
        required=True,
        metavar="DIR",
        help="folder that holds the published tables",
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--rows", type=int, default=40, help="how many rows to print")
    output.add_argument(
        "--to-csv", metavar="DIR", help="write all rows to a new folder as CSV instead"
    )
    output.add_argument(
        "--to-parquet",
        metavar="DIR",
        help="write all rows to a new folder as Parquet instead",
    )

    parser = argparse.ArgumentParser(prog="shelftide", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        method: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            method.__name__.replace("_", "-"), parents=parents, help=method.__doc__
        )
        added.set_defaults(method=method)
        return added

    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    dated = argparse.ArgumentParser(add_help=False)
    dated.add_argument(
        "--as-of",
        default=date.today(),
        help="the day to measure staleness on; default: today",
        **day,
    )
    refresh = argparse.ArgumentParser(add_help=False, parents=[dated])
    refresh.add_argument(
        "--refresh", action="store_true", help="then publish all tables and the report"
    )

    publishing = command(Run.publish, inputs, store, dated)
    publishing.add_argument(
        "--with-csv", action="store_true", help="also write each table as one CSV file"
    )
    publishing.add_argument(
        "--from-history",
        action="store_true",
        help="use the history that the store keeps",
    )
    for plain in (
        Run.history,
        Run.backfill,
        Run.refresh_csv,
        Run.store_runs,
        Run.export_csv,
        Run.archive,
    ):
        command(plain, inputs, store)
    command(Run.collect, inputs, store, refresh).add_argument(
        "--date", help="only this day's runs", **day
    )
    rebuilding = command(Run.rebuild, inputs, store, refresh)
    rebuilding.add_argument("--date", help="only this day's pages", **day)
    rebuilding.add_argument(
        "--reshaped",
        action="store_true",
        help="also read titles and prices of reshaped pages",
    )
    following = command(Run.follow, inputs, store)
    following.add_argument(
        "kind", choices=[*_ROW_STREAMS, "listing-states", "pages", "responses", "walls"]
    )
    following.add_argument("landing", help="folder in which the new files land")
    following.add_argument(
        "--interval", help="for example '5 minutes'; without it, stop when up to date"
    )
    checking = command(Run.check_silence, store, output)
    checking.add_argument(
        "--through",
        default=date.today() - timedelta(days=1),
        help="default: yesterday",
        **day,
    )
    planning = command(Run.plan_sweep, inputs, store)
    planning.add_argument(
        "--keep-pct",
        type=float,
        default=95,
        help="the share of the observations to keep",
    )
    planning.set_defaults(date=None)
    command(Run.compact, store)
    command(Run.audit, inputs, output)
    querying = command(Run.query, inputs, output)
    querying.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    querying.add_argument(
        "--set", type=_parameter, action="append", default=[], metavar="NAME=VALUE"
    )
    showing = command(Run.show, store, output)
    showing.add_argument("table", nargs="?")
    showing.add_argument(
        "--superseded",
        action="store_true",
        help="list the folders that are no longer current",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelftide").setLevel(logging.INFO)
    try:
        return options.method(Run(build_session(), options)) or 0
    except NoDataError as error:
        log.error("%s", error)
        return 1

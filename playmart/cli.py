"""Build, load and query a song-play warehouse."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.config import Config, ConfigError, Sources
from playmart.operators.joins import literal_rows
from playmart.plans import (
    dimensions,
    exports,
    inspection,
    load,
    maintenance,
    nightly,
    staging,
)
from playmart.plans.star import StoredStar
from playmart.registry import (
    ANALYSES,
    EVENT_STREAMS,
    FOLDER_STREAMS,
    PREDICTIONS,
    QUERIES,
    REPORTS,
)
from playmart.schema import (
    EVENTS_BY_TRACK,
    LOAD_ERRORS,
    LOADED_TRACKS,
    WAREHOUSE_TABLES,
)
from playmart.session import build_session
from playmart.sources.inventory import source_inventory
from playmart.storage.tables import TableConflict
from playmart.storage.warehouse import Warehouse
from playmart.streaming.runner import event_stream

_COMPACTABLE_TABLES = {
    table.name: table
    for table in (*WAREHOUSE_TABLES, LOAD_ERRORS, EVENTS_BY_TRACK, LOADED_TRACKS)
}


class Commands:
    """One method per command. Its docstring is the command's help, and what it returns is shown or saved."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self._spark = spark
        self._options = options

    def rebuild(self) -> DataFrame:
        """Drop the two staging and five star tables with their rows, and create them again, empty."""
        warehouse = self._warehouse()
        load.rebuild(warehouse)
        return inspection.describe(warehouse)

    def load(self) -> DataFrame:
        """Append both JSON folders to staging and all of staging to the star tables, or finish a stopped load."""
        warehouse = self._warehouse()
        sources = self._sources()
        if self._options.archived_songs:
            deliveries = [
                sources.log_delivery(self._spark),
                exports.archived_songs(warehouse),
            ]
            return inspection.load_growth(
                warehouse,
                load.load_deliveries(warehouse, deliveries, self._options.strict),
            )
        return inspection.load_growth(
            warehouse, load.load(warehouse, sources, self._options.strict)
        )

    def insert(self) -> DataFrame:
        """Append what all of staging gives to the five star tables, without reading a source file."""
        warehouse = self._warehouse()
        return inspection.load_growth(warehouse, load.fill_star(warehouse))

    def derive(self) -> None:
        """Fill the derived tables that 'deliver' maintains from the seven tables, once after a full load."""
        nightly.build_derived_tables(self._warehouse(), staging.new_load_id())

    def deliver(self) -> DataFrame:
        """Add a delivery without repeating stored star rows, and update the derived tables. Safe to retry."""
        warehouse = self._warehouse()
        sources = self._sources()
        name = self._options.name
        nightly.apply_delivery(
            warehouse,
            sources.log_delivery(self._spark),
            sources.song_delivery(self._spark),
            name,
        )
        return nightly.delivery_growth(warehouse, name)

    def stage_logs(self) -> DataFrame:
        """Append log files to staging_events only, and show what each file gave."""
        log = self._sources().log_delivery(self._spark)
        if self._options.by_file:
            return staging.stage_clean_files(self._warehouse(), log)
        return staging.stage_with_manifest(
            self._warehouse(), log, strict=self._options.strict
        )

    def stage_songs(self) -> None:
        """Append song files to staging_songs only."""
        staging.stage(
            self._warehouse(),
            [self._sources().song_delivery(self._spark)],
            strict=self._options.strict,
        )

    def compact(self) -> None:
        """Merge the loads of tables into few large files, and name the replaced folders that are left to delete."""
        maintenance.compact(
            self._warehouse(),
            [
                _COMPACTABLE_TABLES[name]
                for name in self._options.table or _COMPACTABLE_TABLES
            ],
        )
        self.leftovers()

    def withdraw(self) -> DataFrame:
        """Take log files back out of staging and the star tables, and count the rows that remain."""
        warehouse = self._warehouse()
        files = list(zip(self._options.log_files))
        maintenance.withdraw_log_files(
            warehouse, literal_rows(self._spark, files, ["file_path"])
        )
        return inspection.row_counts(warehouse)

    def anonymise(self) -> None:
        """Erase users' personal data but keep their plays. Delete the folders that this names to complete it."""
        maintenance.anonymise_users(
            self._warehouse(), self._spark.read.parquet(self._options.users)
        )
        self.leftovers()

    def leftovers(self) -> None:
        """Name the folders of replaced and unfinished loads, one per line. No table needs them."""
        for folder in self._warehouse().leftovers():
            print(folder)

    def users(self) -> DataFrame:
        """Show each user's current name and level, with the latest changes from 'stream users'."""
        return dimensions.current_users(self._warehouse())

    def trial(self) -> DataFrame:
        """Rehearse the whole load on one log file and one song file, in a temporary warehouse."""
        warehouse = Warehouse.temporary(self._spark)
        return load.trial_load(
            warehouse, self._sources(), self._options.log_file, self._options.song_file
        )

    def sources(self) -> DataFrame:
        """List the files that a load would read."""
        sources = self._sources()
        return source_inventory(self._spark, sources.logs, sources.songs)

    def archive_songs(self) -> None:
        """Pack the song files into a few large ones, for 'load --archived-songs'."""
        exports.archive_songs(self._warehouse(), self._sources().songs)

    def preview(self) -> DataFrame:
        """Show some rows of each of the seven tables."""
        return inspection.preview(
            self._warehouse(), None if self._options.all else self._options.limit
        )

    def status(self) -> DataFrame:
        """Count the rows and the distinct rows of the seven tables."""
        return inspection.load_status(self._warehouse())

    def errors(self) -> DataFrame:
        """Show the records that loads have refused, or the files that 'stage-logs --by-file' still lacks."""
        warehouse = self._warehouse()
        return (
            staging.files_to_retry(warehouse)
            if self._options.files
            else warehouse.table(LOAD_ERRORS).read()
        )

    def export(self) -> None:
        """Write the plays with their attributes to plays_wide, by year and month, and name its folder."""
        warehouse = self._warehouse()
        exports.export_plays(warehouse, StoredStar(warehouse))
        print(warehouse.partitioned(exports.PLAYS_WIDE).data_folder)

    def report(self) -> DataFrame:
        """Run a report or a check on the stored tables."""
        return REPORTS[self._options.name](StoredStar(self._warehouse()))

    def analyse(self) -> DataFrame:
        """Run an analysis, an estimate or a model on the staged events."""
        return ANALYSES[self._options.name](StoredStar(self._warehouse()).events)

    def predict(self) -> DataFrame:
        """Learn from the staged events before a day, and predict what follows."""
        return PREDICTIONS[self._options.name](
            StoredStar(self._warehouse()).events, self._options.cutoff
        )

    def sql(self) -> DataFrame:
        """Run a Spark SQL statement in which the seven tables go by their names."""
        return inspection.run_sql(self._warehouse(), self._options.statement)

    def watch(self) -> None:
        """Load the JSON folders continuously, each file once."""
        options = self._options
        job = FOLDER_STREAMS[options.name]
        job(
            self._warehouse(),
            self._sources(),
            options.interval,
            options.files_per_batch,
        ).awaitTermination()

    def stream(self) -> None:
        """Keep a live table up to date from a folder into which decoded events land as Parquet."""
        options = self._options
        events = event_stream(self._spark, options.events, options.files_per_batch)
        EVENT_STREAMS[options.name](
            self._warehouse(), events, interval=options.interval
        ).awaitTermination()

    def query(self) -> DataFrame:
        """Run a job, check, report or model on a dataset folder, without a warehouse."""
        return QUERIES[self._options.name](self._spark, self._options.data)

    def _warehouse(self) -> Warehouse:
        return Config(self._spark, self._options.config).warehouse()

    def _sources(self) -> Sources:
        sources = Config(self._spark, self._options.config).sources()
        if self._options.log_prefix is not None:
            sources = replace(
                sources, logs=sources.logs.with_prefix(self._options.log_prefix)
            )
        if self._options.song_prefix is not None:
            sources = replace(
                sources, songs=sources.songs.with_prefix(self._options.song_prefix)
            )
        return sources


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playmart", description=__doc__)
    parser.add_argument(
        "--config",
        default="playmart.ini",
        help="configuration file (default: %(default)s)",
    )
    parser.add_argument(
        "--master", help="Spark master; by default the choice is left to spark-submit"
    )
    parser.add_argument(
        "--output",
        help="save the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--show", type=int, default=100, help="rows to show (default: %(default)s)"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(method: Callable, reads_sources: bool = False) -> argparse.ArgumentParser:
        name = method.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        command.set_defaults(run=method)
        if reads_sources:
            command.add_argument(
                "--log-prefix", help="read the log files under this prefix instead"
            )
            command.add_argument(
                "--song-prefix", help="read the song files under this prefix instead"
            )
        return command

    add(Commands.rebuild)
    full_load = add(Commands.load, reads_sources=True)
    full_load.add_argument(
        "--archived-songs", action="store_true", help="read songs from the archive"
    )
    add(Commands.insert)
    add(Commands.derive)
    add(Commands.deliver, reads_sources=True).add_argument(
        "name", help="a name for this delivery, such as its date"
    )
    log_policy = add(
        Commands.stage_logs, reads_sources=True
    ).add_mutually_exclusive_group()
    log_policy.add_argument(
        "--by-file",
        action="store_true",
        help="keep out the files that have a bad record",
    )
    for command in (
        full_load,
        log_policy,
        add(Commands.stage_songs, reads_sources=True),
    ):
        command.add_argument(
            "--strict",
            action="store_true",
            help="fail, adding nothing, if any record is bad",
        )
    add(Commands.compact).add_argument(
        "--table", action="append", choices=_COMPACTABLE_TABLES, help="default: all"
    )
    add(Commands.withdraw).add_argument(
        "log_files", nargs="+", help="paths relative to the log root"
    )
    add(Commands.anonymise).add_argument(
        "users", help="a Parquet table with a user_id column"
    )
    add(Commands.leftovers)
    add(Commands.users)
    trial = add(Commands.trial, reads_sources=True)
    trial.add_argument("log_file", help="path relative to the log root")
    trial.add_argument("song_file", help="path relative to the song root")
    add(Commands.sources, reads_sources=True)
    add(Commands.archive_songs, reads_sources=True)
    preview = add(Commands.preview)
    preview.add_argument(
        "--limit", type=int, default=10, help="rows per table (default: %(default)s)"
    )
    preview.add_argument("--all", action="store_true", help="no limit")
    add(Commands.status)
    add(Commands.errors).add_argument(
        "--files", action="store_true", help="list files instead of records"
    )
    add(Commands.export)
    _add_job_argument(add(Commands.report), REPORTS)
    _add_job_argument(add(Commands.analyse), ANALYSES)
    predict = _add_job_argument(add(Commands.predict), PREDICTIONS)
    predict.add_argument(
        "cutoff",
        type=date.fromisoformat,
        help="the first day not to learn from, as yyyy-mm-dd",
    )
    add(Commands.sql).add_argument("statement")
    watch = _add_job_argument(add(Commands.watch, reads_sources=True), FOLDER_STREAMS)
    stream = _add_job_argument(add(Commands.stream), EVENT_STREAMS)
    stream.add_argument("events", help="the folder to watch")
    for command in (watch, stream):
        command.add_argument(
            "--interval",
            help="keep running, with a batch this often, such as '5 minutes'",
        )
        command.add_argument(
            "--files-per-batch", type=int, help="the most files to take into one batch"
        )
    _add_job_argument(add(Commands.query), QUERIES).add_argument(
        "data", help="the dataset folder"
    )
    return parser


def _add_job_argument(
    command: argparse.ArgumentParser, jobs: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    """Let a command take the name of one of these jobs, and say in its help what each of them does."""
    command.add_argument(
        "name", choices=list(jobs), metavar="NAME", help="one of the names below"
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    return command


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    try:
        result = options.run(Commands(spark or build_session(options.master), options))
    except (
        ConfigError,
        TableConflict,
        load.UnfinishedLoad,
        staging.BadRecordError,
    ) as error:
        print(f"playmart: {error}", file=sys.stderr)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.show, truncate=False)
    return 0

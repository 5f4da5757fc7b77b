"""The warehouse: catalog tables in one database, loaded and built as Spark jobs.

Tables are managed Parquet tables of a Spark database, so their data lives
under the database location (by default inside ``spark.sql.warehouse.dir``)
and ``DROP TABLE`` is Spark removing its own managed data.

Writes append, as reruns of the original jobs do: a failed append leaves the
table as it was, because Spark commits a write's files only when every task
succeeded. Constraint checks run inside the writing query
(:func:`encore.operators.constraints.enforce`). Only one writer may append to
a table at a time: the fact ids continue from the stored maximum.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.constraints import enforce
from encore.plans import answers, catalog, delivery, star, users
from encore.plans.listening import daily_totals
from encore.schemas import EVENT_COLUMNS, LOGDATA, SONGS, STAR_TABLES, TABLES, ddl
from encore.session import dynamic_partition_overwrite, few_listing_tasks, materialize
from encore.sources import files, loaders, repairs
from encore.sources.json_records import accepted, parse_records
from encore.sources.tables import listen_log, read_table, staged_events, staged_songs

QUARANTINE_EVENTS = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("raw_line", T.StringType()),
])
QUARANTINE_SONGS = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("raw_content", T.StringType()),
])
# Events loaded file by file keep the file they came from; the data commit is also the load record.
LOGDATA_BY_FILE = T.StructType([T.StructField("file_path", T.StringType()), *LOGDATA.fields])
LOADED_FILES = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("loaded_rows", T.LongType())])


#: Commits in which a run loads its new event files at most.
MOST_BATCHES = 16


class BuildError(RuntimeError):
    """A star table build failed; the message names the table."""


class Warehouse:
    """The seven warehouse tables (and quarantine tables) of one Spark database."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None, check_widths: bool = False):
        self.spark = spark
        self.database = database
        self.check_widths = check_widths
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")

    @classmethod
    def scratch(cls, spark: SparkSession, location: str | None = None, **kw) -> "Warehouse":
        """A new, uniquely named database (under ``location`` if given)."""
        name = "encore_" + uuid.uuid4().hex[:12]
        return cls(spark, name, f"{location.rstrip('/')}/{name}.db" if location else None, **kw)

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    # Catalog operations.

    def drop(self, tables=tuple(TABLES)) -> DataFrame:
        """Drop tables if they exist; returns (table, existed)."""
        rows = []
        for t in tables:
            existed = self.spark.catalog.tableExists(f"{self.database}.{t}")
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(t)}")
            rows.append((t, existed))
        return self.spark.createDataFrame(rows, "table string, existed boolean")

    def create(self, tables: dict[str, T.StructType] | None = None) -> DataFrame:
        """Create empty typed tables if missing; returns (table, position, column, type)."""
        tables = tables or TABLES
        rows = []
        for t, schema in tables.items():
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(t)} ({ddl(schema)}) USING parquet")
            rows += [(t, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
        return self.spark.createDataFrame(rows, "table string, position int, column string, type string")

    def reset(self) -> None:
        self.drop()
        self.create()

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def insert(self, table: str, df: DataFrame, schema: T.StructType | None = None) -> None:
        """Append rows after checking constraints in the same query."""
        enforce(df, schema or TABLES[table], table, check_widths=self.check_widths).write.insertInto(self.name(table))

    def append(self, table: str, df: DataFrame, schema: T.StructType | None = None) -> int:
        """Append rows as :meth:`insert` does; returns the rows written."""
        # Row counts of a Parquet table come from file footers, so before/after counts are cheap;
        # they are exact because only one writer appends at a time.
        before = self.table(table).count()
        self.insert(table, df, schema)
        return self.table(table).count() - before

    def counts(self, tables=tuple(TABLES)) -> DataFrame:
        return answers.table_counts({t: self.table(t) for t in tables})

    # Loading.

    @contextmanager
    def _landing(self, parsed: DataFrame) -> Iterator[DataFrame]:
        """Parsed records, written once to a table of their own for the duration of a ``with`` block.

        The staging and quarantine writes and the counts then read typed rows
        instead of parsing the files again.
        """
        name = "_landing_" + uuid.uuid4().hex[:12]
        slim = parsed.withColumn("raw_text", F.when(F.col("reason").isNotNull(), F.col("raw_text")))
        slim.write.format("parquet").saveAsTable(self.name(name))
        try:
            yield self.table(name)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(name)}")

    def load_events(self, root: str, jsonpaths: list[str], prefix: str = "log_data") -> tuple[int, int]:
        """Load the event lines of all files under ``root/prefix*`` into staging; returns accepted and refused lines.

        Refused lines go to quarantine with their file, line number and reason.
        The files are read once; only refused lines need their numbers.
        """
        loaders.check_paths(jsonpaths, LOGDATA)
        lines = files.read_raw_lines(self.spark, root, prefix)
        # Empty lines count for the numbers of those after them, and are neither accepted nor refused.
        parsed = parse_records(lines, "line", LOGDATA, jsonpaths, keep=["file_path", "split_start", "line_id"])
        with self._landing(parsed) as landed:
            return self._stage_events(landed, files.line_numbers(landed.where("reason is not null and raw_text != ''"), landed))

    def load_event_lines(self, lines: DataFrame, jsonpaths: list[str]) -> tuple[int, int]:
        """Load event lines (file_path, line_no, line) as :meth:`load_events` does."""
        with self._landing(loaders.parse_event_lines(lines.select("file_path", "line_no", "line"), jsonpaths)) as landed:
            return self._stage_events(landed, landed.where("reason is not null"))

    def _stage_events(self, parsed: DataFrame, refused: DataFrame) -> tuple[int, int]:
        self.create({"quarantine_events": QUARANTINE_EVENTS})
        quarantined = refused.select("file_path", "line_no", "reason", F.col("raw_text").alias("raw_line"))
        return self.append("logdata", accepted(parsed, LOGDATA)), self.append("quarantine_events", quarantined, QUARANTINE_EVENTS)

    def load_songs(self, root: str, prefix: str = "song_data") -> tuple[int, int]:
        """Load all song files under ``root/prefix*`` into staging; returns accepted and refused files.

        Refused files go to quarantine with their path and reason.
        """
        self.create({"quarantine_songs": QUARANTINE_SONGS})
        with self._landing(loaders.parse_song_files(files.read_whole_files(self.spark, root, prefix))) as landed:
            quarantined = landed.where("reason is not null").select("file_path", "reason", F.col("raw_text").alias("raw_content"))
            songs = landed.where("reason is null").select(*SONGS.names, F.col("file_path").alias("source_file"))
            return self.append("songs", songs), self.append("quarantine_songs", quarantined, QUARANTINE_SONGS)

    def load_staging(self, root: str, jsonpaths: list[str], log_prefix: str = "log_data",
                     song_prefix: str = "song_data") -> DataFrame:
        """Load event lines and song files under ``root`` into staging, quarantining refused records.

        Returns (table_name, loaded_rows, rejected_records).
        """
        events, songs = self.load_events(root, jsonpaths, log_prefix), self.load_songs(root, song_prefix)
        return self.spark.createDataFrame([("logdata", *events), ("songs", *songs)],
                                          "table_name string, loaded_rows bigint, rejected_records bigint")

    def replay_quarantine(self, jsonpaths: list[str]) -> DataFrame:
        """Load quarantined event lines again by relaxed rules (:mod:`encore.sources.repairs`); returns the records loaded.

        They are appended to staging, and quarantine keeps only records that stay
        refused, each as a line of its own. All outcomes are written down first,
        with the staging table's size. So after a stop the next run sees whether
        they were appended, and finishes; a second run loads nothing twice.
        """
        found = [x.name for x in self.spark.catalog.listTables(self.database, "_replay_*") if not x.isTemporary]
        if not found:
            outcome = repairs.replayed(self.table("quarantine_events"), jsonpaths)
            found = ["_replay_" + uuid.uuid4().hex[:12]]
            before = self.table("logdata").count()
            outcome.withColumn("rows_before", F.lit(before).cast("bigint")).write.format("parquet").saveAsTable(self.name(found[0]))
        outcome = self.table(found[0])
        loaded = materialize(outcome.where("reason is null").select("file_path", "line_no", "record_no", *EVENT_COLUMNS))
        before = outcome.agg(F.max("rows_before")).first()[0]
        if before is not None and self.table("logdata").count() == before:
            self.append("logdata", loaded)
        refused = outcome.where("reason is not null").select("file_path", "line_no", "reason", F.col("raw_text").alias("raw_line"))
        refused.write.mode("overwrite").insertInto(self.name("quarantine_events"))
        self.spark.sql(f"DROP TABLE {self.name(found[0])}")
        return loaded

    def store_plan_periods(self, log: DataFrame) -> DataFrame:
        """Add the plan periods of every delivery day in ``log`` to the stored history; returns the whole history.

        A day delivered again takes the place of its old periods.
        """
        periods = users.plan_periods(log)
        columns = [x for x in periods.columns if x != "delivery_day"]
        if not self.spark.catalog.tableExists(f"{self.database}.plan_periods"):
            periods.limit(0).select(*columns, "delivery_day").write.format("parquet").partitionBy("delivery_day").saveAsTable(self.name("plan_periods"))
        with dynamic_partition_overwrite(self.spark):
            periods.select(*columns, "delivery_day").write.mode("overwrite").insertInto(self.name("plan_periods"))
        return self.table("plan_periods")

    def append_staging(self, events: DataFrame, songs: DataFrame) -> None:
        """Append already typed rows to the two staging tables."""
        self.append("logdata", events.select(*EVENT_COLUMNS))
        self.append("songs", songs.select(*[f.name for f in SONGS.fields]))

    # Building.

    def max_songplay_id(self) -> int:
        v = self.table("songplays").agg(F.max("sp_songplay_id")).first()[0]
        return int(v or 0)

    def build_star(self) -> DataFrame:
        """Append the fact and four dimensions built from all of staging; returns (table_name, rows_written).

        Stops at the first failed build with :class:`BuildError` naming the table;
        tables already written stay.
        """
        events, songs = self.table("logdata"), self.table("songs")
        builds = {
            "songplays": lambda: star.songplays(events, songs, start=self.max_songplay_id()),
            "users": lambda: star.users(events),
            "song": lambda: star.song(songs),
            "artist": lambda: star.artist(songs),
            "time": lambda: star.time(events),
        }
        written = []
        for t in STAR_TABLES:
            try:
                written.append((t, self.append(t, builds[t]())))
            except Exception as e:
                raise BuildError(f"building table {t} failed: {e}") from e
        return self.spark.createDataFrame(written, "table_name string, rows_written bigint")

    def answers(self) -> DataFrame:
        """The four questions over the stored tables: (question, position, answer)."""
        return answers.answers(self.table("songplays"), self.table("song"), self.table("artist"), self.table("time"))

    def full_refresh(self, root: str, jsonpaths: list[str]) -> DataFrame:
        """Drop and recreate the tables, load staging from ``root``, build the star and answer the questions."""
        self.drop()
        self.drop(("quarantine_events", "quarantine_songs"))
        self.create()
        self.load_staging(root, jsonpaths)
        self.build_star()
        return self.answers()

    # Incremental jobs.

    def load_new_event_files(self, root: str, jsonpaths: list[str], prefix: str = "log_data",
                             files_per_batch: int = 50, max_batches: int | None = None) -> int:
        """Load event files not loaded before, a batch of files per commit; returns batches committed.

        Each batch appends its accepted rows, tagged with their file, in one
        write: a file's rows become visible all at once or not at all, and the
        committed rows are themselves the record that the file is done. Files
        that give no rows are recorded separately after the commit; loading
        such a file again adds nothing, so a stop between the two is harmless.

        A batch has ``files_per_batch`` files, or more where these would make over
        :data:`MOST_BATCHES` batches: each costs some seconds whatever it holds.
        """
        loaders.check_paths(jsonpaths, LOGDATA)
        self.create({"logdata_by_file": LOGDATA_BY_FILE, "loaded_files": LOADED_FILES})
        listed = files.list_files(self.spark, root, prefix)
        done = self.table("logdata_by_file").select("file_path").distinct().unionByName(
            self.table("loaded_files").select("file_path"))
        todo = sorted(r[0] for r in listed.join(done, "file_path", "left_anti").collect())
        files_per_batch = max(files_per_batch, ceil(len(todo) / MOST_BATCHES))
        batches = 0
        for i in range(0, len(todo), files_per_batch):
            if max_batches is not None and batches >= max_batches:
                break
            chunk = todo[i:i + files_per_batch]
            with few_listing_tasks(self.spark):
                lines = files.read_raw_lines(self.spark, root, prefix, only=chunk)
            parsed = loaders.parse_event_lines(lines, jsonpaths)
            rows = parsed.where(F.col("reason").isNull()).select("file_path", *EVENT_COLUMNS)
            self.append("logdata_by_file", rows, LOGDATA_BY_FILE)
            empty = self.spark.createDataFrame([(c,) for c in chunk], "file_path string").join(
                self.table("logdata_by_file").select("file_path").distinct(), "file_path", "left_anti")
            self.append("loaded_files", empty.select("file_path", F.lit(0).cast("bigint").alias("loaded_rows")), LOADED_FILES)
            batches += 1
        return batches

    def rows_per_loaded_file(self) -> DataFrame:
        """(file_path, loaded_rows) for every file recorded as loaded."""
        per = self.table("logdata_by_file").groupBy("file_path").agg(F.count(F.lit(1)).alias("loaded_rows"))
        zero = self.table("loaded_files").join(per.select("file_path"), "file_path", "left_anti")
        return per.unionByName(zero.select("file_path", "loaded_rows"))

    def export_songplays_by_day(self, songplays: DataFrame, path: str) -> DataFrame:
        """Write fact rows to one Parquet folder per play date, replacing only the dates written.

        Returns (day, rows) read back from the written folders of those dates.
        """
        dated = songplays.withColumn("day", F.to_date("sp_start_time"))
        with dynamic_partition_overwrite(self.spark):
            dated.write.mode("overwrite").partitionBy("day").parquet(path)
        days = dated.select("day").distinct()
        back = self.spark.read.parquet(path).join(days, "day", "left_semi")
        return back.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))

    def merge_users(self, day_rows: DataFrame, table: str = "users_current") -> None:
        """Merge one delivery of events into the keyed current-user table.

        New users are inserted; for known users the first and last times widen
        and the profile follows whichever event is latest by (ts, sessionId,
        itemInSession), so a late row older than the stored latest event
        changes no profile field.

        The merged rows are written as a new version of the table, which counts
        once Spark has put it into the catalog; only then the older ones are
        dropped. So a stop at any moment leaves a complete version, and merging
        the same delivery again changes nothing.
        """
        versions = self._versions(table)
        incoming = current_users_with_key(day_rows)
        both = self.table(versions[-1]).unionByName(incoming) if versions else incoming
        merged = both.groupBy("user_id").agg(
            F.max("_latest").alias("_latest"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
        number = int(versions[-1].split("_v")[-1].split("_")[0]) + 1 if versions else 1
        merged.write.format("parquet").saveAsTable(self.name(f"{table}_v{number:09d}_{uuid.uuid4().hex[:8]}"))
        for old in versions:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(old)}")

    def _versions(self, table: str) -> list[str]:
        """Stored versions of a table, oldest first."""
        found = self.spark.catalog.listTables(self.database, f"{table}_v*")
        return sorted(x.name for x in found if not x.isTemporary)

    def current_users(self, table: str = "users_current") -> DataFrame:
        t = self.table(self._versions(table)[-1])
        return t.select("user_id", F.col("_latest.firstName").alias("first_name"), F.col("_latest.lastName").alias("last_name"),
                        F.col("_latest.gender").alias("gender"), F.col("_latest.level").alias("level"), "first_ts", "last_ts")

    def processed_files(self, table: str = "daily_plays_files") -> set[str]:
        """Delivered files already folded into the daily play table (one name per file)."""
        if not self.spark.catalog.tableExists(f"{self.database}.{table}"):
            return set()
        return {r[0] for r in self.table(table).select("source_file").distinct().collect()}

    def fold_files_into_daily_plays(self, log: DataFrame, files_per_batch: int = 16, table: str = "daily_plays_files") -> int:
        """Fold not yet processed delivered files into the daily table, a batch of files at a time, in name order.

        After each batch the batch's file names are recorded; a restart skips
        them. A stop between the update and the record only repeats that batch,
        which changes nothing, since repeated plays are counted once.
        """
        self.create({table: T.StructType([T.StructField("source_file", T.StringType())])})
        done = self.processed_files(table)
        names = sorted(r[0] for r in log.select("source_file").distinct().collect() if r[0] not in done)
        for i in range(0, len(names), files_per_batch):
            chunk = names[i:i + files_per_batch]
            self.update_daily_plays(log.where(F.col("source_file").isin(chunk)))
            self.spark.createDataFrame([(c,) for c in chunk], "source_file string").write.insertInto(self.name(table))
        return len(names)

    def update_daily_plays(self, batch: DataFrame) -> None:
        """Fold one batch of delivered rows into the stored daily play table.

        Distinct plays are kept in a day-partitioned table, with the columns that
        the daily rows need and a digest of the whole event to know it again; the
        batch's new plays are appended there, and the daily rows of exactly the
        days the batch touches are recomputed from it (partition pruning) and
        replace those days' partitions (dynamic partition overwrite).
        """
        from encore.functions.time import utc_date
        from encore.plans.events import PLAY_PAGE, event_digest

        plays = batch.where(F.col("page") == PLAY_PAGE).select(
            "ts", "userId", "level", "length", event_digest().alias("event"), utc_date("ts").alias("day")).distinct()
        store = "daily_play_events"
        if not self.spark.catalog.tableExists(f"{self.database}.{store}"):
            plays.limit(0).write.format("parquet").partitionBy("day").saveAsTable(self.name(store))
        # Written first: the batch is then read once, and the store must not be read by the query that appends to it.
        staged = self.name("_new_daily_play_events")
        self.spark.sql(f"DROP TABLE IF EXISTS {staged}")
        plays.write.format("parquet").saveAsTable(staged)
        plays = self.spark.table(staged)
        days = [r[0] for r in plays.select("day").distinct().collect()]
        if not days:
            return
        known = self.table(store).where(F.col("day").isin(days)).select("event")
        materialize(plays.join(known, "event", "left_anti")).select(*plays.columns).write.insertInto(self.name(store))
        fresh = daily_totals(self.table(store).where(F.col("day").isin(days)))
        daily = "daily_plays"
        if not self.spark.catalog.tableExists(f"{self.database}.{daily}"):
            fresh.limit(0).select("plays", "listeners", "paid_plays", "listening_seconds", "day").write.format(
                "parquet").partitionBy("day").saveAsTable(self.name(daily))
        with dynamic_partition_overwrite(self.spark):
            fresh.select("plays", "listeners", "paid_plays", "listening_seconds", "day").write.mode("overwrite").insertInto(
                self.name(daily))


def current_users_with_key(rows: DataFrame) -> DataFrame:
    """Per user in ``rows``: the latest event's key and profile as one struct, and first and last ts."""
    from encore.plans.events import known_user_events

    ev = known_user_events(rows).where(F.col("user_id").isNotNull())
    latest = F.struct("ts", "sessionId", "itemInSession", "firstName", "lastName", "gender", "level")
    return ev.groupBy("user_id").agg(F.max(latest).alias("_latest"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))



# Runners over a data folder; each works in a new database of its own.

def run_build_star(spark: SparkSession, root: str) -> DataFrame:
    """Stage the delivered event log and catalog records, then build the star: (table_name, rows_written)."""
    wh = Warehouse.scratch(spark)
    wh.create()
    wh.append_staging(staged_events(spark, root), staged_songs(spark, root))
    return wh.build_star()


def stored(df: DataFrame, table: str, schema: T.StructType | None = None, check_widths: bool = False) -> DataFrame:
    """``df`` written as a table of a new database, its constraints checked, and read back."""
    wh = Warehouse.scratch(df.sparkSession, check_widths=check_widths)
    wh.create({table: schema or TABLES.get(table) or df.schema})
    wh.append(table, df, schema or TABLES.get(table) or df.schema)
    return wh.table(table)


def run_fact_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the fact table."""
    return stored(answers.run_fact_songplays(spark, root), "songplays")


def run_dim_users(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the user dimension."""
    return stored(answers.run_dim_users(spark, root), "users")


def run_dim_song(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the song dimension."""
    return stored(answers.run_dim_song(spark, root), "song")


def run_dim_artist(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the artist dimension."""
    return stored(answers.run_dim_artist(spark, root), "artist")


def run_dim_time(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the time dimension."""
    return stored(answers.run_dim_time(spark, root), "time")


def run_enforce_schema(spark: SparkSession, root: str) -> DataFrame:
    """Store the delivered events in a staging table with all its constraints.

    One row that breaks a NOT NULL or byte-width rule fails the write, naming
    the column, and nothing is stored.
    """
    return stored(staged_events(spark, root), "logdata", check_widths=True)


def run_quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Store the refused lines of the delivered raw event log in a quarantine table."""
    return stored(loaders.run_quarantine_bad_records(spark, root), "quarantine_events", QUARANTINE_EVENTS)


def run_deduplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """Store the distinct delivered events with how often each was delivered."""
    return stored(delivery.run_deduplicate_events(spark, root), "distinct_events")


def run_user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Store each user's free and paid periods."""
    return stored(users.run_user_level_history(spark, root), "user_level_history")


def run_canonical_songs(spark: SparkSession, root: str) -> DataFrame:
    """Store the canonical id of every catalog song id."""
    return stored(catalog.run_canonical_songs(spark, root), "canonical_songs")


def run_plan_periods_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Store the plan periods of every delivery day, then check the history for overlaps."""
    return users.plan_periods_overlap(Warehouse.scratch(spark).store_plan_periods(listen_log(spark, root)))


def run_replay_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivered raw event log, then repair its refused lines and load them after all."""
    wh = Warehouse.scratch(spark)
    wh.create()
    paths = loaders.jsonpaths_from_table(read_table(spark, root, "log_jsonpaths"))
    wh.load_event_lines(read_table(spark, root, "log_lines"), paths)
    return wh.replay_quarantine(paths)


def run_export_songplays_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Export the fact rows by play date to a new folder: (day, rows)."""
    from encore.session import scratch_location
    wh = Warehouse.scratch(spark)
    facts = star.songplays(staged_events(spark, root), staged_songs(spark, root))
    return wh.export_songplays_by_day(facts, scratch_location(spark, "songplays-by-day"))

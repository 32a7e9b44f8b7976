"""Load the lake from raw inputs: the cleaned sources, the game master and its relationship tables."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.dedupe import count_dropped_duplicates, find_duplicate_groups
from ludolake.operators.profiling import missing_profile, row_counts
from ludolake.operators.shape import create_local_df
from ludolake.plans import games, media, streams, studios, tables
from ludolake.plans.derived import DerivedTables
from ludolake.runtime import checkpointed, concurrently, materialize_as_parquet
from ludolake.sources.inputs import InputFolder, OverriddenInputs
from ludolake.sources.lake import Lake, Table
from ludolake.sources.zone import Draft

_ROW_COUNTS_SCHEMA = "table_name string, rows_read bigint, rows_rejected bigint, rows_duplicate bigint, rows_written bigint"


class _RowCounts(NamedTuple):
    """Reconciliation counts for a table's raw rows. Each count is computed independently."""

    read: int | None = None
    rejected: int | None = None
    duplicate: int | None = None


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a function that returns its row count once an action has run."""
    observation = Observation()
    return df.observe(
        observation, F.count("*").alias("rows")
    ), lambda: observation.get.get("rows", 0)


class LakeLoader:
    """Loads the tables defined by `derived` into `lake`. Every load is an idempotent full refresh."""

    def __init__(self, derived: DerivedTables, lake: Lake):
        self.derived = derived
        self.lake = lake
        self._concurrently = partial(concurrently, lake.spark)

    @classmethod
    def between(
        cls, spark: SparkSession, source: str, target: str, **overrides: DataFrame
    ) -> "LakeLoader":
        """Create a loader from raw inputs in `source` to the lake in `target`. `overrides` replaces inputs by name."""
        return cls(
            DerivedTables(OverriddenInputs(InputFolder(spark, source), overrides)),
            Lake(spark, target),
        )

    def load_source(self, table: Table) -> DataFrame:
        """Load one cleaned source and save its rejected rows with their rejection reasons."""
        return self._stage_source(table).publish()

    def load_game_master(self) -> DataFrame:
        """Load the game master directly from the raw inputs, without storing the cleaned sources."""
        return self.lake.load(tables.GAMES, self.derived.read(tables.GAMES))

    def load_games(self) -> DataFrame:
        """Load the five game sources, the game master, the studio dimension and the bridge table.

        All eight tables are published together after passing validation. Returns the number of rows written per table
        and, for the sources, the numbers read, rejected and dropped as duplicates. Each count is computed
        independently, so the totals reconcile only if no rows were lost. Each raw input is scanned twice.
        """
        results = self._concurrently(
            *(partial(self._stage_with_account, table) for table in tables.GAME_SOURCES)
        )
        staged, source_counts = (
            dict(zip(tables.GAME_SOURCES, values)) for values in zip(*results)
        )
        master_df = games.game_master(
            *(staged[table].rows for table in games.MERGED_SOURCES)
        )
        staged[tables.GAMES] = self.lake.stage(tables.GAMES, master_df)
        staged |= self._stage_studios(
            staged[tables.LISTED_STUDIOS].rows, staged[tables.GAMES].rows
        )
        self.lake.zone.publish_together(staged.values())

        written_counts = self._concurrently(
            *(staged_write.rows.count for staged_write in staged.values())
        )
        rows = [
            (table.name, *source_counts.get(table, _RowCounts()), count)
            for table, count in zip(staged, written_counts)
        ]
        return create_local_df(self.lake.spark, rows, _ROW_COUNTS_SCHEMA)

    def complete_studios(self) -> DataFrame:
        """Insert missing studios referenced by games into the dimension, seeded from the studio list on first load."""

        def get_existing_studios() -> DataFrame:
            if self.lake.has(tables.STUDIOS):
                return self.lake.read(tables.STUDIOS)
            return self.lake.load(
                tables.LISTED_STUDIOS, self.derived.read(tables.LISTED_STUDIOS)
            )

        existing_df, games_df = self._concurrently(
            get_existing_studios, partial(self._games, *studios.GAME_COLUMNS)
        )
        return self.lake.load(
            tables.STUDIOS, studios.studio_dimension(existing_df, games_df)
        )

    def load_studio_bridge(self) -> DataFrame:
        """Load the studio dimension and the game-studio bridge table; return the bridge table."""
        staged = self._stage_studios(
            self.derived.read(tables.LISTED_STUDIOS), self._games(*studios.GAME_COLUMNS)
        )
        self.lake.zone.publish_together(staged.values())
        return staged[tables.STUDIO_BRIDGE].rows

    def load_media(self) -> DataFrame:
        """Load the movie, series and game-media affinity tables together; return the affinity table."""
        games_df, staged_movies, staged_series = self._concurrently(
            partial(self._games, *media.GAME_COLUMNS),
            partial(self._stage_source, tables.MOVIES),
            partial(self._stage_source, tables.SERIES),
        )
        affinity_df = media.media_affinity(
            games_df, staged_movies.rows, staged_series.rows
        )
        staged_affinity = self.lake.stage(
            tables.MEDIA_AFFINITY, affinity_df, {tables.GAMES: games_df}
        )
        self.lake.zone.publish_together([staged_movies, staged_series, staged_affinity])
        return staged_affinity.rows

    def load_streams(self) -> DataFrame:
        """Load the stream observations, reporting duplicates and missing values without dropping any rows."""
        return self._stage_streams().publish()

    def load_streamed_games(self) -> DataFrame:
        """Load the stream observations and their game matches together; return the matches."""
        titles_df, staged_streams = self._concurrently(
            partial(self._games, "app_id", "title"), self._stage_streams
        )
        matched_df = streams.streamed_games(titles_df, staged_streams.rows)
        staged_matches = self.lake.stage(
            tables.STREAMED_GAMES, matched_df, {tables.GAMES: titles_df}
        )
        self.lake.zone.publish_together([staged_streams, staged_matches])
        return staged_matches.rows

    def load_relations(self) -> None:
        """Load only the warehouse's inputs: the game master and its studio, media and stream relationship tables."""

        def load_relation(
            table: Table,
            build_relation: Callable[..., DataFrame],
            *source_tables: Table
        ) -> None:
            self.lake.load(
                table, build_relation(master_df, *map(self.derived.read, source_tables))
            )

        master_df = self.load_game_master()
        self._concurrently(
            self.load_studio_bridge,
            partial(
                load_relation,
                tables.MEDIA_AFFINITY,
                media.media_affinity,
                tables.MOVIES,
                tables.SERIES,
            ),
            partial(
                load_relation,
                tables.STREAMED_GAMES,
                streams.streamed_games,
                tables.STREAMS,
            ),
        )

    def load_everything(self) -> DataFrame:
        """Load all tables of the cleaned zone and return their row counts."""
        self.load_games()
        self._concurrently(self.load_media, self.load_streamed_games)
        return row_counts(
            {table.name: self.lake.read(table) for table in tables.CLEANED_ZONE},
            "table_name",
        )

    def _games(self, *columns: str) -> DataFrame:
        """Select columns from the stored game master or, if it is missing, derive and checkpoint them."""
        if self.lake.has(tables.GAMES):
            return self.lake.read(tables.GAMES).select(*columns)
        return checkpointed(self.derived.read(tables.GAMES).select(*columns))

    def _stage_source(self, table: Table) -> Draft:
        """Stage and validate a cleaned source, writing its rejected rows to a report."""
        cleaned = self.derived.cleaned(table)
        staged, _ = self._concurrently(
            partial(self.lake.stage, table, cleaned.rows),
            lambda: self.lake.report(table, "rejected", cleaned.screening.rejected),
        )
        return staged

    def _stage_with_account(self, table: Table) -> tuple[Draft, _RowCounts]:
        """Stage a source. One scan counts raw rows and writes a narrow audit table to find rejects and duplicates."""
        raw_df, get_read_count = _observe_row_count(self.derived.raw(table))
        cleaned = self.derived.cleaned(table, raw_df)
        audit_df = materialize_as_parquet(
            cleaned.screening.ledger(["seq", *cleaned.keys_in_turn]), "ledger"
        )
        valid_keys_df = audit_df.filter("rejected IS NULL").drop("rejected")
        rejected_df, get_rejected_count = _observe_row_count(
            audit_df.filter("rejected IS NOT NULL").select("rejected.*")
        )
        staged, _, [duplicate_count] = self._concurrently(
            lambda: self.lake.stage(
                table,
                (
                    cleaned.in_one_scan(valid_keys_df)
                    if cleaned.in_one_scan
                    else cleaned.rows
                ),
            ),
            partial(self.lake.report, table, "rejected", rejected_df),
            lambda: count_dropped_duplicates(
                valid_keys_df, cleaned.keys_in_turn
            ).first(),
        )
        return staged, _RowCounts(
            get_read_count(), get_rejected_count(), duplicate_count
        )

    def _stage_streams(self) -> Draft:
        table = tables.STREAMS
        cleaned_df = self.derived.read(tables.STREAMS)
        staged, _ = self._concurrently(
            partial(self.lake.stage, table, cleaned_df),
            lambda: self.lake.report(
                table,
                "identical",
                find_duplicate_groups(self.derived.raw(table), ["snapshot_ts"]),
            ),
        )
        self.lake.report(
            table,
            "missing",
            missing_profile({table.name: staged.rows}).filter("missing_count > 0"),
        )
        return staged

    def _stage_studios(
        self, listed_studios_df: DataFrame, master_df: DataFrame
    ) -> dict[Table, Draft]:
        staged_dimension = self.lake.stage(
            tables.STUDIOS, studios.studio_dimension(listed_studios_df, master_df)
        )
        parent_tables = {tables.GAMES: master_df, tables.STUDIOS: staged_dimension.rows}
        staged_bridge = self.lake.stage(
            tables.STUDIO_BRIDGE,
            studios.studio_bridge(master_df, staged_dimension.rows),
            parent_tables,
        )
        return {tables.STUDIOS: staged_dimension, tables.STUDIO_BRIDGE: staged_bridge}


def refresh_games(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rebuild the lake's eight game and studio tables and return their row counts for reconciliation."""
    return LakeLoader.between(spark, source, target).load_games()


def refresh_media(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rebuild the lake's movie, series and game-media affinity tables."""
    return LakeLoader.between(spark, source, target).load_media()


def refresh_streams(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rebuild the lake's stream observations and their game matches."""
    return LakeLoader.between(spark, source, target).load_streamed_games()


def refresh_lake(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rebuild every table in the lake."""
    return LakeLoader.between(spark, source, target).load_everything()

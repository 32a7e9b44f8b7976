"""Lineage of the cleaned zone's tables, defined as lazy plans over the raw inputs."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from ludolake.operators.shape import CleaningResult
from ludolake.plans import game_sources, games, media, streams, studios, tables
from ludolake.plans.corrections import Corrections, load_corrections
from ludolake.sources.inputs import InputFolder, InputProvider
from ludolake.sources.lake import Lake, Table, TableProvider

# A path to a lake or to raw inputs, or an existing table provider.
TableSource = str | TableProvider

# The raw input that each cleaned source table is derived from.
RAW_INPUT_BY_TABLE = {
    tables.LISTED_STUDIOS: "studio_rows",
    tables.PLAYER_COUNTS: "player_counts",
    tables.STORE_GAMES: "store_scrape",
    tables.GAME_DETAILS: "store_details",
    tables.GAME_USAGE: "usage_stats",
    tables.MOVIES: "movie_rows",
    tables.SERIES: "series_rows",
    tables.STREAMS: "stream_polls",
}


class DerivedTables(TableProvider):
    """Cleaned tables derived lazily from the raw inputs, so unused columns are never computed."""

    def __init__(self, inputs: InputProvider):
        self.spark = inputs.spark
        self.inputs = inputs
        self._corrections: Corrections | None = None
        self._loading = Lock()

    @property
    def corrections(self) -> Corrections:
        """The manual correction rules from the inputs, loaded once on first access."""
        with self._loading:
            if self._corrections is None:
                self._corrections = load_corrections(self.inputs.read("fix_rules"))
            return self._corrections

    def raw(self, table: Table) -> DataFrame:
        """Read the raw input of a cleaned source table."""
        return self.inputs.read(RAW_INPUT_BY_TABLE[table])

    def cleaned(self, table: Table, raw: DataFrame | None = None) -> CleaningResult:
        """Clean a source table that has row validation, reading its raw input unless `raw` is given."""
        raw = self.raw(table) if raw is None else raw
        match table:
            case tables.LISTED_STUDIOS:
                return studios.clean_studios(raw, self.corrections)
            case tables.PLAYER_COUNTS:
                return game_sources.clean_player_counts(raw)
            case tables.STORE_GAMES:
                return game_sources.clean_store_games(raw, self.corrections)
            case tables.GAME_DETAILS:
                return game_sources.clean_game_details(raw, self.corrections)
            case tables.GAME_USAGE:
                return game_sources.clean_game_usage(raw, self.corrections)
            case tables.MOVIES:
                return media.clean_movies(raw, self.inputs.read("media_genres"))
            case tables.SERIES:
                return media.clean_series(raw, self.inputs.read("media_genres"))
        raise ValueError(f"{table.name} rejects no rows.")

    def read(self, table: Table) -> DataFrame:
        """Build the DataFrame for any table in the cleaned zone."""
        match table:
            case tables.GAMES:
                return games.game_master(*self.read_all(*games.MERGED_SOURCES))
            case tables.STUDIOS:
                return studios.studio_dimension(
                    *self.read_all(tables.LISTED_STUDIOS, tables.GAMES)
                )
            case tables.STUDIO_BRIDGE:
                return studios.studio_bridge(
                    *self.read_all(tables.GAMES, tables.STUDIOS)
                )
            case tables.MEDIA_AFFINITY:
                return media.media_affinity(
                    *self.read_all(tables.GAMES, tables.MOVIES, tables.SERIES)
                )
            case tables.STREAMS:
                return streams.clean_streams(self.raw(table))
            case tables.STREAMED_GAMES:
                return streams.streamed_games(
                    *self.read_all(tables.GAMES, tables.STREAMS)
                )
        return self.cleaned(table).rows


def load_cleaned_tables(spark: SparkSession, source: TableSource) -> TableProvider:
    """Return a provider of the cleaned tables in `source`, deriving them if it holds raw inputs instead of a lake."""
    if isinstance(source, TableProvider):
        return source
    lake = Lake(spark, source)
    return lake if lake.has(tables.GAMES) else DerivedTables(InputFolder(spark, source))


def read_tables(
    spark: SparkSession, source: TableSource, *requested_tables: Table
) -> list[DataFrame]:
    """Read the requested tables via `load_cleaned_tables`, in the given order."""
    return load_cleaned_tables(spark, source).read_all(*requested_tables)

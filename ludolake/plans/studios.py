"""Build the cleaned studio list, the studio dimension (with studios inferred from games) and the bridge table."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ludolake.functions.companies import company_names
from ludolake.functions.numbers import whole_number
from ludolake.functions.text import cut_annotations, null_if_empty
from ludolake.operators.dedupe import keep_first
from ludolake.operators.joins import join_on_array
from ludolake.operators.keys import with_surrogate_key
from ludolake.operators.repair import correct_cells, nullify_missing
from ludolake.operators.shape import (
    CleaningResult,
    RowValidation,
    columns_of_type,
    conform_to_schema,
)
from ludolake.operators.skew import lookup_join
from ludolake.plans import tables
from ludolake.plans.corrections import Corrections

GAME_COLUMNS = ("app_id", "title", "developer1", "developer2", "developer3")

# String representation of a missing value in a list serialized as text.
_PLACEHOLDER = "NaN"


@cache
def _name_and_year_columns() -> dict[str, Column]:
    names = F.array_remove(company_names(cut_annotations(F.col("developer_name"))), "")
    return {
        "raw_name": F.col("developer_name"),
        "developer_name": null_if_empty(F.array_join(names, ", ")),
        "established_since": whole_number(
            F.col("established_since"), min_digits=4, max_digits=4
        ),
    }


def clean_studios(raw: DataFrame, corrections: Corrections) -> CleaningResult:
    """Apply corrections and deduplicate by cleaned name, keeping the first row. Reject rows left without a name."""
    corrected = correct_cells(
        nullify_missing(raw), corrections.cells, columns_of_type(raw, StringType)
    )
    validation = RowValidation(
        corrected.withColumns(_name_and_year_columns()), {"developer_name": "no name"}
    )
    keys = ["developer_name"]
    studios = with_surrogate_key(
        keep_first(validation.accepted, keys), "developer_id", keys
    )
    return CleaningResult(
        conform_to_schema(studios, tables.LISTED_STUDIOS.schema), validation, keys
    )


def distinct_studio_names() -> Column:
    """Return an array of the distinct, non-empty names in a game's developer columns."""
    return F.expr(
        "array_except(array(developer1, developer2, developer3), array('', NULL))"
    )


def with_studio_names(games: DataFrame, studios: DataFrame) -> DataFrame:
    """Add a `studios` array of each game's studio names, dropping the placeholder unless a studio has that name."""
    # Studio names are unique, so this has at most one row.
    placeholder_studio = studios.filter(
        F.col("developer_name") == _PLACEHOLDER
    ).selectExpr("developer_name AS _bearer")
    with_names = games.withColumn("studios", distinct_studio_names())
    join_key = F.when(F.array_contains("studios", _PLACEHOLDER), _PLACEHOLDER)
    return (
        with_names.join(
            F.broadcast(placeholder_studio), join_key == F.col("_bearer"), "left"
        )
        .withColumn(
            "studios",
            F.array_remove(
                "studios", F.when(F.isnull("_bearer"), _PLACEHOLDER).otherwise("")
            ),
        )
        .drop("_bearer")
    )


def with_studios(games: DataFrame, listed_studios: DataFrame) -> DataFrame:
    """Left join games to the cleaned studio list, returning one row per game and studio.

    Games without a studio get a single row with null studio columns. This is equivalent to joining through the
    bridge and dimension tables, without building either.
    """
    with_names = games.withColumn("studios", distinct_studio_names())
    studio_lookup = listed_studios.withColumn("is_listed", F.lit(True))
    game_studios = join_on_array(
        with_names,
        F.col("studios"),
        studio_lookup,
        "developer_name",
        "left",
        spread_by=["title"],
    )
    is_studio = F.isnotnull("is_listed") | (F.col("developer_name") != _PLACEHOLDER)
    return (
        game_studios.filter(is_studio | (F.array_size("studios") <= 1))
        .withColumn("developer_name", F.when(is_studio, F.col("developer_name")))
        .drop("studios", "is_listed")
    )


def studio_dimension(existing_studios: DataFrame, games: DataFrame) -> DataFrame:
    """Build the dimension from existing studios and those inferred from games, each with its lowest app_id.

    `existing_studios` is the cleaned list or a previous dimension. Its rows keep their ids and attributes.
    """
    if "is_listed" not in existing_studios.columns:
        existing_studios = existing_studios.withColumn("is_listed", F.lit(True))
    referenced_studios = (
        games.select(
            "app_id", F.explode(distinct_studio_names()).alias("developer_name")
        )
        .groupBy("developer_name")
        .agg(F.min("app_id").alias("first_app_id"))
    )
    all_studios = (
        existing_studios.drop("first_app_id")
        .join(referenced_studios, "developer_name", "full")
        .filter(F.isnotnull("is_listed") | (F.col("developer_name") != _PLACEHOLDER))
    )
    keyed = with_surrogate_key(all_studios, "developer_id", ["developer_name"])
    return conform_to_schema(
        keyed, tables.STUDIOS.schema, is_listed=F.coalesce("is_listed", F.lit(False))
    )


def studio_bridge(games: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build the bridge table with one row per game and studio.

    is_game_pointer flags a game's first studio by name, and is_studio_pointer flags a studio's first game by app_id.
    """
    game_studios = join_on_array(
        with_studio_names(games, dimension).select("app_id", "title", "studios"),
        F.col("studios"),
        dimension.select("developer_name", "developer_id", "first_app_id"),
        "developer_name",
    ).withColumns(
        {
            "is_game_pointer": F.col("developer_name") == F.array_min("studios"),
            "is_studio_pointer": F.col("app_id") == F.col("first_app_id"),
        }
    )
    keyed = with_surrogate_key(
        game_studios, "developed_games_id", ["app_id", "developer_name"]
    )
    return conform_to_schema(keyed, tables.STUDIO_BRIDGE.schema)


def with_first_studio(
    games: DataFrame, bridge: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Add each game's studio_count from the bridge table, and the name, type and location of its first studio."""
    first_studio_id = F.max(
        F.when(F.col("is_game_pointer"), F.col("developer_id"))
    ).alias("developer_id")
    first_studios = bridge.groupBy("app_id").agg(
        F.count("*").alias("studio_count"), first_studio_id
    )
    studio_cols = ("developer_name", "developer_type", "city", "country")
    enriched = games.join(
        lookup_join(
            first_studios,
            dimension.select("developer_id", *studio_cols),
            "developer_id",
        ),
        "app_id",
        "left",
    )
    return enriched.fillna(0, ["studio_count"]).select(
        *games.columns, "studio_count", *studio_cols
    )

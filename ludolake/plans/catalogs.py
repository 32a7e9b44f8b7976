"""Build the plan for fetching game details from the game catalogs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.operators.ranking import number_rows_per_key
from ludolake.operators.responses import FAILED, OK, SKIPPED
from ludolake.operators.skew import lookup_join
from ludolake.plans.landed import request_outcomes

REQUESTS_PER_BATCH = 100
PENDING = "pending"

# The column that holds a game's fetch status for each details source.
_STATUS_COLUMN_BY_SOURCE = {
    "store_details": "details_status",
    "usage_details": "usage_status",
}


def _get_best_statuses(responses: DataFrame) -> DataFrame:
    """Return each source's best request outcome (OK, then FAILED, then SKIPPED) per run and requested id."""

    def get_best_status(source: str) -> Column:
        conditions = {
            outcome: (F.col("source") == source) & (F.col("outcome") == outcome)
            for outcome in (OK, FAILED, SKIPPED)
        }
        return F.coalesce(
            *(
                F.when(F.bool_or(condition), outcome)
                for outcome, condition in conditions.items()
            )
        )

    requests = request_outcomes(
        responses.filter(
            F.col("source").isin(*_STATUS_COLUMN_BY_SOURCE) & F.isnotnull("request_key")
        )
    )
    group_key = F.struct("snapshot_ts", "request_key").alias("request")
    return requests.groupBy(group_key).agg(
        *(
            get_best_status(source).alias(column)
            for source, column in _STATUS_COLUMN_BY_SOURCE.items()
        )
    )


def fetch_plan(
    games: DataFrame, responses: DataFrame, requests_per_batch: int = REQUESTS_PER_BATCH
) -> DataFrame:
    """Assign a catalog position, batch and fetch statuses to each `(source, snapshot_ts, order, app_id, name)` row.

    `pos` is one-based and follows `order`; `batch_no` is zero-based. A status is the best outcome among that run's
    requests for the game, or pending if there were none, as for an entry without an id.
    """
    numbered = number_rows_per_key(
        games.withColumn("catalog", F.struct("source", "snapshot_ts")),
        "catalog",
        ["order"],
    )
    join_key = F.struct(
        "snapshot_ts", F.col("app_id").cast("string").alias("request_key")
    )
    keyed_games = numbered.drop("catalog", "order").withColumn(
        "request", F.when(F.isnotnull("app_id"), join_key)
    )
    return lookup_join(
        keyed_games, _get_best_statuses(responses), "request", spread_by=["place"]
    ).selectExpr(
        "source",
        "snapshot_ts",
        "place AS pos",
        f"(place - 1) div {requests_per_batch} AS batch_no",
        "app_id",
        "name",
        *(
            f"coalesce({column}, '{PENDING}') AS {column}"
            for column in _STATUS_COLUMN_BY_SOURCE.values()
        ),
    )

"""Raw datasets that store a timestamped snapshot of every run alongside a copy of the latest one."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions.dates import parse_utc_timestamp, format_utc_timestamp
from ludolake.operators.shape import Schema
from ludolake.runtime import concurrently
from ludolake.sources.formats import FileFormat
from ludolake.sources.zone import Zone

# Year first, so that run directories sort chronologically.
RUN_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"


def format_run_label(run_ts: Column) -> Column:
    """Format a run timestamp as its partition label."""
    return format_utc_timestamp(run_ts, RUN_TIMESTAMP_FORMAT)


def format_source_run_label() -> Column:
    """Build the partition label for datasets partitioned by `source` and `snapshot_ts`."""
    return F.concat_ws("_", "source", format_run_label(F.col("snapshot_ts")))


@dataclass(frozen=True)
class Snapshots:
    """The snapshots of one dataset. Writes use all `formats`; reads use the first."""

    name: str
    formats: tuple[FileFormat, ...]

    def publish(
        self, zone: Zone, df: DataFrame, run_ts: Column, run_labels: Sequence[str] = ()
    ) -> None:
        """Write a snapshot of each run in `df`, then publish the most recent stored run as the latest snapshot.

        Republishing a run overwrites its snapshot, and backfilling an older run does not change the latest one.
        Runs listed in `run_labels` are published even if they have no rows.
        """

        def publish_format(file_format: FileFormat) -> None:
            self._keep_runs(zone, df, run_ts, run_labels, file_format)
            latest_paths = list(zone.parts(self._runs(file_format)).values())[-1:]
            zone.replace(
                self._latest(file_format),
                file_format.read(zone.spark, latest_paths, df.schema),
                file_format,
            )

        concurrently(
            zone.spark,
            *(partial(publish_format, file_format) for file_format in self.formats),
        )

    def keep_runs(
        self, zone: Zone, df: DataFrame, run_ts: Column, run_labels: Sequence[str] = ()
    ) -> None:
        """Write a snapshot of each run in `df` or `run_labels`, for datasets that need no latest snapshot."""
        concurrently(
            zone.spark,
            *(
                partial(self._keep_runs, zone, df, run_ts, run_labels, fmt)
                for fmt in self.formats
            ),
        )

    def replace_latest(self, zone: Zone, df: DataFrame) -> None:
        """Overwrite the latest snapshot with `df`, for datasets that need no history."""
        for file_format in self.formats:
            zone.replace(self._latest(file_format), df, file_format)

    def read_runs(self, zone: Zone, schema: Schema) -> DataFrame:
        """Read the snapshots of all runs."""
        return zone.read_parts(self._runs(self.formats[0]), schema, self.formats[0])

    def has_latest(self, zone: Zone) -> bool:
        """Return whether a latest snapshot has been published."""
        return zone.has(self._latest(self.formats[0]))

    def read_latest(self, zone: Zone, schema: Schema) -> DataFrame:
        """Read the latest snapshot."""
        return zone.read(self._latest(self.formats[0]), schema, self.formats[0])

    def latest_run(self, zone: Zone) -> Column:
        """Return the most recent run timestamp as a constant column, which is null if there are no runs."""
        return parse_utc_timestamp(
            F.lit(max(zone.parts(self._runs(self.formats[0])), default="")),
            RUN_TIMESTAMP_FORMAT,
        )

    def _keep_runs(
        self,
        zone: Zone,
        df: DataFrame,
        run_ts: Column,
        run_labels: Sequence[str],
        file_format: FileFormat,
    ) -> None:
        zone.replace_parts(
            self._runs(file_format),
            df,
            format_run_label(run_ts),
            file_format,
            run_labels,
        )

    def _runs(self, file_format: FileFormat) -> str:
        return f"{self.name}/{file_format.name}/runs"

    def _latest(self, file_format: FileFormat) -> str:
        return f"{self.name}/{file_format.name}/latest"

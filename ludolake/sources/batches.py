"""An append-only table with exactly-once batch writes and incremental compaction of small parts."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ludolake.operators.shape import Schema
from ludolake.sources.filesystem import get_size_bytes
from ludolake.sources.formats import PARQUET
from ludolake.sources.zone import Zone

_UNPARTITIONED_FOLDER = ""


@dataclass(frozen=True)
class BatchTable:
    """An append-only dataset in a zone. Supports only one writer at a time.

    Compaction is tiered: `fan_in` small parts of one level are merged into one part of the next. Each level therefore
    holds fewer than `fan_in` parts, and a row is rewritten at most once per level, with O(log n) levels after n batches.
    Parts of at least `large_bytes` are never rewritten. The manifest's notes store the last batch ID and each small
    part's level.
    """

    zone: Zone
    name: str
    fan_in: int = 8
    large_bytes: int = 256 * 2**20

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch, or a later one, has been committed."""
        return batch_id <= self.zone.notes(self.name).get("last_batch", -1)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping replays, then run any pending compaction. A failure at any point loses no data."""
        if not self.has_batch(batch_id):
            self._add_part(df, batch_id, level=0)
        while True:
            levels = self.zone.notes(self.name)["levels"]
            full_levels = [
                level
                for level, count in Counter(levels.values()).items()
                if count >= self.fan_in
            ]
            if not full_levels:
                return
            self._merge(
                [label for label, level in levels.items() if level == min(full_levels)],
                df.schema,
                min(full_levels) + 1,
            )

    def read(self, schema: Schema) -> DataFrame:
        """Read the rows of all committed batches."""
        return self.zone.read_parts(self.name, schema)

    def _merge(self, labels: Sequence[str], schema: Schema, level: int) -> None:
        spark = self.zone.spark
        parts = self.zone.parts(self.name)
        paths = [parts[label] for label in labels]
        num_files = math.ceil(
            sum(get_size_bytes(spark, path) for path in paths) / self.large_bytes
        )
        last_batch = self.zone.notes(self.name)["last_batch"]
        self._add_part(
            PARQUET.read(spark, paths, schema).coalesce(num_files),
            last_batch,
            level,
            labels,
        )

    def _add_part(
        self,
        df: DataFrame,
        last_batch: int,
        level: int,
        replaced_labels: Sequence[str] = (),
    ) -> None:
        label = f"{last_batch:012d}-{level}"
        path = self.zone.draft(self.name, df).path
        previous_levels = self.zone.notes(self.name).get("levels", {})
        levels = {
            part: previous_levels[part]
            for part in previous_levels
            if part not in replaced_labels
        }
        if get_size_bytes(self.zone.spark, path) < self.large_bytes:
            levels[label] = level
        self.zone.exchange_parts(
            self.name,
            path,
            {label: _UNPARTITIONED_FOLDER},
            replaced_labels,
            last_batch=last_batch,
            levels=levels,
        )

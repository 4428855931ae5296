"""Deduplicate a stream to one row per key, handling late and out-of-order versions.

A line can be resent years later, so no watermark could safely evict its key from Spark's state
store. The stored table serves as the state instead. Each micro-batch writes only to its own segment
(a directory), which makes replays idempotent.

Segments use tiered compaction: once ``FOLD`` segments of one tier are committed, they are merged into
one of the next tier and their directories are reused. A million batches need about fifty directories.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import gt, lt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, isnull, lit, when
from pyspark.sql.types import StructType

from shelfcast.functions.columns import sort_key
from shelfcast.operators.ranking import (
    apply_join_hint,
    deduplicate_by_id,
    deduplicate_by_key,
)
from shelfcast.schemas import build_schema
from shelfcast.scratch import materialize
from shelfcast.sources import folders
from shelfcast.sources.stored_table import COMPRESSION, rows_with_keys

FOLD = 8


@dataclass(frozen=True)
class VersionedTable:
    """A table that keeps the row with the lowest ``version`` per ``key`` (the highest if ``latest_wins``).

    A row that replaces a stored one is written as a revision and records the version it supersedes.
    ``rising`` is an optional ID or date column of the key, used to skip old files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: list[str]
    version: Sequence[str]
    latest_wins: bool = False
    rising: str | None = None

    def has_seen(self, batch_id: int) -> bool:
        """Return whether the batch is already committed. Only valid for the latest batch."""
        return range(batch_id, batch_id + 1) in self._live()

    def record(self, rows: DataFrame, batch_id: int) -> None:
        """Write rows that add a new key or supersede the stored version. No-op if the batch is already committed."""
        if self.has_seen(batch_id):
            return
        self._fold_before(batch_id)
        direction, version_agg, is_preferred = (
            (desc, F.max, gt) if self.latest_wins else (asc, F.min, lt)
        )
        sort_order = [direction(name) for name in self.version]
        if self.key == [self.rising]:
            ids = materialize(rows.select(self.key))
            candidates = deduplicate_by_id(rows, self.rising, sort_order, ids)
        else:
            ids = None
            candidates = deduplicate_by_key(rows, self.key, sort_order)
        history = self._rows(
            [segment for segment in self._live() if segment.stop <= batch_id]
        )
        if not batch_id:
            existing = history.limit(0)
        elif ids is not None:
            existing = rows_with_keys(history, ids, self.key, self.rising)
        elif self.rising:
            existing = rows_with_keys(
                history, candidates := materialize(candidates), self.key, self.rising
            )
        else:
            existing = history
        versions_df = existing.groupBy(self.key).agg(
            version_agg("_version").alias("supersedes")
        )
        stored_version = col("supersedes")
        if batch_id:
            # Materialize the few existing keys so their size is known and the join avoids shuffling the batch.
            versions_df = apply_join_hint(materialize(versions_df))
        should_write = stored_version.isNull() | is_preferred(
            sort_key(self.version), stored_version
        )
        self._write(
            candidates.join(versions_df, self.key, "left").filter(should_write),
            range(batch_id, batch_id + 1),
        )

    def current(self) -> DataFrame:
        """Return the current row for each key."""
        return self._winners(self._live()).select(self.schema.names)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the latest batch's changelog: rows added (``sign`` 1) and superseded (``sign`` -1)."""
        batch_segments = [range(batch_id, batch_id + 1)]
        changelog = self._rows(batch_segments).withColumn("sign", lit(1).cast("bigint"))
        if (superseded := self._superseded(batch_segments)) is not None:
            retracted = self._rows(self._live()).join(
                superseded, superseded.columns, "left_semi"
            )
            changelog = changelog.unionByName(retracted.withColumn("sign", lit(-1)))
        return changelog.select(*self.schema.names, "sign")

    def was_revised(self, batch_id: int) -> bool:
        """Return whether the latest batch superseded any row."""
        return bool(self._paths([range(batch_id, batch_id + 1)], "revision"))

    def _fold_before(self, batch_id: int) -> None:
        """Compact any full tiers before this batch reuses one of their directories."""
        size = 1
        while batch_id and batch_id % (size * FOLD) == 0:
            size *= FOLD
        target = range(batch_id - size, batch_id)
        segments = [segment for segment in self._live() if segment.start in target]
        if len(segments) > 1:
            # Revisions must retain ``supersedes`` unless the superseded rows are compacted with them.
            snapshot = self._winners(segments).withColumn(
                "supersedes", when(lit(False), col("supersedes"))
            )
            self._write(
                (self._rows(segments) if target.start else snapshot).orderBy(
                    self.rising or self.key
                ),
                target,
            )

    def _folder(self, segment: range) -> str:
        return f"{self.path}/{len(segment)}x{segment.start // len(segment) % FOLD}"

    def _write(self, rows: DataFrame, segment: range) -> None:
        kind = when(isnull("supersedes"), "new").otherwise("revision").alias("kind")
        writer = rows.select(*self.schema.names, "supersedes", kind).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            self._folder(segment),
            mode="overwrite",
            partitionBy="kind",
            compression=COMPRESSION,
        )
        folders.touch(
            self.spark, f"{self._folder(segment)}/_holds-{segment.start}-{segment.stop}"
        )

    def _live(self) -> list[range]:
        """Return the batch ID range of each committed segment not yet compacted into a larger one."""
        markers = folders.glob_basenames(self.spark, f"{self.path}/*/_holds-*")
        committed = [range(*map(int, marker.split("-")[1:])) for marker in markers]
        return [
            segment
            for segment in committed
            if not any(
                segment.start in other and len(other) > len(segment)
                for other in committed
            )
        ]

    def _paths(self, segments: Sequence[range], *kinds: str) -> list[str]:
        paths = (
            f"{self._folder(segment)}/kind={kind}"
            for segment in segments
            for kind in kinds
        )
        return [path for path in paths if folders.exists(self.spark, path)]

    def _rows(
        self, segments: Sequence[range], kinds: Sequence[str] = ("new", "revision")
    ) -> DataFrame:
        version_fields = [self.schema[name] for name in self.version]
        version_type = (
            version_fields[0].dataType
            if len(version_fields) == 1
            else StructType(version_fields)
        )
        reader = self.spark.read.schema(
            build_schema(*self.schema, supersedes=version_type)
        )
        return reader.parquet(*self._paths(segments, *kinds)).withColumn(
            "_version", sort_key(self.version)
        )

    def _superseded(self, segments: Sequence[range]) -> DataFrame | None:
        """Return the key and version of superseded rows, or None if there are none so callers can skip the join.

        Revisions are read from their own partitions, which makes their size cheap to estimate.
        """
        if not self._paths(segments, "revision"):
            return None
        revisions = self._rows(segments, ["revision"])
        return apply_join_hint(
            revisions.select(*self.key, col("supersedes").alias("_version"))
        )

    def _winners(self, segments: Sequence[range]) -> DataFrame:
        rows = self._rows(segments)
        superseded = self._superseded(segments)
        return (
            rows
            if superseded is None
            else rows.join(superseded, superseded.columns, "left_anti")
        )

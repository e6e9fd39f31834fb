"""Output storage: Parquet tables with overwrite, append and upsert, and small JSON reports."""

import copy
import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.operators.keys import filter_by_station_days
from panelcast.schema import PANEL_KEY
from panelcast.session import cached, new_scratch_folder, create_local_dataframe
from panelcast.sources.folders import OutputFolder

log = logging.getLogger(__name__)

PERIOD_COLUMN = "period"
BUCKETS_SETTING = "spark.panelcast.stationBuckets"
APPENDS_PER_PERIOD = 32
_UNPARTITIONED_PERIOD = "all"
_IS_UPDATE_COLUMN = "_is_update"


def partition_by_year(column: str = "date") -> str:
    """Return a SQL expression that partitions by the year of a date or timestamp column."""
    return f"left(string({column}), 4)"


def by_month(column: str = "date") -> str:
    """Return a SQL expression that partitions by the month of a date or timestamp column."""
    return f"left(string({column}), 7)"


def partition_by_day(column: str = "date") -> str:
    """Return a SQL expression that partitions by the day of a date or timestamp column."""
    return f"left(string({column}), 10)"


class Table:
    """A Parquet table whose latest commit marker lists the active directories of each partition.

    ``period`` is the SQL partition expression. A merge reads only the partitions that its rows
    belong to, and rewrites only those in which an existing row changes. With ``buckets``, each
    period is also hash-bucketed by station, so updating one row rewrites only its bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: str | None = None,
        buckets: int = 1,
    ):
        self.spark = spark
        self.folder = OutputFolder(spark, path)
        self._period = period
        self._shuffles = True
        if period and buckets > 1:
            self._period = f"concat({period}, '_', pmod(xxhash64(location), {buckets}))"

    def unshuffled(self) -> "Table":
        """Return a handle to this table that skips rebalancing on write, for large batches.

        This avoids shuffling existing rows, at the cost of more files per partition.
        """
        table = copy.copy(self)
        table._shuffles = False
        return table

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.folder.published() is not None

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given periods or buckets.

        Later writes do not affect the returned DataFrame.
        """
        marker = self.folder.note()
        schema = StructType.fromJson(marker["schema"])
        paths = [
            self.folder.child(name)
            for period, names in marker["folders"].items()
            if periods is None
            or period in periods
            or period.partition("_")[0] in periods
            for name in names
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], schema.toDDL())
        return self.spark.read.schema(schema).parquet(*paths)

    def periods_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``; the date range bounds their number."""
        partition_expr = self.folder.note()["period"]
        if partition_expr is None:
            return {_UNPARTITIONED_PERIOD}
        return {row[0] for row in df.selectExpr(partition_expr).distinct().collect()}

    def replace(
        self, df: DataFrame, check: Callable[[DataFrame], object] | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the new snapshot.

        ``check`` validates the written rows before the commit. If it raises, the table is unchanged.
        """
        partition_dirs = self._write(df, self._period)
        if check:
            paths = [
                self.folder.child(name)
                for names in partition_dirs.values()
                for name in names
            ]
            check(self.spark.read.schema(df.schema).parquet(*paths))
        schema = df.schema.toNullable().jsonValue()
        self.folder.publish(
            {"period": self._period, "folders": partition_dirs, "schema": schema}
        )
        return self.read()

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Idempotently insert or update the rows of ``df``, which must be unique by ``key_columns``.

        An incoming row replaces the existing one, unless ``resolve`` is given: it receives both
        and returns the one row to keep per key. Unchanged rows are skipped, and new keys are
        appended without rewriting existing files.
        """
        if not self.exists():
            self.replace(df)
            return
        with cached(df):
            existing = self.read(self.periods_of(df))
            if self._picks_days(key_columns):
                existing = filter_by_station_days(existing, df)
            resolved = df
            if resolve:
                resolved = resolve(
                    existing.join(df, list(key_columns), "left_semi").unionByName(df)
                )
            row_struct = F.struct(*existing.columns)
            joined = resolved.join(
                existing.select(*key_columns, row_struct.alias("_old")),
                list(key_columns),
                "left",
            )
            changes = joined.filter(~row_struct.eqNullSafe(F.col("_old")))
            flagged_changes = changes.select(
                *existing.columns, F.isnotnull("_old").alias(_IS_UPDATE_COLUMN)
            )
            with cached(flagged_changes):
                self._apply(flagged_changes, key_columns)

    def replace_keys(self, keys: DataFrame, df: DataFrame) -> None:
        """Delete the existing rows that match ``keys`` and insert ``df`` in their place."""
        with cached(keys):
            if periods := self.periods_of(keys):
                unchanged = self._without(periods, keys, keys.columns)
                self._extend(unchanged.unionByName(df), replacing=periods)

    def append(
        self, df: DataFrame, resolve: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Append ``df`` without checking it against existing rows.

        A partition with too many appends is compacted, keeping the rows that ``resolve`` returns.
        """
        if not self.exists():
            self.replace(df)
            return
        self._extend(df, resolve=resolve)

    def append_new(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Idempotently append the rows of ``df`` whose key is not yet in the table."""
        if not self.exists():
            self.replace(df)
            return
        with cached(df):
            if periods := self.periods_of(df):
                self.append(df.join(self.read(periods), list(key_columns), "left_anti"))

    def superseded(self) -> list[str]:
        """List the version directories that the latest commit does not reference.

        They are not deleted automatically, and are safe to remove while no job uses the table.
        """
        partition_dirs = self.folder.note()["folders"].values()
        active_versions = {
            name.partition("/")[0] for names in partition_dirs for name in names
        }
        return [
            self.folder.child(name)
            for name in self.folder.versions()
            if name not in active_versions
        ]

    def _picks_days(self, key_columns: Sequence[str]) -> bool:
        return not self._shuffles and list(key_columns) == PANEL_KEY

    def _without(
        self, periods: Collection[str], keys: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        if self._picks_days(key_columns):
            return filter_by_station_days(self.read(periods), keys, listed=False)
        return self.read(periods).join(keys, list(key_columns), "left_anti")

    def _apply(self, changes: DataFrame, key_columns: Sequence[str]) -> None:
        partition_expr = F.expr(
            self.folder.note()["period"] or f"'{_UNPARTITIONED_PERIOD}'"
        )
        has_updates_by_period = dict(
            changes.groupBy(partition_expr).agg(F.bool_or(_IS_UPDATE_COLUMN)).collect()
        )
        if has_updates_by_period:
            updated_periods = {
                period
                for period, has_updates in has_updates_by_period.items()
                if has_updates
            }
            unchanged = self._without(updated_periods, changes, key_columns)
            self._extend(
                changes.drop(_IS_UPDATE_COLUMN).unionByName(unchanged),
                replacing=updated_periods,
            )

    def _extend(
        self,
        df: DataFrame,
        replacing: Collection[str] = (),
        resolve: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Atomically drop the ``replacing`` partitions and add ``df``, then compact if needed."""
        marker = self.folder.note()
        partition_dirs = {
            period: names
            for period, names in marker["folders"].items()
            if period not in replacing
        }
        for period, names in self._write(df, marker["period"]).items():
            partition_dirs.setdefault(period, []).extend(names)
        self.folder.publish({**marker, "folders": partition_dirs})
        periods_to_compact = {
            period
            for period, names in partition_dirs.items()
            if len(names) > APPENDS_PER_PERIOD
        }
        if periods_to_compact:
            self._extend(
                resolve(self.read(periods_to_compact)), replacing=periods_to_compact
            )

    def _write(self, df: DataFrame, period: str | None) -> dict[str, list[str]]:
        version = self.folder.new_version()
        if period is None:
            df.write.parquet(self.folder.child(version))
            return {_UNPARTITIONED_PERIOD: [version]}
        output_df = df.withColumn(PERIOD_COLUMN, F.expr(period))
        if self._shuffles:
            # Rebalance to coalesce small partitions into few files and split large ones across tasks.
            output_df = output_df.hint("rebalance", PERIOD_COLUMN)
        output_df.write.partitionBy(PERIOD_COLUMN).parquet(self.folder.child(version))
        return {
            name.removeprefix(f"{PERIOD_COLUMN}="): [f"{version}/{name}"]
            for name in self.folder.entries(version)
            if name.startswith(f"{PERIOD_COLUMN}=")
        }


class Workspace:
    """The root directory for a job's outputs. Defaults to a new directory in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_folder(spark)).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, period: str | None = None, buckets: int | None = None
    ) -> Table:
        """Return the table ``name``; ``period`` and ``buckets`` apply only on create or overwrite.

        The jobs omit ``buckets``, which defaults to ``spark.panelcast.stationBuckets`` (1 if unset).
        """
        buckets = buckets or int(self.spark.conf.get(BUCKETS_SETTING, "1"))
        return Table(self.spark, self.path(name), period, buckets)

    def report(self, name: str, **metrics: object) -> None:
        """Log run metrics and save them as JSON under ``reports/``."""
        log.info("%s: %s", name, metrics)
        OutputFolder(self.spark, self.path(f"reports/{name}")).publish(metrics)

    def read_report(self, name: str) -> dict | None:
        """Return the latest metrics reported under ``name``, or None if there are none."""
        return OutputFolder(self.spark, self.path(f"reports/{name}")).published()

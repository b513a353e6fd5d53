"""Storage-independent access to the input tables of queries."""

from copy import copy
from datetime import date, timedelta
from functools import cached_property
from math import inf
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros

from punctual.functions.clock import MICROS_PER_DAY, DEFAULT_ZONE, scheduled_micros
from punctual.operators.schedule import SCHEDULE_INPUTS, Schedule, TripShapes
from punctual.schemas import DERIVED_TABLES, SCHEDULE_TABLES, SNAPSHOT_KEY, TABLES
from punctual.sources.filesystem import Folder
from punctual.sources.landing import read_parquet
from punctual.sources.store import UNPARTITIONED
from punctual.sources.warehouse import (
    MAX_PING_IDS_TABLE,
    PUBLISHED_TABLE,
    history_store,
    schedule_store,
)

_PINGS_TABLE = "vehicle_positions"


class Dataset:
    """A collection of named tables with the schemas declared in `punctual.schemas`.

    The base class holds the DataFrames passed to it. Subclasses read other tables from storage.
    """

    def __init__(self, spark: SparkSession, **tables: DataFrame):
        self.spark = spark
        self._given = tables
        self._opened = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table, listing its files once so that all query steps see the same files."""
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def _read(self, name: str) -> DataFrame:
        raise LookupError(f"this dataset has no table {name}")

    def path(self, name: str) -> str | None:
        """Return the Parquet file or directory that holds the entire table, if there is one."""
        return None

    def stream(self, name: str) -> DataFrame:
        """Return a streaming DataFrame over a table's existing and newly arriving files."""
        path = self.path(name)
        if path is None:
            raise LookupError(
                f"{name} is not a Parquet file or folder, so it cannot be streamed"
            )
        return read_parquet(self.spark, path, TABLES[name], streaming=True)

    @property
    def pings(self) -> DataFrame:
        return self[_PINGS_TABLE]

    def pings_after(self, ping_id: int | None) -> DataFrame:
        """Return the pings stored after `ping_id`, or all pings if it is None."""
        return (
            self.pings
            if ping_id is None
            else self.pings.filter(col("ping_id") > ping_id)
        )

    def between(
        self,
        start_date: date | None = None,
        end_date: date | None = None,
        zone: str = DEFAULT_ZONE,
    ) -> "Dataset":
        """Return a copy with only the pings received in the inclusive date range, in `zone`."""

        def local_midnight(day: date, offset_days: int) -> Column:
            return timestamp_micros(
                scheduled_micros(lit(day), lit(offset_days * MICROS_PER_DAY), zone)
            )

        pings = self._pings_near(start_date or date.min, end_date or date.max)
        if start_date:
            pings = pings.filter(col("received_at") >= local_midnight(start_date, 0))
        if end_date:
            pings = pings.filter(col("received_at") < local_midnight(end_date, 1))
        filtered = copy(self)
        filtered._given = self._given | {_PINGS_TABLE: pings}
        filtered._opened = self._opened | {_PINGS_TABLE: pings}
        return filtered

    def _pings_near(self, start_date: date, end_date: date) -> DataFrame:
        """Return a superset of the pings received in the date range, for any time zone."""
        return self.pings

    @cached_property
    def trip_shapes(self) -> TripShapes:
        return TripShapes(self["trips"], self["shapes"])

    @cached_property
    def schedule(self) -> Schedule:
        return Schedule(*(self[name] for name in SCHEDULE_INPUTS))


class ParquetFolder(Dataset):
    """A dataset stored as one `<table>.parquet` file or subdirectory per table."""

    def __init__(
        self, spark: SparkSession, folder: str | PathLike, **tables: DataFrame
    ):
        super().__init__(spark, **tables)
        self._folder = Folder(spark, folder)

    def path(self, name: str) -> str | None:
        return None if name in self._given else f"{self._folder.path}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        if name not in TABLES or not self._folder.exists(f"{name}.parquet"):
            raise LookupError(f"there is no table {name} in {self._folder.path}")
        return read_parquet(self.spark, self.path(name), TABLES[name])


class Warehouse(Dataset):
    """A point-in-time view of a warehouse's published tables. Later loads are not visible.

    IDs are scoped to a source, so `source_name` is required if several sources have a schedule.
    It also filters pings to those from that source's feed, plus imported pings of unknown source.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source_name: str | None = None,
        **tables: DataFrame,
    ):
        super().__init__(spark, **tables)
        self._schedules = schedule_store(spark, root)
        self._history = history_store(spark, root)
        self._source_name = source_name

    def _read(self, name: str) -> DataFrame:
        if name in DERIVED_TABLES or TABLES.get(name) in SCHEDULE_TABLES:
            load = self._live_load
            df = self._schedules.read(name, [load.load_part])
            return df.filter(col("source_name") == load.source_name).drop(
                "load_part", *SNAPSHOT_KEY
            )
        if name == "ingest_log":
            return self._schedules.read(name)
        df = self._of_source(self._history.read(name))
        return df.select(*TABLES[name].columns) if name in TABLES else df

    def pings_after(self, ping_id: int | None) -> DataFrame:
        """Return pings after `ping_id`, pruning day partitions. Ingested pings include `poll_id`."""
        if _PINGS_TABLE in self._given:
            return super().pings_after(ping_id)
        if ping_id is None:
            return self._of_source(self._history.read(_PINGS_TABLE))
        max_ping_ids = self._history.progress.get(MAX_PING_IDS_TABLE, {})
        days = [
            day
            for day in self._history.parts(_PINGS_TABLE)
            if max_ping_ids.get(day, inf) > ping_id
        ]
        return self._of_source(self._history.read(_PINGS_TABLE, days)).filter(
            col("ping_id") > ping_id
        )

    def _pings_near(self, start_date: date, end_date: date) -> DataFrame:
        if _PINGS_TABLE in self._given:
            return self.pings

        def is_in_padded_range(day: date) -> bool:
            return max(start_date - day, day - end_date) <= timedelta(days=1)

        partitions = self._history.parts(_PINGS_TABLE)
        days = [
            day
            for day in partitions
            if day == UNPARTITIONED or is_in_padded_range(date.fromisoformat(day))
        ]
        return self._of_source(self._history.read(_PINGS_TABLE, days)).select(
            *TABLES[_PINGS_TABLE].columns
        )

    def _of_source(self, df: DataFrame) -> DataFrame:
        if self._source_name is None or "source_name" not in df.columns:
            return df
        selected_source = lit(self._source_name)
        return df.filter(coalesce("source_name", selected_source) == selected_source)

    @cached_property
    def trip_shapes(self) -> TripShapes:
        return TripShapes(self["trips"], self["shapes"], lines=self["shapes_geom"])

    @cached_property
    def schedule(self) -> Schedule:
        return Schedule(
            *(self[name] for name in SCHEDULE_INPUTS),
            lines=self["shapes_geom"],
            calls=self["trip_stop_progress"],
        )

    @cached_property
    def _live_load(self):
        published = self._schedules.read(PUBLISHED_TABLE)
        if self._source_name is not None:
            published = published.filter(col("source_name") == self._source_name)
        match published.head(2):
            case [load]:
                return load
            case []:
                source = self._source_name or "any source"
                raise LookupError(f"no schedule of {source} is published")
        raise ValueError("several sources have a published schedule; name one")


Data = Dataset | str | PathLike


def open_dataset(spark: SparkSession, data: Data) -> Dataset:
    """Return `data` if it is a `Dataset`; otherwise open it as a directory of Parquet tables."""
    return data if isinstance(data, Dataset) else ParquetFolder(spark, data)

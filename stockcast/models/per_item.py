"""Apply a NumPy function to each item's time series.

The series is repartitioned by item and sorted within partitions. Each task then reads many items
per Arrow batch, which is much cheaper than a grouped map's JVM round trip for every item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, date_from_unix_date, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockcast.keys import ITEM_KEYS, ITEM_DAY_KEYS
from stockcast.operators.weeks import repartition_by_item


def epoch_day(day: date) -> int:
    """Convert a date to days since the Unix epoch, the representation used inside tasks."""
    return (day - date(1970, 1, 1)).days


@dataclass(frozen=True)
class ItemSeries:
    """One item's time series: ascending epoch days, demand and one column per weather regressor.

    Missing weather values are NaN. Index with a slice or a boolean mask to select days.
    """

    days: np.ndarray
    demand: np.ndarray
    weather: np.ndarray

    @property
    def weekdays(self) -> np.ndarray:
        """The weekday of each day (Monday = 0). The Unix epoch fell on a Thursday."""
        return (self.days + 3) % 7

    def weekday_means(self) -> np.ndarray:
        """Return the mean demand per weekday, using the overall mean for weekdays with no data."""
        counts = np.bincount(self.weekdays, minlength=7)
        totals = np.bincount(self.weekdays, self.demand, minlength=7)
        return np.where(counts > 0, totals / np.maximum(counts, 1), self.demand.mean())

    def __len__(self) -> int:
        return len(self.days)

    def __getitem__(self, index: slice | np.ndarray) -> ItemSeries:
        return ItemSeries(self.days[index], self.demand[index], self.weather[index])


def _iter_complete_items(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Yield tables of sorted rows with the boundary offsets of their complete items.

    The last item of each batch is carried over because it may continue in the next batch.
    """
    carryover = []
    for batch in filter(len, batches):
        table = pa.concat_tables([*carryover, pa.table(batch)]).combine_chunks()
        key_changed = [
            pc.not_equal(table[key][1:], table[key][:-1]).to_numpy()
            for key in ITEM_KEYS
        ]
        offsets = [0, *np.flatnonzero(np.any(key_changed, axis=0)) + 1]
        yield table, offsets
        carryover = [table[offsets[-1] :]]
    for table in carryover:
        yield table, [0, len(table)]


def map_items(
    series: DataFrame,
    func: Callable[[ItemSeries], Iterable[dict]],
    result_ddl: str,
    weather_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to each item and return its rows, with the item key prepended to `result_ddl`.

    Only the weather columns in `weather_cols` are shuffled. Fields missing from a row are null.
    """
    schema = StructType(
        [*series.select(ITEM_KEYS).schema, *StructType.fromDDL(result_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, offsets in _iter_complete_items(batches):
            values = np.array(
                [table[name] for name in ("daily_demand", *weather_cols)], float
            )
            days = table["sale_date"].cast(pa.int32()).to_numpy()
            batch_series = ItemSeries(days, values[0], values[1:].T)
            results = [
                {key: table[key][start].as_py() for key in ITEM_KEYS} | result
                for start, end in pairwise(offsets)
                for result in func(batch_series[start:end])
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    input_df = series.select(*ITEM_DAY_KEYS, "daily_demand", *weather_cols)
    return (
        repartition_by_item(input_df)
        .sortWithinPartitions(ITEM_DAY_KEYS)
        .mapInArrow(process_partition, schema)
    )


def explode_daily_arrays(items: DataFrame, array_cols: Sequence[str]) -> DataFrame:
    """Explode `days` and the parallel arrays in `array_cols` into one row per day."""
    other_cols = items.drop("days", *array_cols).columns
    daily_df = items.select(*other_cols, inline(arrays_zip("days", *array_cols)))
    return daily_df.select(
        *other_cols, date_from_unix_date("days").alias("sale_date"), *array_cols
    )

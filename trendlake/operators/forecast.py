"""Forecasts of model downloads."""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions import parse_date, parse_long

DAYS = 30
#: The other models' typical growth weighs as much as two observations that lie this many days apart.
SHARED_DAYS = 2.0


def trend(days: np.ndarray, downloads: np.ndarray, shared: float) -> tuple[float, float]:
    """Level at day 0 and downloads gained per day, neither moved by single outliers.

    The gain is the median of those between all pairs of observations, each weighted by the days between them,
    and of ``shared``, the daily growth of other models in relation to their size. The level is the median of
    what the observations leave for day 0 at that gain.
    """
    first, second = np.triu_indices(len(days), 1)
    apart = days[second] - days[first]
    gains = np.append((downloads[second] - downloads[first]) / apart, shared * np.median(downloads))
    weights = np.append(apart, SHARED_DAYS)
    order = np.argsort(gains, kind="stable")
    half = np.cumsum(weights[order])
    gain = gains[order][np.searchsorted(half, half[-1] / 2)]
    return float(np.median(downloads - gain * days)), float(gain)


def download_forecast(records: DataFrame, as_of: datetime.date | str | None = None) -> DataFrame:
    """``forecast_downloads`` of every model for each of the 30 days after ``as_of`` (default: the newest batch date).

    A date counts with the highest readable number of downloads, and later dates than ``as_of`` don't count. Each
    model follows its own trend, which leans on the growth of the others as long as its history is short.
    Models without readable downloads have no rows. A history has at most one element per date.
    """
    day = parse_date("batch_date")
    if as_of is None:
        as_of = records.agg(F.max(day)).first()[0]
    until = F.lit(as_of).cast("date")
    by_day = records.where(F.col("model_id").isNotNull() & (day <= until)).groupBy("model_id", day.alias("day")).agg(F.max(parse_long("downloads")).alias("downloads"))
    histories = (
        by_day.where("downloads IS NOT NULL")
        .groupBy("model_id")
        .agg(F.sort_array(F.collect_list(F.struct(F.date_diff("day", until).alias("day"), "downloads"))).alias("history"))
        .select("model_id", "history.day", "history.downloads")
    )
    begin, end = (F.element_at("downloads", i).cast("double") for i in (1, -1))
    growth = (end - begin) / (F.element_at("day", -1) - F.element_at("day", 1)) / F.greatest(begin, end, F.lit(1.0))
    shared = histories.where(F.size("day") > 1).agg(F.percentile_approx(growth, 0.5)).first()[0] or 0.0

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ahead = np.arange(1, DAYS + 1)
        for batch in batches:
            found = []
            for days, downloads in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                level, gain = trend(np.array(days, float), np.array(downloads, float), shared)
                found.append(np.maximum(level + gain * ahead, 0.0))
            last = [pa.array([c[-1] for c in batch.column(i).to_pylist()], t) for i, t in ((1, pa.int32()), (2, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *last, pa.array(found, pa.list_(pa.float64()))], ["model_id", "last_day", "last_downloads", "ahead"])

    found = histories.mapInArrow(extend, "model_id string, last_day int, last_downloads long, ahead array<double>")
    return found.select("model_id", "last_day", "last_downloads", F.posexplode("ahead").alias("at", "forecast_downloads")).select(
        "model_id", F.date_add(until, F.col("at") + 1).alias("forecast_date"), F.date_add(until, F.col("last_day")).alias("last_date"), "last_downloads", "forecast_downloads"
    )

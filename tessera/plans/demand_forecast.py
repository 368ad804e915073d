"""Forecast the units that each product category sells per month of a year, from the years before.

A category's forecast is its usual month times the season. How much the season of all categories
together counts beside its own, and how fast old years fade, is chosen by forecasting the last known year.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.history import utc_month_start
from tessera.session import join_path, scratch_path
from tessera.sources import read_table, write_table

log = logging.getLogger(__name__)

YEAR = 2024
MONTHS = range(1, 13)


class Settings(NamedTuple):
    fading: float  #: what a year counts beside the one after it
    common: float  #: units by which the common season outweighs a category's own


#: Tried in this order; of equals, the first wins.
TRIED = tuple(Settings(fading, common) for common in (1e6, 300.0, 30.0) for fading in (1.0, 0.5, 0.25))


def monthly_units(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines per category and UTC purchase month: category, month, units.

    Repeated lines each count. Lines without a listed order or product, or without a purchase time, don't.
    """
    placed = orders.filter("purchase_ts IS NOT NULL").select("order_id", utc_month_start("purchase_ts").alias("month"))
    # Summed per product first, so that one with very many lines meets its category as a few rows.
    sold = lines.select("order_id", "product_id").join(placed, "order_id").groupBy("product_id", "month").agg(F.count("*").alias("n"))
    return (sold.join(products.select("product_id", "category"), "product_id")
            .groupBy("category", "month").agg(F.sum("n").alias("units")))


def _pooled(units: DataFrame) -> dict[date, int]:
    """Units of all categories together, per month."""
    return {r.month: r.units for r in units.groupBy("month").agg(F.sum("units").alias("units")).collect()}


def forecast_units(units: DataFrame, pooled: dict[date, int], year: int, settings: Settings) -> DataFrame:
    """Forecast all months of ``year`` for each category sold before it.

    ``units`` comes from ``monthly_units``, ``pooled`` holds its sums over all categories.
    Only months before ``year`` influence ``predicted`` and ``mean`` (the category's mean month).
    Returns category, month, units (sold then), predicted and mean.
    """
    known = {m: n for m, n in pooled.items() if m.year < year}
    first = min(known, default=date(year - 1, 1, 1))
    span = [(y, m) for y in range(first.year, year) for m in MONTHS if (y, m) >= (first.year, first.month)]
    weight = {m: sum(settings.fading ** (year - 1 - y) for y, of in span if of == m) for m in MONTHS}
    seen = {m: sum(n * settings.fading ** (year - 1 - k.year) for k, n in known.items() if k.month == m) for m in MONTHS}
    usual = sum(seen.values()) / sum(weight.values())
    season = {m: seen[m] / weight[m] / usual if weight[m] and usual else 1.0 for m in MONTHS}

    before = F.year("month") < year
    faded = F.col("units") * F.pow(F.lit(settings.fading), year - 1 - F.year("month"))

    def in_month(m: int, value: Column, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when & (F.month("month") == m), value)), F.lit(0))

    own = units.filter(F.year("month") <= year).groupBy("category").agg(
        F.sum(F.when(before, F.col("units"))).alias("total"),
        *[in_month(m, faded, before).alias(f"own{m}") for m in MONTHS],
        *[in_month(m, F.col("units"), ~before).alias(f"sold{m}") for m in MONTHS]).filter("total IS NOT NULL")
    level = reduce(Column.__add__, [F.col(f"own{m}") for m in MONTHS]) / sum(weight.values())
    months = [F.struct(
        F.lit(date(year, m, 1)).alias("month"), F.col(f"sold{m}").alias("units"),
        (level * (F.col(f"own{m}") + settings.common * season[m]) / (level * weight[m] + settings.common)).alias("predicted"))
        for m in MONTHS]
    return (own.select("category", (F.col("total") / len(span)).alias("mean"), F.explode(F.array(*months)).alias("of"))
            .select("category", "of.month", "of.units", "of.predicted", "mean"))


def _squares(guess: str) -> Column:
    return F.sum((F.col(guess) - F.col("units")) ** 2)


def best_settings(units: DataFrame, pooled: dict[date, int], year: int) -> Settings:
    """The settings that forecast the year before ``year`` best from what came before that."""
    if not any(m.year < year - 1 for m in pooled):
        return TRIED[0]
    tried = reduce(DataFrame.union, [
        forecast_units(units, pooled, year - 1, s).select(F.lit(i).alias("i"), "units", "predicted") for i, s in enumerate(TRIED)])
    errors = {r.i: r.error for r in tried.groupBy("i").agg(_squares("predicted").alias("error")).collect()}
    return TRIED[min(errors, key=lambda i: (errors[i], i))]


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: sums of squared errors of the forecast and of always saying the category's mean month."""
    return forecast.agg(_squares("predicted").alias("error"), _squares("mean").alias("error_of_mean"))


def category_demand_forecast_job(spark: SparkSession, base: str, out: str | None = None, year: int = YEAR) -> DataFrame:
    """Units per category and month of ``year``, forecast from earlier years, beside those sold, to plan stock.

    The errors are stored in ``<out>/errors`` (``out``: a new folder unless given).
    Returns category, month (its first day), units and predicted.
    """
    root = out or scratch_path(spark, "demand_forecast")
    write_table(monthly_units(*(read_table(spark, base, t) for t in ("order_lines", "shop_orders", "products"))), join_path(root, "units"))
    units = spark.read.parquet(join_path(root, "units"))
    pooled = _pooled(units)
    settings = best_settings(units, pooled, year)
    forecast = forecast_units(units, pooled, year, settings)
    write_table(forecast_errors(forecast), join_path(root, "errors"))
    log.info("Forecast with %s; its errors are in %s", settings, join_path(root, "errors"))
    return forecast.select("category", "month", "units", "predicted")

"""Dashboard tiles: individual metrics formatted for display."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bround,
    col,
    concat,
    create_map,
    explode,
    format_number,
    lit,
)


def tiles(kpis: DataFrame, conditions: DataFrame) -> DataFrame:
    """Return one row per ``tile`` with its ``display`` text, which is null for a null metric."""
    wait_tiles = {
        "total_snapshots": format_number("total_snapshots", 0),
        "avg_wait": _format_metric("avg_wait_minutes", " min"),
        "peak_wait": _format_metric("peak_wait_minutes", " min"),
        "parks_tracked": _format_metric("parks_tracked", ""),
    }
    weather_tiles = {
        "temperature": _format_metric("temperature_f", "°F"),
        "humidity": _format_metric("humidity_pct", "%"),
        "conditions": col("weather_condition"),
        "precipitation": _format_metric("precipitation_mm", "mm", decimals=1),
    }
    return _unpivot_tiles(kpis, wait_tiles).unionByName(
        _unpivot_tiles(conditions, weather_tiles)
    )


def _format_metric(column: str, unit: str, decimals: int = 0) -> Column:
    """Format a number with its unit, using half-even rounding."""
    rounded = bround(column, decimals).try_cast(f"decimal(38, {decimals})")
    return concat(rounded.cast("string"), lit(unit))


def _unpivot_tiles(metrics: DataFrame, tile_exprs: Mapping[str, Column]) -> DataFrame:
    map_args = [arg for name, expr in tile_exprs.items() for arg in (lit(name), expr)]
    return metrics.select(explode(create_map(*map_args)).alias("tile", "display"))

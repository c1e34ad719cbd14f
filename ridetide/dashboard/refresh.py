"""Materialize all dashboard datasets so that loading the dashboard requires no computation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from ridetide.dashboard import panels
from ridetide.dashboard.tiles import tiles
from ridetide.models.marts import MARTS
from ridetide.session import run_concurrently
from ridetide.sources.warehouse import Warehouse

PANEL_NAMES = (
    "tiles",
    "park_ranking",
    "busiest_rides",
    "waits_by_hour",
    "temperature_series",
)


def refresh_dashboard(
    warehouse: Warehouse, weather: DataFrame, home_parks: Sequence[str]
) -> None:
    """Recompute the tiles and four panels from the stored marts and replace them atomically.

    All ``home_parks`` are charted by hour; the first is also charted against temperature.
    """
    park_mart, ride_mart, weather_mart = warehouse.read_together(*MARTS)
    panel_builders = {
        "tiles": lambda: tiles(
            panels.compute_kpis(park_mart),
            panels.get_current_conditions(weather_mart, weather),
        ),
        "park_ranking": lambda: panels.park_ranking(park_mart),
        "busiest_rides": lambda: panels.busiest_rides(ride_mart),
        "waits_by_hour": lambda: panels.waits_by_hour(park_mart, home_parks),
        "temperature_series": lambda: panels.temperature_series(
            weather_mart, home_parks[0]
        ),
    }
    with warehouse.commit("dashboard") as commit:
        output_dir = commit.new_folder("dashboard")

        def write_panel(name: str) -> None:
            panel_builders[name]().write.parquet(f"{output_dir}/{name}")

        run_concurrently(
            warehouse.spark, *[partial(write_panel, name) for name in PANEL_NAMES]
        )


def read_panel(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a panel from the latest refresh. ``name`` must be one of ``PANEL_NAMES``."""
    return warehouse.spark.read.parquet(
        f"{warehouse.current_folder('dashboard')}/{name}"
    )

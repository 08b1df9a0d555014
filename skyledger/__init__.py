"""Spark pipeline that turns raw daily weather-station readings into validated tables and narratives."""

from skyledger.sources.inputs import Inputs
from skyledger.sources.warehouse import Warehouse
from skyledger.window import DEFAULT_WINDOW, DateWindow

__all__ = ["DEFAULT_WINDOW", "DateWindow", "Inputs", "Warehouse"]

"""Spark jobs that report on a marketplace where sellers compete on catalog products."""

from offermart.params import DEFAULTS, DayRange, Params
from offermart.session import build_session
from offermart.sinks.table import open_table
from offermart.sources.warehouse import Warehouse

__all__ = ["DEFAULTS", "DayRange", "Params", "Warehouse", "build_session", "open_table"]

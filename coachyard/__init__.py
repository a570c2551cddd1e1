"""A Spark data warehouse for intercity coach arrivals at passenger terminals."""

from coachyard.session import build_session
from coachyard.sources.tables import TableFolder
from coachyard.sources.warehouse import Warehouse

__all__ = ["TableFolder", "Warehouse", "build_session"]

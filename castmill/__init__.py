"""Castmill loads JSON pages from a TV series catalog API into a validated Spark warehouse."""

from castmill.jobs.refresh import Refresh
from castmill.operators.silver import Silver
from castmill.session import build_session
from castmill.sources.inputs import Inputs
from castmill.sources.service import HttpService
from castmill.sources.warehouse import Warehouse

__all__ = ["HttpService", "Inputs", "Refresh", "Silver", "Warehouse", "build_session"]

__version__ = "0.1.0"

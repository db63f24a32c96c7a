"""Readers, writers and the warehouse."""

from civmetrics.sources.tables import SourceTables, read_source
from civmetrics.sources.warehouse import Warehouse

__all__ = ["SourceTables", "Warehouse", "read_source"]

"""Warehouse tables for each layer: Parquet directories with declared schemas and idempotent writes."""

from txlake.warehouse.constraints import ConstraintError
from txlake.warehouse.store import Warehouse

__all__ = ["ConstraintError", "Warehouse"]

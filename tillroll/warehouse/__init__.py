"""Warehouse tables, load rules, maintenance and export."""

from tillroll.warehouse.store import Warehouse

__all__ = ["Warehouse"]

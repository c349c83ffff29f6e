"""Where jobs write: the warehouse of staging and star tables."""

from encore.sinks.warehouse import Warehouse

__all__ = ["Warehouse"]

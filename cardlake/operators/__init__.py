"""Warehouse, incremental, temporal, fraud, CDC, lifecycle and monitoring operators.

Every operator is a function from DataFrames to a DataFrame (or a tuple of
them); general ones take column names, bank-specific ones fix them.
"""

from . import cdc, fraud, incremental, lifecycle, temporal, warehouse

__all__ = ["cdc", "fraud", "incremental", "lifecycle", "temporal", "warehouse"]

"""Scheduled jobs composed from the operators, and the registered queries that run them."""

from . import jobs, queries

__all__ = ["jobs", "queries"]

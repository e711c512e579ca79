"""Readers for the lake's inputs: Bronze tables and the landing zone."""

from medlake.sources.tables import read_table, read_optional, bronze, CLAIM_TYPES

__all__ = ["read_table", "read_optional", "bronze", "CLAIM_TYPES"]

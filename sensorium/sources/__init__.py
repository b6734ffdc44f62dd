"""Readers for the raw inputs the jobs receive."""

from sensorium.sources.tables import read_table

__all__ = ["read_table"]

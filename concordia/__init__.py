"""Reconcile messy country-indicator exports into one trusted table on Spark."""

from .config import CANONICAL_COLUMNS, DEFAULT_SETTINGS, Ranges, Settings, Thresholds

__all__ = ["CANONICAL_COLUMNS", "DEFAULT_SETTINGS", "Ranges", "Settings", "Thresholds"]

"""Spark ETL from monthly indicator spreadsheets to a star-schema data mart and its reports."""

from sheetmart.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]

"""Ingest, clean, validate and analyze game reviews with Spark."""

__version__ = "0.1.0"

"""Readers and writers for the landed, raw and processed layers."""

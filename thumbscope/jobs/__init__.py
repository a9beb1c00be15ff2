"""Batch jobs that read from one data layer and commit to the next."""

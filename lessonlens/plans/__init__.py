"""Batch jobs: scheduled lane runs, full rebuilds and table maintenance."""

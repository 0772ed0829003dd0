"""Learner and item models fitted to the answer logs."""

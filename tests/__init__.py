"""Tests for the lessonlens library."""

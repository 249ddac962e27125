"""Tests for the lexitally package."""

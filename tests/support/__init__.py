"""Shared test data builders, synthetic tables and comparison helpers."""

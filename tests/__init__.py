"""Tests for the minutebook library."""

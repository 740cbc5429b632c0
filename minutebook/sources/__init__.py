"""Readers and writers for raw API pages, repository lists, CSV batches and stored tables."""

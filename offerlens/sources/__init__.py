"""Readers and writers for the input tables, the raw and curated zones, the catalog and scratch storage."""

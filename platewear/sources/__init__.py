"""Readers and writers for raw tables, CSV exports, persisted stages and incremental tables."""

"""Readers and writers: record tables, envelope files, API pages and the warehouse layers."""

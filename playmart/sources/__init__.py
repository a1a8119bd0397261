"""Readers and writers: source tables, raw JSON trees, JSON record loading and the warehouse."""

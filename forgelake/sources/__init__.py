"""Readers and writers for raw archives, partitioned tables, the catalog and scratch space."""

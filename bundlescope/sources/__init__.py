"""Readers and writers: input tables, archives, loose trees, catalogs, CSV and the result store."""

"""Readers and writers for the job's tables."""

from wellspring.sources.tables import read_table, read_inputs

"""Streaming and incremental jobs over lab results, with stored tables that survive restarts."""

"""Incremental merges and change history that a full refresh would lose."""

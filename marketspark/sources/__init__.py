"""Readers of the stored tables, landed provider payloads and topic messages."""

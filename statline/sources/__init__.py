"""Readers for landed replies and published tables, and the reply-level steps."""

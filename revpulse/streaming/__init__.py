"""Structured Streaming jobs that keep usage, ticket, subscription and health results current."""

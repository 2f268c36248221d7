"""Readers for event shards, fraud verdicts and raw fraud downloads."""

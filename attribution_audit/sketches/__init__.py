"""Approximate aggregates, Bloom filters and samples that avoid shuffling every device."""

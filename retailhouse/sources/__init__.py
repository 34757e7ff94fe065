"""Readers of the raw inputs: order-line loads, CSV export lines and report requests."""

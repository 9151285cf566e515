"""Delivery readers and the table store that jobs write to."""

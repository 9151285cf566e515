"""Register business logic as DataFrame plans: addresses, outlines, quality checks and lookups."""

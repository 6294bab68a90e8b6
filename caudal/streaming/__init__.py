"""Continuous jobs: clean and count landed site rows and land feed pages as they arrive."""

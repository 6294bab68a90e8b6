"""Readers of landed feed attempts and stored tables."""

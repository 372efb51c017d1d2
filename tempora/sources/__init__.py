"""Typed readers for the stored tables."""

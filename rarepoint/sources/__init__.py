"""Readers that turn raw tables into points and item occurrences."""

"""Shared logical plans that transform the input tables into the feature table."""

"""Warehouse business logic: transformations from order line DataFrames to result DataFrames."""

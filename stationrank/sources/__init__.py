"""Readers that turn landed text into typed DataFrames."""

"""Operators that transform DataFrames or fit models to them, independent of any storage path."""

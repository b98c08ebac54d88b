"""Readers for the raw inputs and helpers for writing result tables."""

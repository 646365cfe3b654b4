"""Batch and streaming reports on typed game actions."""

"""Readers and decoders of landed data."""

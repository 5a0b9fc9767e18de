"""Reusable DataFrame -> DataFrame operators.

Operators take key, time and value column names as arguments so that they serve any
weekly panel, not only the reservoir and rainfall models built from them.
"""

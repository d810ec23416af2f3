"""Readers for sales lines, raw CSV exports, stored tables and models."""

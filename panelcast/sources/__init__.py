"""Readers for input tables and payloads, and writers for outputs."""

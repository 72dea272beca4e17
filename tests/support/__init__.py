"""Shared test utilities: sample data, brute-force reference implementations and result assertions."""

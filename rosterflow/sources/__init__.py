"""Readers for the input tables and the profile topic."""

"""Aggregate collections and metrics for the dashboard."""

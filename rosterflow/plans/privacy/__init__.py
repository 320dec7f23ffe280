"""Data protection: discovery, registration, minimization, export and erasure of personal data."""

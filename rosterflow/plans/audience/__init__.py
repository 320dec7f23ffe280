"""User demographics and audience growth."""

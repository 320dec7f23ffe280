"""Output tables that support idempotent writes and remain readable during a write."""

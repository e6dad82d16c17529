"""Persisted tables maintained by batch jobs. Every update is idempotent and safe to interrupt."""

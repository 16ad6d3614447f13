"""Dataflows of the transaction fact job and the reports built on it."""

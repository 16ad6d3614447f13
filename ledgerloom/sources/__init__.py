"""Inputs, staging tables and the versioned fact store."""

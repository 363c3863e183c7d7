"""Batch jobs that combine operators and models, and manage their persisted inputs and outputs."""

"""Batch jobs: each one reads its inputs, applies operators and publishes its outputs atomically."""

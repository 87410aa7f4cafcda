"""Batch jobs: each runs operators on its input and publishes the result in one commit."""

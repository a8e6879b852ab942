"""Batch jobs that update a store or publish data from it."""

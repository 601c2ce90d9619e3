"""Pipelines composed from the operators: Silver, staging, marts, queries, checks, jobs."""

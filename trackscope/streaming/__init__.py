"""Structured Streaming versions of the jobs: same rules, maintained as data arrives."""

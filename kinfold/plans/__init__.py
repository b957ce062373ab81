"""Pipelines that compose operators and persist their results and state in a data lake."""

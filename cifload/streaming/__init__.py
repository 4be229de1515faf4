"""Structured Streaming jobs: continuous archive loads and live timing reports."""

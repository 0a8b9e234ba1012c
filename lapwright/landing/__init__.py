"""Ingest logged feed responses and timing sessions as bronze documents."""

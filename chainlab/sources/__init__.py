"""Typed readers, validated ingest and sinks for the market tables."""

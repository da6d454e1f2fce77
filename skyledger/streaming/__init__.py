"""The star-schema load driven by Structured Streaming."""

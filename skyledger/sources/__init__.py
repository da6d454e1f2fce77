"""Inputs and outputs: the topic, raw history, fetching, snapshots, publishing, JDBC."""

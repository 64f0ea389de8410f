"""Readers and writers of the raw layer: schemas, landed files, context payloads."""

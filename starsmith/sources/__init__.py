"""Readers and writers: declared-schema tables, CSV sources, JSON documents, histories."""

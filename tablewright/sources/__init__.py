"""Readers: tables under declared or inferred schemas, and JSON company documents."""

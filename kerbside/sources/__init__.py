"""Typed reads of the register tables and request feeds, reloads and SQL views."""

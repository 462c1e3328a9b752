"""Exports for external consumers: pseudonymised tables and nested order documents."""

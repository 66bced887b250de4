"""Readers for the service's raw inputs: tables, message streams and files."""

"""Readers and writers for the layouts the reports consume and produce."""

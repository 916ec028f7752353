"""Readers and writers for the service, input tables, warehouse and external databases."""

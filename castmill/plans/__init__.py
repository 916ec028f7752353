"""Predefined queries. Each takes a session and a folder of input tables and returns a DataFrame.

Plans that write data use their own scratch warehouse, which isolates them from each other. Each
module has a companion ``*_sql`` module with the equivalent queries in DuckDB SQL.
"""

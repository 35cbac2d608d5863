"""Incremental updates to stored logs, features and profiles as new loads and corrections arrive."""

"""Queries over the company tables: cleaning, profiles, features and reports."""

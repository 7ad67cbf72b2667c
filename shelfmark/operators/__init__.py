"""Catalog business logic, implemented as DataFrame transformations."""

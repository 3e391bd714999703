"""Readers and writers for the visit extract, the provider registry and the lookup tables."""

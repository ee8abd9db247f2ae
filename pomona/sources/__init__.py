"""Readers for stored files, archives, object listings and feature tables."""

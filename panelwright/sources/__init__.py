"""Readers: the landed tables, stored response bodies, CSV folders and the remote service."""

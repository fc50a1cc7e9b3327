"""Stateful and streaming processing of arriving meeting records."""

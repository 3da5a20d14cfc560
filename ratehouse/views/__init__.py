"""Typed views over the storage layers, shared by jobs, reports and models."""

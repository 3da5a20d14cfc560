"""Tests for the ratehouse library."""

"""Tests for the basketworks library."""

"""Tests for the fishladder library."""

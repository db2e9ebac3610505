"""Tests for the earlyrisk library."""

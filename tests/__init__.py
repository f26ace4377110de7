"""Tests for the fleetloom library."""

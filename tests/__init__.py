"""Tests of the pedalwise library."""

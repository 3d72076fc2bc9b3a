"""Test suite for the trueup library."""

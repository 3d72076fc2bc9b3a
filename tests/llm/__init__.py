"""Tests for the operators that prepare a training corpus."""

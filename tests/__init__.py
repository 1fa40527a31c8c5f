"""Tests for the library. All people, departments and malformed records in the test data are synthetic."""

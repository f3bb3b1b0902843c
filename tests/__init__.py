"""Tests for the library. All patients, names, numbers and addresses are synthetic."""

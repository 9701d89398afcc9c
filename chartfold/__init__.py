"""Consolidate inconsistent, overlapping hospital identity records into one FHIR Patient per person."""

__version__ = "0.1.0"

"""Build, bundle, parse and validate FHIR R4 Patient resources."""

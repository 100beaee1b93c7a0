"""Declared schemas, batch table readers and landing-area stream readers."""

"""Struct, array and JSON processing for web events and customer profiles."""

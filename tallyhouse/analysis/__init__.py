"""Common customer and order analytics."""

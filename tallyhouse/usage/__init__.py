"""Dashboard and query usage metrics from the workspace audit log."""

"""Medallion pipeline that processes source feeds into bronze (raw), silver (cleaned) and gold (aggregated) tables."""

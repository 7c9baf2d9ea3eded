"""Input tables, raw line streams, output tables and stored models."""

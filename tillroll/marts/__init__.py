"""Data marts derived from the warehouse for models and reports."""

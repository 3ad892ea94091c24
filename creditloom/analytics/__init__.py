"""Data and policy analytics. None of these outputs are used in underwriting decisions."""

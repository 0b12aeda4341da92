"""Billing breakdown and audit reports, each implemented as a DataFrame transformation."""

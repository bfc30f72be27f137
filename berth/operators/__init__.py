"""Reusable DataFrame operators: profiles, quantiles, rates, imputation, duplicates,
change feeds, checked joins, encoding and models."""

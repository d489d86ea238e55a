"""The dealership models, checks, audits and reports composed from the operators."""

"""forecourt: cleaning, reconciliation and data-quality marts for dealership data on Spark."""

__version__ = "0.1.0"

"""Shared job utilities: data-quality rules, exact row numbering, skew handling and linear algebra."""

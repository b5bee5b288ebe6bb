"""Electronic invoicing for retail point-of-sale data, on Apache Spark."""

from tillbook.config import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]

"""Spark jobs that turn landlord/tenant court records into case tables and reports."""

from docketry.rules import DEFAULT_RULES, Moratorium, Rules

__all__ = ["DEFAULT_RULES", "Moratorium", "Rules"]
__version__ = "0.1.0"

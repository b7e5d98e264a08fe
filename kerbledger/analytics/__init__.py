"""Exact reports and audits over Silver payments."""

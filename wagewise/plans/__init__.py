"""Composed jobs: layers, views, reports, audits and the profile report."""

"""Readers for CRM tables, report files and versioned tables."""

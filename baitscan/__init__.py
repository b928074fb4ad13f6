"""Phishing analysis of mail collections on Spark."""

"""Crawled competitor web pages and their prices."""

"""Readers for the landing area, the collected tables, ETF flow files and saved web pages."""

"""Skew-resistant joins, rankings and ordered scans."""

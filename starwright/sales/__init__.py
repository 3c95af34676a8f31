"""Retail sales: orders and order lines in a star schema of one fact table and three dimensions."""

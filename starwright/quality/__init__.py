"""Data-quality reports for the sales and campaign warehouses."""

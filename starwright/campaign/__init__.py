"""Outbound campaigns: sales calls modelled as one fact table and four dimensions."""

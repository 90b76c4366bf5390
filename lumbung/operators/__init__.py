"""Relational building blocks: checked broadcast lookups, keep-greatest
de-duplication, upserts, anti joins, and ordered numbering."""

"""The analytical model: three staging views over the raw tables, and the marts built on them."""

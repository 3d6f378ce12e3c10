"""Reading and writing: raw tables, the lake's bronze/silver/gold layers, record encoding and connectors."""

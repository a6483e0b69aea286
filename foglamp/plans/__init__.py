"""End-to-end jobs over DataFrames: cleanse, star schema, marts, analyses."""

"""Jobs of (spark, root): read the raw tables under root and run the operators."""

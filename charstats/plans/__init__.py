"""Plans: end-to-end jobs and the queries over the corpus tables."""

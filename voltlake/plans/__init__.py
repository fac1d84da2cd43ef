"""Plans: dataset specs, the bronze and silver jobs, and reports over the tables."""
